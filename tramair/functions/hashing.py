"""The 32-bit string hash used as a station's vertex id.

Starting from 0, every UTF-16 code unit ``u`` of the name updates
``h = 31 * h + u``, wrapped to signed 32 bits; characters above U+FFFF count
as two units.  This is the hash the JVM gives ``String``, so ids line up with
graph files produced by JVM tools.  The fold is a higher-order ``aggregate``
over the hex of the UTF-16BE encoding, kept in ``bigint`` modulo 2^32, so it
stays inside the JVM and never overflows under ANSI arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def string_hash32(name: Column) -> Column:
    """Signed 32-bit hash of ``name`` as bigint; 0 for null or empty."""
    units = F.regexp_extract_all(F.hex(F.encode(name, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * F.lit(31) + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    signed = F.when(folded >= F.lit(_TWO_31), folded - F.lit(_TWO_32)).otherwise(folded)
    return F.coalesce(signed, F.lit(0).cast("bigint")).cast("bigint")
