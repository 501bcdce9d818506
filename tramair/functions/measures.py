"""Parsing of raw measure text into numbers.

Sensor files deliver measures as text with a decimal comma, detection-limit
markers and placeholders.  The rules, applied in order after every comma is
turned into a dot and surrounding spaces are trimmed:

* text containing ``<`` -- remove every ``<``, parse, then halve (a value
  below the detection limit is taken as half the limit);
* text containing ``>`` -- remove every ``>`` and parse;
* exactly ``ND`` -- null ("not detected");
* anything else -- parse.

Parsing accepts surrounding spaces, an optional sign, digits with at most one
decimal point, an optional exponent, and ``NaN`` / ``Infinity``.  Any other
text gives null.  Everything stays a JVM expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven measures a sensor file can carry, in their canonical order.
MEASURES = ("NO", "NO2", "PM10", "PM2_5", "CO2", "TEMP", "HUMI")

# A plain decimal number, or NaN / Infinity, with optional surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *\z"

# The same without NaN and Infinity, for catalogue coordinates.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_number(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Cast text to double when it matches ``pattern``, else null."""
    return F.when(text.rlike(pattern), F.trim(text).try_cast("double"))


def _dotted(raw: Column) -> Column:
    return F.trim(F.replace(raw, F.lit(","), F.lit(".")))


def parse_measure(raw: Column) -> Column:
    """Turn one raw measure cell into a double following the rules above.

    The text is parsed in one place, whatever its marker; ``ND`` is no number, so it gives null.
    """
    text = _dotted(raw)
    below = text.contains("<")
    number = parse_number(F.replace(text, F.when(below, F.lit("<")).otherwise(F.lit(">")), F.lit("")))
    return number / F.when(below, F.lit(2.0)).otherwise(F.lit(1.0))


def carried_measure(measure: str) -> Column:
    """The number in a raw measure column; null if the file's ``measures`` do not name it.

    The list is looked up before the text is parsed: with the condition around the
    parser, the code generated for seven measures is too long for the JVM to compile.
    """
    return parse_measure(F.when(F.array_contains("measures", measure), F.col(measure)))


def is_censored(raw: Column) -> Column:
    """True when the trimmed text carries a detection-limit marker and parses."""
    text = _dotted(raw)
    return (text.contains("<") | text.contains(">")) & parse_measure(raw).isNotNull()


def parse_decimal_comma(raw: Column) -> Column:
    """Catalogue numbers: comma to dot, then a plain decimal number or null."""
    return parse_number(F.replace(raw, F.lit(","), F.lit(".")), DECIMAL_PATTERN)
