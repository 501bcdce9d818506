"""Column expressions on small hand-built rows, odd values included."""

import math

from pyspark.sql import functions as F

from tramair.functions.hashing import string_hash32
from tramair.functions.levels import level_score
from tramair.functions.measures import carried_measure, parse_measure
from tramair.functions.timeparse import parse_wall_clock


def _values(spark, expr, texts, schema="s string"):
    df = spark.createDataFrame([(t,) for t in texts], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_measure_parsing(spark):
    texts = ["12,5", " 7 ", "-3,5", "1e3", "<2", "< 10", "<0,5", "2<", ">100", "> 50",
             "ND", "nd", "", "abc", "1,234.5", "1 234", "<=2", "<>4", "#N/A", "N.D.", "1d", None]
    want = [12.5, 7.0, -3.5, 1000.0, 1.0, 5.0, 0.25, 1.0, 100.0, 50.0] + [None] * 12
    assert _values(spark, parse_measure, texts) == want


def test_only_carried_measures_are_parsed(spark):
    table = spark.createDataFrame([("<2", ["NO2"]), ("> 50", ["NO2", "NO"]), ("7", ["NO"]), ("7", None), ("ND", ["NO2"])], "NO2 string, measures array<string>")
    assert [r[0] for r in table.select(carried_measure("NO2")).collect()] == [1.0, 50.0, None, None, None]


def test_measure_special_values(spark):
    got = _values(spark, parse_measure, ["NaN", "Infinity", "<NaN"])
    assert math.isnan(got[0]) and got[1] == math.inf and math.isnan(got[2])


def test_wall_clock(spark):
    texts = ["2023-04-05T08:00:00+02:00", " 2023-04-05 08:00:00 ", "2023-02-30 08:00:00",
             "2023-04-05T24:00:00+02:00", "2023-04-05 08:00:60", "NaT", "--", "", None,
             "31/02/2023 08h", "2023-04-05T08:00:00", "2023-03-26T02:30:00+01:00"]
    got = [None if v is None else v.isoformat() for v in _values(spark, parse_wall_clock, texts)]
    assert got == ["2023-04-05T08:00:00", "2023-04-05T08:00:00", None, None, None, None, None, None,
                   None, None, None, "2023-03-26T02:30:00"]


def test_level_scores(spark):
    texts = ["pollution élevée", "Moyenne", "faible à moyenne", "faible", "station aérienne",
             "AERIENNE", "ELEVEE", "élevé", "moyen", "pas de données", None, " Pollution Élevée "]
    want = [1.0, 0.75, 0.75, 0.5, 0.25, 0.25, None, None, None, None, None, 1.0]
    assert _values(spark, level_score, texts) == want


def test_station_hash(spark):
    texts = ["Auber", "Nation", "Châtelet les Halles", "La Défense", "Aa", "BB", "\U0001F600", "", None,
             "Quai Lomira", "Hôpital Serdani"]
    want = [63611835, -1968751769, 1612934752, 1349458065, 2112, 2112, 1772899, 0, 0,
            -1342323166, 2016877042]
    assert _values(spark, string_hash32, texts) == want


def test_station_hash_matches_jvm_rule_on_random_names(spark):
    import random

    rng = random.Random(7)
    alphabet = "abcXYZ éèçàôÉ-'’\U0001F600\U00010348"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))) for _ in range(200)]

    def jvm_hash(s):
        h = 0
        for unit in range(0, len(s.encode("utf-16-be")), 2):
            u = int.from_bytes(s.encode("utf-16-be")[unit:unit + 2], "big")
            h = (31 * h + u) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    assert _values(spark, string_hash32, names) == [jvm_hash(n) for n in names]
