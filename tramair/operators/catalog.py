"""The station catalogue: cleaning, level scores, name canonicalisation, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.functions.levels import level_score
from tramair.functions.measures import parse_decimal_comma

def encode_levels(catalog: DataFrame) -> DataFrame:
    """Score of every distinct level text found in the two level columns."""
    texts = catalog.select(F.col("niveau").alias("level_text")).unionByName(
        catalog.select(F.col("niveau_de_pollution_aux_particules").alias("level_text"))
    )
    return (
        texts.where(F.col("level_text").isNotNull())
        .distinct()
        .withColumn("score", level_score(F.col("level_text")))
    )


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate whole raw rows, score both level columns and keep the clean columns."""
    return (
        catalog.dropDuplicates()
        .withColumn("pollution_air", level_score(F.col("niveau")))
        .withColumn("pollution_particules", level_score(F.col("niveau_de_pollution_aux_particules")))
        .select("nom_de_la_station", "nom_de_la_ligne", "stop_lat", "stop_lon", "pollution_air", "pollution_particules")
    )


def parse_catalog_numbers(prepared: DataFrame) -> DataFrame:
    """Station, line, numeric coordinates and score of the cleaned catalogue."""
    return prepared.select(
        F.col("nom_de_la_station").alias("station"),
        F.col("nom_de_la_ligne").alias("line"),
        parse_decimal_comma(F.col("stop_lat")).alias("lat"),
        parse_decimal_comma(F.col("stop_lon")).alias("lon"),
        F.col("pollution_air").cast("double").alias("pollution"),
    )


def _substring_of_name(length: int):
    return lambda pos: F.substring(F.col("name"), pos, F.lit(length))


def canonical_names(names: DataFrame, rules: DataFrame, name_col: str = "name") -> DataFrame:
    """``(name, canonical_name)`` for distinct names under ordered substring rules.

    The rule of smallest ``rule_order`` whose ``pattern`` occurs in the name
    (case-sensitive) replaces the whole name; otherwise the name is kept.
    Matching is an equi-join: every substring of a name whose length equals
    some pattern's length is looked up among the patterns, so the cost grows
    with names times pattern lengths, never with names times rules.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    r = rules.select("rule_order", "pattern", "canonical_name").where(
        F.col("pattern").isNotNull() & (F.length("pattern") > 0)
    )
    lengths = sorted(row[0] for row in r.select(F.length("pattern")).distinct().collect())
    if lengths:
        starts = lambda n: F.sequence(F.lit(1), F.greatest(F.length("name") - F.lit(n) + 1, F.lit(1)))
        subs = F.flatten(
            F.array(
                *[F.transform(starts(n), _substring_of_name(n)) for n in lengths]
            )
        )
        cands = distinct.select("name", F.explode(F.array_distinct(subs)).alias("pattern"))
        hits = cands.join(r, "pattern")
        first = hits.groupBy("name").agg(F.min(F.struct("rule_order", "canonical_name")).alias("rule"))
        out = distinct.join(first, "name", "left")
    else:
        out = distinct.withColumn("rule", F.lit(None).cast("struct<rule_order:int,canonical_name:string>"))
    return out.select(
        "name", F.coalesce(F.col("rule.canonical_name"), F.col("name")).alias("canonical_name")
    )


def station_max_score(prepared: DataFrame, rules: DataFrame, level: str = "pollution_air") -> DataFrame:
    """Highest score of column ``level`` per canonical, trimmed station name; a null score counts as 0.0."""
    canon = canonical_names(prepared, rules, "nom_de_la_station")
    rows = prepared.join(canon, prepared["nom_de_la_station"] == canon["name"])
    return (
        rows.select(F.trim(F.col("canonical_name")).alias("station"),
                    F.coalesce(F.col(level), F.lit(0.0)).alias("score"))
        .where(F.col("station").isNotNull() & (F.col("station") != ""))
        .groupBy("station")
        .agg(F.max("score").alias("score"))
    )


def line_summary(prepared: DataFrame) -> DataFrame:
    """Per catalogue line: mean non-null score and row count."""
    return prepared.groupBy(F.col("nom_de_la_ligne").alias("line")).agg(
        F.avg("pollution_air").alias("avg_pollution"), F.count(F.lit(1)).alias("n_rows")
    )


def usable_rows(numbers: DataFrame) -> DataFrame:
    """Rows with every one of station, line, lat, lon and pollution present and not NaN."""
    cond = F.lit(True)
    for c in ("station", "line"):
        cond = cond & F.col(c).isNotNull()
    for c in ("lat", "lon", "pollution"):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return numbers.where(cond)


def standardize_features(numbers: DataFrame) -> DataFrame:
    """Z-scores of lat, lon and pollution by the sample standard deviation of the kept rows.

    The six moments come back to the driver as numbers and enter the plan as
    literals, as a fitted scaler would.
    """
    kept = usable_rows(numbers)
    cols = ("lat", "lon", "pollution")
    stats = kept.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]
    ).first()
    z = {}
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0 or sd != sd:
            z[f"z_{c}"] = F.lit(0.0)
        else:
            z[f"z_{c}"] = (F.col(c) - F.lit(mean)) / F.lit(sd)
    return kept.withColumns(z).select(
        "station", "line", "lat", "lon", "pollution", "z_lat", "z_lon", "z_pollution"
    )
