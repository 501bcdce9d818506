"""From raw sensor-file lines to one typed readings table.

Each monitored file has a header naming its time column and the measures it
carries.  Lines are delivered as text, sometimes twice.  Ingestion keeps one
row per ``(file_id, line_no)``, attaches the file's station and measure set,
parses the wall-clock time and every carried measure, and sends lines of
unknown files or with unreadable times to a quarantine table with a reason,
so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES, carried_measure, parse_measure
from tramair.functions.pollution import carried_flags, weight_sum
from tramair.functions.timeparse import parse_wall_clock
from tramair.operators.joins import lookup_join

# Line numbers of a file that are kept together.
RUN_LINES = 50_000

READING_COLUMNS = ("file_id", "line_no", "station", "ts") + MEASURES + ("received_at",)


def sensor_sets(monitor_files: DataFrame) -> DataFrame:
    """Per file: station, carried measures in canonical order, count and weight sum."""
    names = F.transform(F.col("header"), lambda h: F.upper(h))
    measures = F.filter(
        F.array(*[F.lit(m) for m in MEASURES]), lambda m: F.array_contains(names, m)
    )
    return (
        monitor_files.select(
            "file_id",
            F.trim(F.col("station_name")).alias("station"),
            measures.alias("measures"),
        )
        .withColumn("n_measures", F.size("measures"))
        .withColumn("weight_sum", weight_sum(carried_flags(F.col("measures"))))
    )


def file_header_check(monitor_files: DataFrame) -> DataFrame:
    """Validate each file's declared header before its lines are read."""
    known = F.array(*[F.lit(m) for m in MEASURES])
    tail = F.slice(F.col("header"), 2, F.greatest(F.size("header"), F.lit(0)))
    first = F.get(F.col("header"), 0)
    upper_tail = F.transform(tail, lambda h: F.upper(h))
    known_names = F.filter(upper_tail, lambda h: F.array_contains(known, h))
    repeated = F.array_distinct(
        F.filter(known_names, lambda h: F.size(F.filter(known_names, lambda g: g == h)) > 1)
    )
    time_ok = F.coalesce(
        (first == F.col("time_header")) & (F.upper(first) == F.lit("DATE/HEURE")), F.lit(False)
    )
    has_known = F.coalesce(F.exists(upper_tail, lambda h: F.array_contains(known, h)), F.lit(False))
    return monitor_files.select(
        "file_id",
        time_ok.alias("time_ok"),
        F.filter(tail, lambda h: ~F.array_contains(known, F.upper(h))).alias("unknown"),
        repeated.alias("repeated"),
        F.exists(tail, lambda h: F.array_contains(known, F.upper(h)) & (h != F.upper(h))).alias(
            "lower_case"
        ),
        (time_ok & has_known).alias("valid"),
    )


def distinct_lines(air_readings: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``.

    Redeliveries of a line are identical copies of the whole row, so a plain
    ``distinct()`` keeps one per key.  It runs as a hash aggregate on the row
    itself; keeping the first of each key's other columns instead would need a
    sort-based aggregate over the text columns.

    Lines are dealt by file, a long file in runs of ``RUN_LINES`` numbers.  A task
    then holds few stations, so whatever is summed up by station later leaves it as
    few rows, however many stations there are.
    """
    run = F.floor(F.col("line_no") / RUN_LINES)
    return air_readings.withColumn("run", run).repartition("file_id", "run").distinct().drop("run")


def normalize_measures(lines: DataFrame) -> DataFrame:
    """Convert every raw measure column to double; other columns pass through."""
    return lines.withColumns({m: parse_measure(F.col(m)) for m in MEASURES})


def classify_lines(lines: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """Attach file facts and the parsed time to distinct lines.

    Adds ``station``, ``measures``, ``ts`` and ``reason`` (null for a kept
    line, else ``unknown_file`` or ``bad_time``).
    """
    sets = sensor_sets(monitor_files).select("file_id", "station", "measures")
    joined = lookup_join(lines, sets, "file_id", "left")
    ts = parse_wall_clock(F.col("date_heure"))
    return joined.withColumn("ts", ts).withColumn(
        "reason",
        F.when(F.col("measures").isNull(), F.lit("unknown_file")).when(
            F.col("ts").isNull(), F.lit("bad_time")
        ),
    )


def typed_readings(classified: DataFrame, keep_measures: bool = False, extra=()) -> DataFrame:
    """Kept lines with parsed measures; a measure the file does not carry is null.

    ``extra`` names further columns of ``classified`` to keep.
    """
    kept = classified.where(F.col("reason").isNull())
    cols = list(READING_COLUMNS) + (["measures"] if keep_measures else []) + list(extra)
    return kept.withColumns({m: carried_measure(m) for m in MEASURES}).select(*cols)


def typed_lines(air_readings: DataFrame, monitor_files: DataFrame) -> DataFrame:
    """Every distinct line with the columns of a reading, ``measures``, ``reason`` and, if it is rejected, ``date_heure``.

    Cells are parsed before repeated lines are dropped, as numbers take far less room
    than their texts when lines are shuffled and compared.
    """
    classified = classify_lines(air_readings, monitor_files)
    typed = classified.select("file_id", "line_no", "ts", *[carried_measure(m).alias(m) for m in MEASURES], "received_at",
                              F.when(F.col("reason").isNotNull(), F.col("date_heure")).alias("date_heure"), "reason")
    sets = sensor_sets(monitor_files).select("file_id", "station", "measures")
    return lookup_join(distinct_lines(typed), sets, "file_id", "left").select(*READING_COLUMNS, "measures", "date_heure", "reason")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw time text and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "date_heure", "reason"
    )


def ingest_readings(air_readings: DataFrame, monitor_files: DataFrame,
                    keep_measures: bool = False) -> tuple[DataFrame, DataFrame]:
    """Readings and quarantine from raw lines; together they hold every distinct line once."""
    classified = classify_lines(distinct_lines(air_readings), monitor_files)
    return typed_readings(classified, keep_measures), quarantined_lines(classified)
