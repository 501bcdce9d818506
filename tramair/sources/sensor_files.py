"""Reading the delimited text files of monitoring stations, each by its own header and delimiter.

The folder holds one subfolder ``file_id=<id>`` per sensor file.  All files are
read in one job, as plain lines, so that Spark splits a large file over many
tasks.  A first pass finds every file's header and the files in which a quoted
field holds a line break.  In those files, a line with an odd number of quotes
opens or closes such a field: the lines from one that opens to the next that
closes are put together again.

Fields follow the usual rules: a field with delimiters, quotes or line breaks
stands in double quotes, and quotes inside it are doubled.  A delimiter is one
character.  The order of columns and the case of their names do not matter; of
a repeated name the first column counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramair.functions.measures import MEASURES
from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

TIME_COLUMN = "DATE/HEURE"
_PLACE = ["file_path", "block", "place"]


def _odd_quotes(line: Column) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def split_fields(record: Column, delimiter: Column) -> Column:
    """The fields of a record, without their quotes."""
    one = F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E"))
    field = F.concat(one, F.lit('("(?:[^"]++|"")*+"|[^'), one, F.lit("]*+)"))
    fields = F.regexp_extract_all(F.concat(delimiter, record), field, F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"') & (F.length(f) > 1), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _record_fields(record: str) -> Column:
    """Fields of a whole record, without a byte order mark or the carriage return of its line end."""
    return split_fields(F.regexp_replace(record, r"^\x{FEFF}|\r\z", ""), F.col("delimiter"))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Whole records of files in which some fields hold line breaks.

    The quotes before a line are counted within its block of the file, and then
    over the blocks, so that no task sorts a whole file.
    """
    lines = materialize(lines.withColumn("odd", _odd_quotes(F.col("value")).cast("int")), "broken_lines")
    blocks = lines.groupBy("file_path", "block").agg(F.sum("odd").alias("n_odd"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", F.coalesce(F.sum("n_odd").over(earlier), F.lit(0)).alias("before_block"))
    within = Window.partitionBy("file_path", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = lookup_join(lines.withColumn("before", F.coalesce(F.sum("odd").over(within), F.lit(0))), blocks, ["file_path", "block"])
    counted = counted.withColumn("before", F.col("before") + F.col("before_block")).drop("before_block")
    parted = (F.col("odd") == 1) | (F.col("before") % 2 == 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    whole = counted.where(parted).groupBy("file_id", "file_path", "received_at", F.floor(F.col("before") / 2).alias("field")).agg(parts.alias("parts"))
    whole = whole.select("file_id", "file_path", "received_at", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["place"].alias("place"),
                         F.array_join("parts.value", "\n").alias("value"))
    return counted.where(~parted).select(whole.columns).unionByName(whole)


def read_sensor_files(spark: SparkSession, folder: str, files: DataFrame, drop_repeated: bool = False) -> DataFrame:
    """Every line of the sensor files as text, under the names of the raw readings table.

    ``files`` names each file's ``file_id``, ``station_name`` and ``delimiter``;
    files that it does not list are left out.  Returns ``file_id``, ``line_no``,
    ``station``, ``measures`` (those the header names), ``date_heure``, one text
    column per measure and ``received_at``, the time of the file.  ``line_no`` tells lines apart;
    write the result before using it twice.  ``drop_repeated`` keeps one of a
    file's lines that are equal in every field.
    """
    known = files.select(F.col("file_id").cast("bigint").alias("file_id"), F.trim("station_name").alias("station"), "delimiter")
    text = spark.read.option("lineSep", "\n").text(folder)
    lines = text.select(F.col("file_id").cast("bigint").alias("file_id"), F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("received_at"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"), "value")
    headers = materialize(lines.groupBy("file_id", "file_path").agg(
        F.min_by("value", F.struct("block", "place")).alias("header"), F.max(_odd_quotes(F.col("value"))).alias("broken")), "sensor_files")
    names = F.transform(_record_fields("header"), lambda n: F.upper(F.trim(n)))
    layouts = lookup_join(headers, known, "file_id").select("file_path", "station", "delimiter", "broken", names.alias("names"))
    layouts = layouts.withColumn("measures", F.filter(F.array(*[F.lit(m) for m in MEASURES]), lambda m: F.array_contains("names", m)))
    layouts = materialize(layouts, "sensor_file_layouts")

    records = lookup_join(lines, layouts.where(~F.col("broken")).select("file_path"), "file_path", "left_semi")
    broken = layouts.where("broken")
    if not broken.isEmpty():
        records = records.unionByName(_joined_lines(lookup_join(lines, broken.select("file_path"), "file_path", "left_semi")))
    fields = lookup_join(records, layouts, "file_path").withColumn("fields", _record_fields("value"))
    if drop_repeated:
        fields = fields.dropDuplicates(["file_path", "fields"])

    def named(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    is_header = F.transform("fields", lambda f: F.upper(F.trim(f))) == F.col("names")
    return fields.where(~is_header).select(
        "file_id", F.col("place").alias("line_no"), "station", "measures", named(TIME_COLUMN).alias("date_heure"),
        *[named(m).alias(m) for m in MEASURES], "received_at")
