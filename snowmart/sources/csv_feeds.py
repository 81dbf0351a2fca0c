"""Feeds as headered CSV files, the form the CRM and ERP systems export.

Files may have LF or CRLF line ends, and texts may hold line breaks. Even so one
large file is read by many tasks: it is read as lines, and a line break lies
inside a text exactly when an odd number of quotes comes before it. The quotes
of each byte range are counted first, and their running totals tell in which
state every range begins.

Columns are matched to the declared ones by header name, whatever their case
and order, file by file; a missing column gives NULL. A record whose fields do
not parse as the declared types (a date that is not a date, a count that is not
a number, a wrong number of fields) is kept, with its raw text in
``_corrupt_record``, instead of failing the job. An empty field means NULL and a
quoted empty field means empty text. Quotes inside a text are doubled,
backslashes mean themselves, and surrounding spaces are kept, so every text
survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowmart.operators.joins import lookup_join
from snowmart.session import stored
from snowmart.sources.feeds import FEED_SCHEMAS, Feeds

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
RECORDS_PER_FILE = 1_000_000
EMPTY_TEXT = "\u0001"  # stands for a quoted empty field while Spark parses, which else reads it as NULL


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def _options() -> dict[str, str]:
    return {
        "multiLine": "true",  # a text field may hold line breaks
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "emptyValue": EMPTY_TEXT,
        "lineSep": "\n",
    }


def _is_header(line: str, names: list[str]) -> Column:
    """Whether a field of the line is one of the column names; true for every header that can be read."""
    return F.arrays_overlap(F.split(F.lower(F.translate(line, '" \t\r', "")), ","), F.array(*[F.lit(n) for n in names]))


def _records(spark: SparkSession, path: str, names: list[str]) -> tuple[DataFrame, list[str]]:
    """The records of all files under ``path`` without line ends, each with its file's header, and these headers.

    Where no text has a line break, every line is a record and is parsed as it
    is read. Only the lines of other files are stored first, to be put together.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"),  # rises with the lines of a range
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"), "value")
    files = text.groupBy("file").agg(
        F.min_by("value", F.struct("range", "at")).alias("header"), F.count_if(F.col("value") != "").alias("lines"),
        (F.count_if(F.col("quotes") % 2 == 1) == 0).alias("whole"), F.count_if(_is_header("value", names)).alias("headers"))
    # A record that looks like the header is told from it by its place alone.
    files = stored(files.filter("lines > 1").withColumn(
        "plain", F.col("whole") & (F.col("headers") == 1) & _is_header("header", names)), "csv_files")
    texts = lookup_join(text.select("file", "value"), files.filter("plain").select("file", "header"), "file").filter(
        "value != header").select("header", "value")
    others = files.filter("NOT plain").select("file")
    if not others.isEmpty():
        texts = texts.unionByName(_joined_lines(stored(lookup_join(text, others, "file", "left_semi"), "csv_lines")))
    ends_in_cr = F.endswith("header", F.lit("\r")) & F.endswith("value", F.lit("\r"))
    records = texts.select(
        F.rtrim("header", F.lit("\r")).alias("header"),
        F.when(ends_in_cr, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("record")).filter("record != ''")
    return records, [r[0] for r in files.select(F.rtrim("header", F.lit("\r"))).distinct().collect()]


def _joined_lines(lines: DataFrame) -> DataFrame:
    """The records of stored lines, each with its file's header; a text over several lines is put together again."""
    # One row for each byte range: does it begin inside a text, and which record does it go on with?
    ranges = lines.groupBy("file", "range").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("quotes") % 2 == 1).alias("odd"),
        F.min_by("value", "at").alias("value"), F.min("at").alias("first"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file", "range", "odd", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside"),
                           F.first("value").over(Window.partitionBy("file").orderBy("range")).alias("header"),
                           F.first("first").over(Window.partitionBy("file").orderBy("range")).alias("header_at"))
    placed = lookup_join(lines.withColumn("_key", F.struct("file", "range")),
                         ranges.select(F.struct("file", "range").alias("_key"), "odd", "inside", "header", "header_at"), "_key")
    whole = placed.filter("odd = 0 AND inside = 0").select("header", "header_at", "at", "value")
    # Only ranges with a text over several lines are put in order, each by one task.
    so_far = Window.partitionBy("file", "range").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (F.col("inside") + F.coalesce(F.sum("quotes").over(so_far), F.lit(0))) % 2 == 0
    marked = placed.filter("odd > 0 OR inside = 1").withColumn("start", F.when(starts, F.col("at")))
    marked = stored(marked.withColumn("start", F.last("start", True).over(Window.partitionBy("file", "range").orderBy("at"))), "csv_marked")
    # Lines before the first record of their range belong to the last record that an earlier range began.
    open_records = marked.groupBy("file", "range").agg(F.max("start").alias("last")).select(
        F.struct("file", "range").alias("_key"), F.last("last", True).over(before).alias("open"))
    joined = lookup_join(marked, open_records, "_key").groupBy(F.coalesce("start", "open").alias("at")).agg(
        F.first("header").alias("header"), F.first("header_at").alias("header_at"),
        F.array_sort(F.collect_list(F.struct("range", "at", "value"))).alias("lines"))
    texts = whole.unionByName(joined.select("header", "header_at", "at", F.array_join("lines.value", "\n").alias("value")))
    return texts.filter("at != header_at").select("header", "value")


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One CSV feed with its declared schema plus ``_corrupt_record`` for records that do not parse."""
    declared = {f.name.lower(): f for f in FEED_SCHEMAS[name].fields}
    records, headers = _records(spark, path, list(declared))
    parsed = spark.createDataFrame([], T.StructType([*FEED_SCHEMAS[name].fields, T.StructField(CORRUPT, T.StringType())]))
    for header in headers:  # one for each layout
        names = [n.strip().strip('"').lower() for n in header.split(",")]
        if not declared.keys() & set(names):
            raise ValueError(f"{path}: no column of {name} in the header {header!r}")
        schema = T.StructType([T.StructField(n, declared[n].dataType if n in declared else T.StringType()) for n in names]
                              + [T.StructField(CORRUPT, T.StringType())])
        rows = records.filter(F.col("header") == header).select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), _options()).alias("r"))
        parsed = parsed.unionByName(rows.select(
            *[(F.col(f"r.`{n}`") if n in names else F.lit(None).cast(f.dataType)).alias(f.name) for n, f in declared.items()],
            F.col(f"r.{CORRUPT}").alias(CORRUPT)))
    return parsed.select([F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                          if isinstance(f.dataType, T.StringType) and f.name != CORRUPT else F.col(f.name)
                          for f in parsed.schema.fields])


def stage_feed_csv(spark: SparkSession, path: str, name: str, out: str) -> DataFrame:
    """Parse one CSV feed once and stage it as Parquet, corrupt records included."""
    read_feed_csv(spark, path, name).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def stage_feeds_csv(spark: SparkSession, folder: str, staging: str) -> tuple[Feeds, dict[str, DataFrame]]:
    """Parse the eight CSV feeds of ``folder`` once each and stage them as Parquet under ``staging``.

    Returns the parsed rows of every feed and, apart, its lines that did not
    parse (all columns, with the raw text in ``_corrupt_record``). Staging
    parses each file a single time; Spark also refuses to filter raw CSV on
    the corrupt-record column alone.
    """
    parsed, corrupt = {}, {}
    for name in FEED_SCHEMAS:
        staged = stage_feed_csv(spark, csv_path(folder, name), name, f"{staging.rstrip('/')}/{name}.parquet")
        bad = staged[CORRUPT].isNotNull()
        parsed[name] = staged.filter(~bad).drop(CORRUPT)
        corrupt[name] = staged.filter(bad)
    return Feeds(**parsed), corrupt


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a feed as headered CSV, keeping every text as it is and NULLs as empty fields.

    The files are compressed. Each is then read by one task, so their length is bounded.
    """
    (df.write.mode("errorifexists")
     .option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("header", "true")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))
