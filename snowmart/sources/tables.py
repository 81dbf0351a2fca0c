"""Typed table writes and reads, and an append-only ledger of finished runs.

Tables are Parquet folders. A job never overwrites or deletes an earlier
result in place: it writes a new snapshot folder and then appends a row to the
ledger, and readers take the newest snapshot the ledger lists. A run that
stops before its ledger row leaves only an unreferenced folder behind.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snowmart.model import TableSpec, apply_defaults, conform


def write_table(df: DataFrame, path: str, spec: TableSpec | None = None, mode: str = "errorifexists",
                partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; with a spec, in declared column names, order and types."""
    if spec is not None:
        df = conform(df, spec)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a table; with a spec, under its declared schema."""
    if spec is None:
        return spark.read.parquet(path)
    return spark.read.schema(spec.schema).parquet(path)


def content_digest(df: DataFrame) -> list[Column]:
    """Aggregates that tell two tables of different rows apart, whatever the rows' order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hash")]


def append_by_name(df: DataFrame, path: str, spec: TableSpec) -> None:
    """INSERT ... SELECT with a named column list: align by name, fill declared defaults, then append."""
    df = apply_defaults(df, spec)
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: rows lack columns {missing}")
    write_table(df.select(*spec.column_names), path, spec, mode="append")


LEDGER_SCHEMA = "run_id string, item string, finished_at timestamp"


def record_done(spark: SparkSession, ledger: str, run_id: str, *items: str) -> None:
    """Append finished items (a build, batches) of one run to a ledger, in one small write."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(run_id, item, now) for item in items]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)


def done_items(spark: SparkSession, ledger: str) -> DataFrame:
    """Rows of a ledger; empty when nothing has finished yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def latest_run(spark: SparkSession, ledger: str) -> str | None:
    """The newest finished run id of a ledger (ids sort by time)."""
    row = done_items(spark, ledger).agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None
