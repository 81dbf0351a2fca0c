"""Session-level settings the jobs rely on.

Jobs that cut lineage or keep progress (mart snapshots, stream checkpoints,
upsert ledgers) write under the shared folder the cluster names in
``spark.checkpoint.dir``; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id for a build or run: UTC time then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "snowmart", *parts, new_run_id()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for plans that several jobs would else repeat."""
    path = work_path(df.sparkSession, "staged", name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
