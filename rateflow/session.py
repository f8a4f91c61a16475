"""Session defaults and durable storage for intermediate tables.

Every job that materializes a table (a split, a fitted model, a stream's
sink) writes it below one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  Writing there, rather than caching in executor
memory, means a lost executor only costs a re-read, and it cuts the lineage
of long effect chains.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on.  UTC keeps calendar years and week rounding
# independent of where the cluster runs; adaptive execution coalesces small
# shuffles and splits skewed join partitions (one item can hold a tenth of
# all ratings).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job in this package assumes."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint dir."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs on this host, so a
        # private scratch folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """A folder that outlives this application: the configured checkpoint folder itself.

    Spark checkpoints go to a per-application subfolder, but stream state and
    appended histories must be found again by the next application.  Falls
    back to :func:`storage_root` when only the running context names a folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else storage_root(spark)


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table, unique to this run."""
    return f"{storage_root(spark)}/tables/{name}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, spark: SparkSession, name: str, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame reading it back.

    The returned frame has no lineage beyond the files, so later stages and
    retried tasks read the stored rows instead of recomputing them.  With
    ``partition_by`` a filter on that column reads only its folders.
    """
    target = path or table_path(spark, name)
    # A fresh folder per table: never replaces existing files.
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    back = spark.read.parquet(target)
    return back.select(*df.columns) if partition_by else back


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint dir (never node-local)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
