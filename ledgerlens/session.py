"""Session helpers: a configured local session for tests and scripts, and the
shared folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "ledgerlens"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC session time,
    ANSI arithmetic, adaptive execution with skew handling, and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs that write tables or streaming progress default to a subfolder of it,
    so that every executor and a restarted driver see the same files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return root.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for the tables a job writes: the argument when given, else a
    subfolder of the shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/{OUTPUT_SUBDIR}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder below the shared one and return the table read back,
    for results that several later steps read and that cost much to compute. Only a
    session that runs in one process may go without a shared folder; it uses a temporary one."""
    try:
        root = output_root(df.sparkSession)
    except ValueError:
        master = df.sparkSession.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        root = tempfile.mkdtemp(prefix="run-")
    path = f"{root}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
