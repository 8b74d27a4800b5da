"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_root

#: A side of a join is broadcast only when its stored table has at most this many rows.
BROADCAST_ROWS = 500_000

_local_root: str | None = None


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path below spark.checkpoint.dir. Only a session that runs in one
    process may go without that setting; it then gets a temporary folder."""
    global _local_root
    try:
        root = shared_root(spark)
    except ValueError:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        _local_root = _local_root or tempfile.mkdtemp(prefix="run-")
        root = _local_root
    return f"{root}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and return the table read back.

    This cuts the lineage, so a lost executor costs one read and not the work
    behind it, and gives the optimizer the table's true size."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast when it has at most `rows` rows; a larger
    one is joined by shuffling. Meant for rows of a few dozen bytes."""
    return F.broadcast(table) if table.count() <= rows else table
