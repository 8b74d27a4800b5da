"""Intake of headed CSV exports: typed records, and those that cannot be read.

A record may hold line breaks within quotes, so a file is read by one task, record by
record. Large exports should come as many files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNREAD = "_record"
_QUOTES = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def clean_headers(headers: list[str], rename: Mapping[str, str] | None = None) -> list[str]:
    """Headers with spaces as underscores and each double underscore then made one,
    once; case is kept. `rename` maps cleaned headers to the names wanted.

    Names that Spark cannot tell apart (equal but for case) stop the load."""
    cleaned = [header.replace(" ", "_").replace("__", "_") for header in headers]
    equal = [name for name, n in Counter(cleaned).items() if n > 1]
    names = [(rename or {}).get(name, name) for name in cleaned]
    equal += [name for name, n in Counter(name.lower() for name in names).items() if n > 1]
    if equal:
        raise ValueError(f"headers {headers} name the same column more than once: {sorted(set(equal))}")
    return names


@dataclass
class Intake:
    """loaded: typed records. rejected: (record, reason) of those that could not be read."""
    loaded: DataFrame
    rejected: DataFrame


def read_records(spark: SparkSession, path: str, schema: T.StructType, staging: str,
                 rename: Mapping[str, str] | None = None, null_token: str = "") -> Intake:
    """Read a headed CSV file or folder once, into the new folder `staging`, and part it
    into records typed by `schema` and rejected ones.

    Headers are cleaned and renamed by `clean_headers` and must name every column of
    the schema; the files of a folder share one header. An empty field, or one that is
    exactly `null_token`, is NULL. A record is rejected, with its text as it stands in
    the file, if it has too few or too many fields or a value that doesn't fit its type."""
    header = spark.read.options(**_QUOTES).csv(path).head()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = clean_headers(list(header), rename)
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    nulls = {"nullValue": null_token, "emptyValue": null_token}
    types = {field.name: field.dataType for field in schema.fields}
    unread = T.StructField(_UNREAD, T.StringType())
    in_file = T.StructType([*[T.StructField(name, types.get(name, T.StringType())) for name in names], unread])
    (spark.read.options(**_QUOTES, **nulls, header=True, columnNameOfCorruptRecord=_UNREAD)
     .schema(in_file).csv(path).write.parquet(staging))
    records = spark.read.schema(in_file).parquet(staging)

    as_text = T.StructType([*[T.StructField(name, T.StringType()) for name in names], unread])
    fields = F.from_csv(_UNREAD, as_text.toDDL(), {**_QUOTES, **nulls, "columnNameOfCorruptRecord": _UNREAD})
    misfit = F.coalesce(*[F.when(F.col("fields")[name].isNotNull() & F.col(name).isNull(), name) for name in names])
    rejected = (records.where(F.col(_UNREAD).isNotNull()).withColumn("fields", fields)
                .select(F.col(_UNREAD).alias("record"),
                        F.when(F.col("fields")[_UNREAD].isNotNull() | misfit.isNull(), "wrong number of fields")
                        .otherwise(F.concat(F.lit("unreadable "), misfit)).alias("reason")))
    return Intake(records.where(F.col(_UNREAD).isNull()).select(*schema.names), rejected)
