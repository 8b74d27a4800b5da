"""Declared schemas of the input tables, and readers that apply them.

Reading with a declared schema skips inference, fixes column types across
files, and lets the Parquet reader prune columns and push filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # food delivery
    "delivery_events": _schema(
        ("visitor_uuid", _S), ("user_id", _L), ("device_type", _S), ("city_id", _I), ("source", _S),
        ("first_date", _DATE), ("visit_id", _L), ("event", _S), ("datetime", _TS), ("log_date", _DATE),
        ("rest_id", _S), ("object_id", _L), ("order_id", _L), ("revenue", _D), ("delivery", _D),
        ("commission", _D)),
    "delivery_partners": _schema(("rest_id", _S), ("city_id", _I), ("chain", _S), ("type", _S)),
    "delivery_dishes": _schema(("object_id", _L), ("rest_id", _S), ("name", _S), ("spicy", _I),
                               ("fish", _I), ("meat", _I)),
    # app unit economics
    "app_visits": _schema(("user_id", _L), ("region", _S), ("device", _S), ("channel", _S),
                          ("session_start", _TS), ("session_end", _TS)),
    "app_orders": _schema(("user_id", _L), ("event_dt", _TS), ("revenue", _D)),
    "app_costs": _schema(("dt", _DATE), ("channel", _S), ("costs", _D)),
    # investing-app experiment
    "trial_events": _schema(
        ("user_id", _S), ("country_code", _S), ("platform", _S), ("first_ts", _TS), ("first_dt", _DATE),
        ("event_ts", _TS), ("event_name", _S), ("amount", _D), ("asset", _S), ("risk_level", _S),
        ("ab_test", _S), ("ab_group", _S)),
    # listings
    "flats": _schema(
        ("id", _L), ("city_id", _S), ("type_id", _S), ("total_area", _D), ("rooms", _I), ("balcony", _D),
        ("ceiling_height", _D), ("floor", _I), ("ponds_around3000", _I), ("parks_around3000", _I),
        ("airports_nearest", _D), ("is_apartment", _I), ("open_plan", _I)),
    "flat_ads": _schema(("id", _L), ("first_day_exposition", _DATE), ("days_exposition", _D),
                        ("last_price", _D)),
    "localities": _schema(("city_id", _S), ("city", _S)),
    # funding
    "company_rounds": _schema(
        ("company_id", _L), ("name", _S), ("category_code", _S), ("status", _S), ("founded_at", _DATE),
        ("closed_at", _DATE), ("domain", _S), ("network_username", _S), ("country_code", _S),
        ("investment_rounds", _I), ("funding_rounds", _I), ("funding_total", _D), ("milestones", _I),
        ("funding_round_id", _L), ("round_company_id", _L), ("funded_at", _DATE),
        ("funding_round_type", _S), ("raised_amount", _D), ("pre_money_valuation", _D),
        ("participants", _I), ("is_first_round", _I), ("is_last_round", _I)),
    "acquisitions": _schema(("id", _L), ("acquiring_company_id", _L), ("acquired_company_id", _L),
                            ("term_code", _S), ("price_amount", _L), ("acquired_at", _DATE)),
    # people and funds
    "people": _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("company_id", _L),
                      ("network_username", _S)),
    "education": _schema(("id", _L), ("person_id", _L), ("institution", _S), ("graduated_at", _DATE)),
    "degrees": _schema(("id", _L), ("object_id", _S), ("degree_type", _S), ("subject", _S)),
    "funds": _schema(("id", _L), ("name", _S), ("network_username", _S)),
    # generic order tables
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
                      ("o_orderdate", _TS), ("o_orderpriority", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: tuple[str, ...] = ("", "NA", "NaN", "nan", "null", "None"),
             timestamp_format: str | None = None) -> DataFrame:
    """Read a headed CSV file or folder whose types need not be known; `csv.read_records`
    is the stricter intake.

    The listed tokens are NULL in every column, before any type is applied. With a
    schema, columns are typed as declared, timestamps parsed with `timestamp_format`
    when given, and values that do not fit are NULL. Without one, each column gets the
    first of long, double and timestamp that fits all its values, or stays text; that
    costs one more pass."""
    text = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    text = text.select(*[F.when(~F.col(f"`{c}`").isin(*null_values), F.col(f"`{c}`")).alias(c)
                         for c in text.columns])

    def typed(name: str, kind: str) -> Column:
        column = F.col(f"`{name}`")
        if timestamp_format and kind.startswith("timestamp"):
            return F.try_to_timestamp(column, F.lit(timestamp_format)).cast(kind)
        return column.try_cast(kind)

    if schema is not None:
        kinds = {field.name: field.dataType.simpleString() for field in schema.fields}
    else:
        candidates = ("bigint", "double", "timestamp_ntz")
        fits = text.agg(*[(F.count(typed(c, kind)) == F.count(F.col(f"`{c}`"))).alias(f"{i} {kind}")
                          for i, c in enumerate(text.columns) for kind in candidates]).first()
        kinds = {c: next((kind for kind in candidates if fits[f"{i} {kind}"]), "string")
                 for i, c in enumerate(text.columns)}
    return text.select(*[typed(name, kind).alias(name) for name, kind in kinds.items()])
