"""Small cases with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_ratio
from ledgerlens.operators.profiling import histogram
from ledgerlens.plans import delivery, refresh
from ledgerlens.sources.tables import SCHEMAS, read_csv
from ledgerlens.streaming import jobs


def _events(spark, rows, folder):
    """Write a delivery log; each row names only the columns it needs."""
    fields = SCHEMAS["delivery_events"].fieldNames()
    base = {"visitor_uuid": "v", "device_type": "Mobile", "city_id": 7, "source": "a", "visit_id": 1,
            "event": "main_page"}
    spark.createDataFrame([tuple((base | row).get(f) for f in fields) for row in rows],
                          SCHEMAS["delivery_events"]).coalesce(1).write.parquet(f"{folder}/delivery_events.parquet")
    return folder


def _visit(user, first, day, **more):
    return {"user_id": user, "first_date": first, "log_date": day,
            "datetime": dt.datetime(day.year, day.month, day.day, 12)} | more


def test_ratio_just_below_a_tie_of_a_large_count(spark):
    row = spark.createDataFrame([(450, 3_000_001), (450, 3_000_000), (1, 0)], "a long, b long").select(
        exact_ratio(F.col("a"), F.col("b"), 2).alias("r")).collect()
    assert [r.r for r in row] == [Decimal("0.01"), Decimal("0.02"), None]


def test_histogram_puts_a_value_on_an_edge_into_the_bin_it_opens(spark):
    values = spark.createDataFrame([(i / 10,) for i in range(1, 11)], "x double")
    bins = histogram(values, "x", 9).orderBy("bin").collect()
    for row in bins:
        inside = [i / 10 for i in range(1, 11)
                  if row.lower <= i / 10 and (i / 10 < row.upper or row.bin == 8)]
        assert row.rows == len(inside)
    assert sum(row.rows for row in bins) == 10


def test_retention_counts_users_by_days_since_their_first_visit(spark):
    may = dt.date(2021, 5, 3)
    rows = [_visit(1, may, may), _visit(1, may, may + dt.timedelta(2)), _visit(2, may, may),
            _visit(3, may, may), _visit(3, may, may + dt.timedelta(2)), _visit(4, may, may + dt.timedelta(8)),
            _visit(None, may, may), _visit(5, may, may, city_id=8)]
    folder = _events(spark, rows, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = {r.day_since_install: (r.retained_users, r.retention_rate)
             for r in delivery.retention_curve(spark, folder).collect()}
    assert found == {0: (3, Decimal("1.00")), 2: (2, Decimal("0.67"))}


def test_commission_is_the_rate_times_the_basket(spark):
    day = dt.date(2021, 5, 3)
    order = _visit(1, day, day, event="order", order_id=5, revenue=200.0, commission=0.1)
    folder = _events(spark, [order, order], tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    row = delivery.segment_breakdown(spark, folder).first()
    assert (row.orders, row.revenue, row.commission) == (1, 200.0, 20.0)


def test_ingest_of_a_log_without_a_valid_row(spark):
    day = dt.date(2021, 5, 3)
    folder = _events(spark, [_visit(1, day, day, event="unheard_of")], tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    row = refresh.delivery_events_ingest(spark, folder, f"{folder}/out").first()
    assert (row.rows_read, row.invalid_rows, row.kept_rows) == (1, 1, 0)


def test_stream_starts_on_a_batch_without_orders(spark):
    day = dt.date(2021, 5, 3)
    folder = _events(spark, [_visit(1, day, day)], tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert jobs.delivery_orders_stream(spark, folder, f"{folder}/out").count() == 0


def test_csv_with_missing_value_tokens_in_a_numeric_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/in.csv", "w") as out:
        out.write("id,amount,at\n1,2.5,2024-01-02 03:04:05\n2,NA,NaN\n3,4,2024-01-03 00:00:00\n")
    rows = read_csv(spark, f"{folder}/in.csv")
    assert dict(rows.dtypes) == {"id": "bigint", "amount": "double", "at": "timestamp_ntz"}
    assert [r.amount for r in rows.orderBy("id").collect()] == [2.5, None, 4.0]
