"""Payer-analytics reports against their reference SQL, on the regular and the
odd tables, and on a small built case with zero amounts and repeated rows."""

import datetime as dt

import pytest

from ledgerlens.plans import purchases
from ledgerlens.plans import purchases_sql as sql
from tests.compare import check_against_sql
from tests.conftest import duck_for

CASES = [
    (purchases.purchase_summary, sql.PURCHASE_SUMMARY, None),
    (purchases.zero_purchase_share, sql.ZERO_PURCHASE_SHARE, None),
    (purchases.payer_activity, sql.PAYER_ACTIVITY, 1),
    (purchases.payer_share_by_segment, sql.PAYER_SHARE_BY_SEGMENT, 3),
]


@pytest.mark.parametrize("report,reference,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, report, reference, keys):
    check_against_sql(report(spark, data_dir), duck_for(data_dir), reference, rel=1e-9, abs_=1e-6,
                      key_count=keys)


@pytest.fixture(scope="module")
def small_dir(spark, scratch_dir):
    t = dt.datetime(2024, 5, 1, 10, 0)
    visits = [(1, "north", "ios", "organic", t, t), (1, "south", "web", "organic", t + dt.timedelta(days=1), None),
              (2, "north", "android", "search_ads", t, t), (2, "north", "android", "search_ads", t, t),
              (3, "south", "web", "organic", t, t)]
    # user 1 pays, user 2 only makes a zero-amount purchase (logged twice), user 4 buys without a session
    orders = [(1, t, 5.0), (1, t + dt.timedelta(hours=1), 7.0), (2, t, 0.0), (2, t, 0.0), (4, t, 3.0)]
    folder = f"{scratch_dir}/small_purchases"
    spark.createDataFrame(visits, "user_id long, region string, device string, channel string, "
                                  "session_start timestamp, session_end timestamp") \
        .write.mode("overwrite").parquet(f"{folder}/app_visits.parquet")
    spark.createDataFrame(orders, "user_id long, event_dt timestamp, revenue double") \
        .write.mode("overwrite").parquet(f"{folder}/app_orders.parquet")
    return folder


def test_small_case_by_hand(spark, small_dir):
    s = purchases.purchase_summary(spark, small_dir).first()
    assert (s.purchases, s.buyers, s.total_revenue, s.median_amount) == (4, 3, 15.0, 4.0)
    z = purchases.zero_purchase_share(spark, small_dir).first()
    assert (z.purchases, z.zero_purchases, z.buyers, z.zero_only_buyers) == (4, 1, 3, 1)
    act = {r.user_class: r for r in purchases.payer_activity(spark, small_dir).collect()}
    assert (act["payer"].users, act["payer"].sessions, act["payer"].purchases) == (2, 2, 3)
    assert (act["non_payer"].users, act["non_payer"].sessions, act["non_payer"].purchases) == (2, 2, 1)
    seg = {(r.level, r.region, r.device): (r.users, r.payers) for r in
           purchases.payer_share_by_segment(spark, small_dir).collect()}
    assert seg[("all", None, None)] == (3, 1)
    assert seg[("region", "north", None)] == (2, 1)
    assert seg[("region_device", "north", "android")] == (1, 0)
    assert seg[("region_device", "south", "web")] == (1, 0)
