"""Jobs that write tables, incremental streams, and reports without fixed SQL."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import delivery, funding, listings, refresh, trial
from ledgerlens.streaming import jobs
from tests.compare import assert_rows_match
from tests.conftest import duck_for


def _split_shuffled(src: str, dest_dir: str, parts: int, seed: int = 7) -> list[str]:
    """Write the rows of one Parquet file into `parts` files in a random row order."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    files = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(chunk), path)
        files.append(path)
    return files


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def stream_dirs():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return base


def test_orders_stream_equals_batch_after_restart(spark, sf001, stream_dirs):
    staging, source = os.path.join(stream_dirs, "staging"), os.path.join(stream_dirs, "delivery_events.parquet")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_shuffled(os.path.join(sf001, "delivery_events.parquet"), staging, 6)
    out = os.path.join(stream_dirs, "out")
    for f in files[:3]:
        shutil.copy(f, source)
    jobs.delivery_orders_stream(spark, stream_dirs, out_dir=out, max_files_per_trigger=1).count()
    for f in files[3:]:
        shutil.copy(f, source)
    # a second run resumes from the saved progress and only reads the new files
    streamed = jobs.delivery_orders_stream(spark, stream_dirs, out_dir=out, max_files_per_trigger=1)
    ev = spark.read.parquet(os.path.join(sf001, "delivery_events.parquet")).where(F.col("event") == "order")
    assert_rows_match(_rows(streamed), _rows(jobs.orders_per_day(ev)))


def test_active_users_stream_equals_batch(spark, sf001, stream_dirs):
    source = os.path.join(stream_dirs, "app_visits.parquet")
    os.makedirs(source)
    _split_shuffled(os.path.join(sf001, "app_visits.parquet"), source, 4)
    streamed = jobs.app_active_users_stream(spark, stream_dirs, out_dir=os.path.join(stream_dirs, "out"),
                                            max_files_per_trigger=1)
    visits = spark.read.parquet(os.path.join(sf001, "app_visits.parquet"))
    batch = jobs.active_per_day(visits.select(F.to_date("session_start").alias("date"), "channel", "user_id"))
    assert_rows_match(_rows(streamed), _rows(batch))


def test_cumulative_arpu_stream_equals_batch(spark, sf001, stream_dirs):
    source = os.path.join(stream_dirs, "trial_events.parquet")
    os.makedirs(source)
    _split_shuffled(os.path.join(sf001, "trial_events.parquet"), source, 4)
    streamed = jobs.trial_cumulative_arpu_stream(spark, stream_dirs, out_dir=os.path.join(stream_dirs, "out"),
                                                 max_files_per_trigger=1)
    assert_rows_match(_rows(streamed), _rows(trial.cumulative_arpu(spark, sf001)), rel=1e-9, abs_=1e-6)


ABANDONED_SQL = """
SELECT visit_id, object_id, (SELECT min(user_id) FROM delivery_events u WHERE u.visit_id = e.visit_id) AS user_id,
       max(datetime) AS last_added
FROM delivery_events e WHERE event = 'add_to_cart' AND object_id IS NOT NULL
 AND visit_id NOT IN (SELECT visit_id FROM delivery_events WHERE event = 'order') GROUP BY visit_id, object_id
"""


def test_abandoned_carts_stream_drops_visits_that_order_later(spark, data_dir, stream_dirs):
    source, staging = os.path.join(stream_dirs, "delivery_events.parquet"), os.path.join(stream_dirs, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    files = _split_shuffled(os.path.join(data_dir, "delivery_events.parquet"), staging, 4)
    shutil.copy(files[0], source)
    before = jobs.delivery_abandoned_carts_stream(spark, stream_dirs, f"{stream_dirs}/out").select("visit_id")
    for file in files[1:]:
        shutil.copy(file, source)
    after = jobs.delivery_abandoned_carts_stream(spark, stream_dirs, f"{stream_dirs}/out", 2)
    assert before.subtract(after.select("visit_id")).count() > 0
    assert_rows_match(_rows(after), duck_for(data_dir).execute(ABANDONED_SQL).fetchall())
    assert spark.table("delivery_abandoned_carts").count() == after.count()


def test_active_users_history_in_any_order_and_loaded_twice(spark, data_dir, stream_dirs):
    source = os.path.join(stream_dirs, "delivery_events.parquet")
    os.makedirs(source)
    files = _split_shuffled(os.path.join(data_dir, "delivery_events.parquet"), source, 3)
    shutil.copy(files[0], os.path.join(source, "again.parquet"))
    found = {tuple(row)[:3]: row.approx_users for row in jobs.delivery_active_users_history(
        spark, stream_dirs, f"{stream_dirs}/out", max_files_per_trigger=1).collect()}
    exact = duck_for(data_dir).execute(" UNION ALL ".join(
        f"SELECT '{g}', CAST(date_trunc('{g}', log_date) AS DATE), city_id, count(DISTINCT user_id) FROM delivery_events "
        f"GROUP BY ALL" for g in ("day", "week", "month"))).fetchall()
    assert found.keys() == {row[:3] for row in exact}
    assert all(abs(found[key] - n) <= 0.05 * n for *key, n in exact for key in [tuple(key)])
    stored = spark.read.parquet(f"{stream_dirs}/out/streams/active_users_history/*/days")
    assert stored.groupBy("log_date", "city_id", "batch_id").count().where("count > 1").count() == 0


def test_ingest_is_repeatable(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, os.path.basename(data_dir))
    first = _rows(refresh.delivery_events_ingest(spark, data_dir, out_dir=out))
    second = _rows(refresh.delivery_events_ingest(spark, data_dir, out_dir=out))
    assert_rows_match(first, second)
    run = refresh.latest_run(spark, "delivery_ingest", out)
    clean = spark.read.parquet(f"{run}/clean")
    assert clean.count() == clean.distinct().count() == sum(r[4] for r in first)
    raw = spark.read.parquet(os.path.join(data_dir, "delivery_events.parquet"))
    assert sum(r[1] for r in first) == raw.count()
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() == sum(r[2] for r in first)


def test_ingest_merges_repeats_after_the_shuffle(spark, sf001, scratch_dir, monkeypatch):
    plans = []

    def rebalanced(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return df

    monkeypatch.setattr(type(spark.range(0)), "hint", rebalanced)
    refresh.delivery_events_ingest(spark, sf001, out_dir=os.path.join(scratch_dir, "merged"))
    above = next(plan[:i] for plan in plans for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert all("Aggregate" not in line for line in plans[0][len(above):])


def test_refresh_tables_equal_their_reports(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "listing")
    counts = {r.table_name: r.row_count for r in refresh.listing_market_report(spark, sf001, out_dir=out).collect()}
    assert counts == {"listings_time_on_market": listings.time_on_market(spark, sf001).count(),
                      "listings_seasonality": listings.seasonality(spark, sf001).count(),
                      "listings_locality_ranking": listings.locality_ranking(spark, sf001).count()}
    run = refresh.latest_run(spark, "listing_market", out)
    written = spark.read.parquet(f"{run}/listings_seasonality")
    assert_rows_match(_rows(written), _rows(listings.seasonality(spark, sf001)))
    # a second run goes to a new folder; the first stays as it was
    refresh.listing_market_report(spark, sf001, out_dir=out).collect()
    assert refresh.latest_run(spark, "listing_market", out) > run
    assert spark.read.parquet(f"{run}/listings_seasonality").count() == counts["listings_seasonality"]


def test_dau_approx_within_five_percent(spark, data_dir):
    approx = {(r[0], r[1]): r[2] for r in delivery.dau_approx(spark, data_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in delivery.daily_active_users(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_limits_approx_ranks(spark, data_dir):
    con = duck_for(data_dir)
    for col, p, value in listings.limits_approx(spark, data_dir).collect():
        values = sorted(x[0] for x in con.execute(f"SELECT {col} FROM flats WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        target = int(np.ceil(p * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks, f"{col} {value} not a value of the column"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_column_profile(spark, data_dir):
    prof = funding.column_profile(spark, data_dir).orderBy("position").collect()
    raw = spark.read.parquet(os.path.join(data_dir, "company_rounds.parquet"))
    assert [r.column_name for r in prof] == raw.columns
    for r in prof:
        assert r.non_null == raw.where(F.col(r.column_name).isNotNull()).count()
        assert r.nulls == r.rows - r.non_null


def test_bootstrap_is_reproducible_and_brackets_the_difference(spark, sf001):
    a = _rows(trial.bootstrap_quantiles(spark, sf001, replicates=300))
    b = _rows(trial.bootstrap_quantiles(spark, sf001, replicates=300))
    assert a == b and len(a) == 3
    for p, cq, tq, diff, lo, hi in a:
        assert lo <= diff <= hi or abs(diff) < 1e-9


def test_bootstrap_intervals_close_to_classic_resampling(spark, sf001):
    """All three intervals against a classic same-size resampling of the payers."""
    payers = {}
    for g, total in trial._payers(spark, sf001).select("ab_group", "total").collect():
        payers.setdefault(g, []).append(float(total))
    rng = np.random.default_rng(1)
    c, t = np.array(payers["control"]), np.array(payers["test"])
    ps = [25, 50, 75]
    diffs = np.array([np.percentile(rng.choice(t, t.size), ps) - np.percentile(rng.choice(c, c.size), ps)
                      for _ in range(20_000)])
    limits = np.percentile(diffs, [2.5, 97.5], axis=0).T
    rows = trial.bootstrap_quantiles(spark, sf001).orderBy("p").collect()
    for row, (lo, hi) in zip(rows, limits, strict=True):
        assert abs(row.ci_low - lo) <= 0.1 * (hi - lo) and abs(row.ci_high - hi) <= 0.1 * (hi - lo)


def test_kmeans_elbow_and_clusters(spark, sf001):
    elbow = {r.k: r.wcss for r in delivery.partner_kmeans_elbow(spark, sf001, max_k=4).collect()}
    n = delivery.partner_features(spark, sf001).where("avg_revenue IS NOT NULL").count()
    assert abs(elbow[1] - 3 * n) < 1e-6 * n
    assert elbow[1] > elbow[2] > elbow[3] > elbow[4]
    clusters = delivery.partner_clusters(spark, sf001).orderBy("cluster").collect()
    assert [r.cluster for r in clusters] == [0, 1, 2, 3]
    assert sum(r.restaurants for r in clusters) == n


def _least_cost(points, k, restarts=60):
    """Within-cluster sum of squares of the best of many k-means runs in NumPy."""
    rng, best = np.random.default_rng(k), np.inf
    for _ in range(restarts):
        centres = points[rng.integers(len(points))][None]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        cost = np.inf
        while True:
            distance = ((points[:, None] - centres) ** 2).sum(2)
            label, new = distance.argmin(1), distance.min(1).sum()
            if new >= cost * (1 - 1e-9):
                break
            cost = new
            centres = np.array([points[label == i].mean(0) if (label == i).any() else centres[i] for i in range(k)])
        best = min(best, cost)
    return best


def test_each_run_replaces_what_its_tables_show(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.people_report_refresh(spark, data_dir, out)
    written = refresh.people_report_refresh(spark, data_dir, out)
    for name, n in _rows(written):
        assert spark.table(name).count() == n
    assert spark.table("people_with_education").count() == spark.read.parquet(f"{data_dir}/people.parquet").count()
