"""End-to-end jobs that recompute a family of reports and write each as a table.

Each run of a job writes its tables into a new folder of its own,
<root>/<job>/run=<UTC time>-<random>, where <root> is the output folder given
or a subfolder of the cluster's shared checkpoint directory. A run writes its
manifest (table name and row count, read back from the written files) last, and
then points the view of each table's name at its own files. So a view always
shows one finished run, the newest, and replaces what it showed before; readers
of files find the same run with `latest_run`. Old run folders are kept.
The reports are deterministic, so a rerun after a stop gives the same tables
as one uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.relational import dealt_by
from ledgerlens.plans import app, delivery, funding, listings, people, trial
from ledgerlens.session import output_root
from ledgerlens.sources import read_table

Report = Callable[[SparkSession, str], DataFrame]


MANIFEST = "_manifest"


def write_tables(spark: SparkSession, base_dir: str, reports: dict[str, Report], folder: str) -> DataFrame:
    """Run the reports in order and store each result; see `store_tables`."""
    return store_tables(spark, ((name, report(spark, base_dir)) for name, report in reports.items()), folder)


def store_tables(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], folder: str) -> DataFrame:
    """Write each table to folder/<name> in order, then the manifest, then show the
    tables as views of their names. Returns the manifest (table_name, row_count).
    The folder must be new."""
    counts = []
    for name, table in tables:
        path = f"{folder}/{name}"
        table.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "table_name string, row_count long")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    for name, _ in counts:
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{folder}/{name}`")
    return manifest


def _run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@contextmanager
def shared(*inputs: DataFrame) -> Iterator[None]:
    """Keep the results of these plans on the executors' disks while several reports
    run. Spark uses them wherever a report contains the same plan."""
    kept = [df.persist(StorageLevel.DISK_ONLY) for df in inputs]
    try:
        yield
    finally:
        for df in kept:
            df.unpersist()


def run_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """A new run folder of the job."""
    return f"{output_root(spark, out_dir)}/{job}/run={_run_id()}"


def latest_run(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder of the newest finished run of a job (one whose manifest exists)."""
    job_dir = f"{output_root(spark, out_dir)}/{job}"
    runs = spark.read.option("basePath", job_dir).parquet(f"{job_dir}/run=*/{MANIFEST}")
    newest = runs.agg(F.max(F.col("run").cast("string"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no finished run of {job} under {job_dir}")
    return f"{job_dir}/run={newest}"


def delivery_dashboard_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delivery dashboard's seven tables for its city and period."""
    return write_tables(spark, base_dir, {
        "delivery_daily_ordering_users": delivery.daily_ordering_users,
        "delivery_daily_conversion_rate": delivery.daily_conversion_rate,
        "delivery_monthly_order_commission": delivery.monthly_order_commission,
        "delivery_top_partners_by_commission": delivery.top_partners_by_commission,
        "delivery_top_dishes_of_top_partners": delivery.top_dishes_of_top_partners,
        "delivery_retention_curve": delivery.retention_curve,
        "delivery_retention_by_month": delivery.retention_by_month,
    }, run_folder(spark, out_dir, "delivery_dashboard"))


def delivery_growth_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Funnels, RFM segments and restaurant clusters of the delivery app."""
    return write_tables(spark, base_dir, {
        "delivery_funnel": delivery.funnel,
        "delivery_funnel_by_device": delivery.funnel_by_device,
        "delivery_rfm_segments": delivery.rfm_segments,
        "delivery_partner_features": delivery.partner_features,
        "delivery_partner_clusters": delivery.partner_clusters,
    }, run_folder(spark, out_dir, "delivery_growth"))


def app_unit_economics_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Source checks first (kept as a report table), then the eleven unit-economics tables."""
    folder = run_folder(spark, out_dir, "app_unit_economics")
    write_tables(spark, base_dir, {"app_source_checks": app.source_checks}, f"{folder}/checks")
    reports = {
        "app_user_profiles": app.user_profiles,
        "app_active_users": app.active_users,
        "app_stickiness": app.stickiness,
        "app_cohort_cac": app.cohort_cac,
        "app_monthly_ltv_roi": app.monthly_ltv_roi,
        "app_weekly_channel_ltv_roi": app.weekly_channel_ltv_roi,
        "app_bracket_retention": app.bracket_retention,
        "app_cohort_conversion": app.cohort_conversion,
        "app_spend_trend": app.spend_trend,
        "app_payback_curve": app.payback_curve,
        "app_roi_matrix": app.roi_matrix,
    }
    with shared(app.profiles(spark, base_dir)):
        return write_tables(spark, base_dir, reports, folder)


def trial_experiment_readout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assignment checks first, then arm funnels, metric tests, cumulative views and bootstrap."""
    return write_tables(spark, base_dir, {
        "trial_arm_contamination": trial.arm_contamination,
        "trial_arm_balance": trial.arm_balance,
        "trial_arm_enrollment": trial.arm_enrollment,
        "trial_funnel_by_arm": trial.funnel_by_arm,
        "trial_compare_arpu": trial.compare_arpu,
        "trial_compare_conversion": trial.compare_conversion,
        "trial_compare_repeat_conversion": trial.compare_repeat_conversion,
        "trial_compare_arppu": trial.compare_arppu,
        "trial_stratified_conversion": trial.stratified_conversion,
        "trial_cumulative_arpu": trial.cumulative_arpu,
        "trial_cumulative_p_value": trial.cumulative_p_value,
        "trial_bootstrap_quantiles": trial.bootstrap_quantiles,
    }, run_folder(spark, out_dir, "trial_readout"))


def funding_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the export, then the funding, acquisition and round reports."""
    folder = run_folder(spark, out_dir, "funding")
    write_tables(spark, base_dir, {"funding_split_report": funding.split_report}, f"{folder}/checks")
    return write_tables(spark, base_dir, {
        "funding_companies": funding.companies,
        "funding_rounds": funding.rounds,
        "funding_by_year": funding.by_year,
        "funding_by_month": funding.by_month,
        "funding_funded_or_acquired": funding.funded_or_acquired,
        "funding_token_price_acquisitions": funding.token_price_acquisitions,
        "funding_price_fences": funding.price_fences,
        "funding_price_by_category": funding.price_by_category,
        "funding_round_count_distribution": funding.round_count_distribution,
        "funding_rounds_by_status": funding.rounds_by_status,
    }, folder)


def people_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """People with their education, company headcounts and the education gap by company size."""
    staff = read_table(spark, base_dir, "people").withColumnRenamed("id", "person_id")
    education = read_table(spark, base_dir, "education")
    return store_tables(spark, {
        "people_with_education": people.people_with_education(staff, education),
        "people_headcount_distribution": people.headcount_distribution(staff),
        "people_education_gap_by_company_size": people.education_gap_by_company_size(staff, education),
    }.items(), run_folder(spark, out_dir, "people"))


def listing_market_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three listing-market tables."""
    with shared(listings.clean_flats_of(read_table(spark, base_dir, "flats"))):
        return write_tables(spark, base_dir, {
            "listings_time_on_market": listings.time_on_market,
            "listings_seasonality": listings.seasonality,
            "listings_locality_ranking": listings.locality_ranking,
        }, run_folder(spark, out_dir, "listing_market"))


# ---------------------------------------------------------------- ingest

EVENT_NAMES = delivery.FUNNEL_STEPS


def event_problems() -> F.Column:
    """The first reason a delivery event row is invalid, or NULL when it is valid."""
    is_order = F.col("event") == "order"
    return (F.when(~F.coalesce(F.col("event").isin(*EVENT_NAMES), F.lit(False)), F.lit("unknown_event"))
            .when(F.col("datetime").isNull() | F.col("log_date").isNull(), F.lit("missing_time"))
            .when(F.col("log_date") != F.to_date("datetime"), F.lit("log_date_mismatch"))
            .when(is_order & F.col("order_id").isNull(), F.lit("order_without_id"))
            .when(~is_order & (F.col("order_id").isNotNull() | F.col("revenue").isNotNull() |
                               F.col("commission").isNotNull()), F.lit("order_fields_on_non_order")))


def delivery_events_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the event log with its declared schema, quarantine invalid rows with a
    reason, write one copy of each valid row to a clean table partitioned by
    log_date, and report per log_date what was read, rejected, de-duplicated and kept.

    Each run writes both tables into a new run folder and its per-date report
    as the manifest, last; a rerun after a stop gives the same tables as one
    full run, without doubled rows."""
    folder = run_folder(spark, out_dir, "delivery_ingest")
    events = read_table(spark, base_dir, "delivery_events")
    raw = events.withColumn("reason", event_problems())
    raw.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    clean = dealt_by(events, events.columns).where(event_problems().isNull()).distinct()
    # tasks of even size that hold few dates each, so that few files are written per date
    clean.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(f"{folder}/clean")
    kept = spark.read.schema(clean.schema).parquet(f"{folder}/clean").groupBy("log_date").agg(F.count(F.lit(1)).alias("kept_rows"))
    read = raw.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count_if(F.col("reason").isNotNull()).alias("invalid_rows"))
    out = read.join(kept, read["log_date"].eqNullSafe(kept["log_date"]), "left").select(
        read["log_date"], F.col("rows_read").cast("long"), F.col("invalid_rows").cast("long"),
        F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("_kept"))
    report = out.select("log_date", "rows_read", "invalid_rows",
                        (F.col("rows_read") - F.col("invalid_rows") - F.col("_kept")).alias("repeat_rows"),
                        F.col("_kept").alias("kept_rows"))
    report.write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")
