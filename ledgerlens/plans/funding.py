"""Startup funding and acquisition reports from a denormalised export.

The export holds one row per funding round with its company's columns
repeated (and one row with an empty round half for companies without
rounds). It is split into a company table and a round table first; the
reports then run on those.

Every function takes (spark, base_dir, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import trunc_long
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.profiling import box_summary, column_profile as column_profile_of, describe, histogram
from ledgerlens.operators.quantiles import exact_median, exact_quantile_row
from ledgerlens.operators.relational import scalar_row
from ledgerlens.session import written_once
from ledgerlens.sources import read_table

COMPANY_COLUMNS = ["company_id", "name", "category_code", "status", "founded_at", "closed_at", "domain",
                   "network_username", "country_code", "investment_rounds", "funding_rounds", "funding_total",
                   "milestones"]
ROUND_COLUMNS = ["funding_round_id", "round_company_id", "funded_at", "funding_round_type", "raised_amount",
                 "pre_money_valuation", "participants", "is_first_round", "is_last_round"]
REPORT_YEAR = 2013
MIN_ROUNDS_PER_YEAR = 51
MIN_DEALS_PER_CATEGORY = 50
PRICE_CAP_QUANTILE = 0.99
TOKEN_PRICE = 1


def _export(spark, base_dir):
    return read_table(spark, base_dir, "company_rounds")


def _acquisitions(spark, base_dir):
    return read_table(spark, base_dir, "acquisitions")


# ---------------------------------------------------------------- splitting the export

def companies_of(export: DataFrame) -> DataFrame:
    """Distinct company records of the export (rows without company_id left out)."""
    return export.where(F.col("company_id").isNotNull()).select(*COMPANY_COLUMNS).distinct()


def rounds_of(export: DataFrame) -> DataFrame:
    """Distinct rounds of the export, with the source's swapped first/last flags put right."""
    rounds = export.where(F.col("funding_round_id").isNotNull()).select(*ROUND_COLUMNS).distinct()
    return rounds.select("funding_round_id", F.col("round_company_id").alias("company_id"), "funded_at",
                         "funding_round_type", "raised_amount", "pre_money_valuation", "participants",
                         F.col("is_last_round").alias("is_first_round"),
                         F.col("is_first_round").alias("is_last_round"))


def companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company table: one row per distinct company record."""
    return companies_of(_export(spark, base_dir))


def rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The round table: one row per distinct round."""
    return rounds_of(_export(spark, base_dir))


def split_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many repeated company and round records the split dropped."""
    export = _export(spark, base_dir)
    comp = export.where(F.col("company_id").isNotNull())
    rnd = export.where(F.col("funding_round_id").isNotNull())
    parts = [
        comp.agg(F.lit("companies").alias("table_name"), F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct(*COMPANY_COLUMNS)).alias("kept")),
        rnd.agg(F.lit("rounds").alias("table_name"), F.count(F.lit(1)).alias("records"),
                F.count_distinct(F.struct(*ROUND_COLUMNS)).alias("kept")),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", F.col("records").cast("long"), F.col("kept").cast("long"),
                      (F.col("records") - F.col("kept")).cast("long").alias("repeats_dropped"))


def funded_of(companies_df: DataFrame) -> DataFrame:
    """Companies that raised or made investments, or were acquired."""
    cond = (F.coalesce(F.col("investment_rounds") > 0, F.lit(False)) |
            F.coalesce(F.col("funding_rounds") > 0, F.lit(False)) |
            F.coalesce(F.col("status") == "acquired", F.lit(False)))
    return companies_df.where(cond)


def _funded(spark, base_dir):
    return funded_of(companies(spark, base_dir))


def funded_or_acquired(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population of the funding reports."""
    return _funded(spark, base_dir).select("company_id", "name", "category_code", "status", "funding_rounds",
                                           "funding_total")


# ---------------------------------------------------------------- rounds

def by_year(spark: SparkSession, base_dir: str, min_rounds: int = MIN_ROUNDS_PER_YEAR) -> DataFrame:
    """Per funding year with at least `min_rounds` amounts: count, mean and median, as whole numbers."""
    ex = _export(spark, base_dir).where(F.col("funded_at").isNotNull()) \
        .select(F.year("funded_at").alias("year"), "raised_amount")
    per = ex.groupBy("year").agg(
        F.count("raised_amount").cast("long").alias("rounds"), F.avg("raised_amount").alias("_mean"))
    per = per.where(F.col("rounds") >= min_rounds).join(exact_median(ex, "raised_amount", ["year"], "_median"),
                                                        "year", "left")
    return per.select(
        "year", "rounds", trunc_long(F.col("_mean")).alias("mean_raised"),
        trunc_long(F.col("_median")).alias("median_raised"))


def by_month(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per month of one year: number of amounts and their median, as a whole number."""
    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    ex = _export(spark, base_dir).where((F.col("funded_at") >= F.lit(start).cast("date")) &
                                        (F.col("funded_at") < F.lit(end).cast("date"))) \
        .select(F.month("funded_at").alias("month"), "raised_amount")
    per = ex.groupBy("month").agg(F.count("raised_amount").cast("long").alias("rounds")) \
        .join(exact_median(ex, "raised_amount", ["month"], "_median"), "month", "left")
    return per.select("month", "rounds", trunc_long(F.col("_median")).alias("median_raised"))


def raised_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of raised amounts over distinct rounds."""
    return describe(rounds(spark, base_dir), "raised_amount")


def raised_trim(spark: SparkSession, base_dir: str, lo: float = 0.25, hi: float = 0.99) -> DataFrame:
    """Distinct rounds whose amount lies strictly between two interpolated percentiles."""
    rnd = rounds(spark, base_dir)
    q = exact_quantile_row(rnd, "raised_amount", [lo, hi])
    return rnd.where((F.col("raised_amount") > q[0]) & (F.col("raised_amount") < q[1])) \
        .select("funding_round_id", "company_id", "raised_amount")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of every column of the export."""
    return column_profile_of(_export(spark, base_dir))


# ---------------------------------------------------------------- companies

def total_histogram(spark: SparkSession, base_dir: str, bins: int = 70, lo: float = 0.25,
                    hi: float = 0.99) -> DataFrame:
    """Histogram of the funding totals strictly between two interpolated percentiles,
    over funded companies."""
    totals = written_once(_funded(spark, base_dir).where(F.col("funding_total").isNotNull()).select("funding_total"),
                          "funding-totals")
    q = exact_quantile_row(totals, "funding_total", [lo, hi])
    kept = (totals.where((F.col("funding_total") > q[0]) & (F.col("funding_total") < q[1]))
            .select(F.col("funding_total").cast("decimal(28,6)").alias("total")))
    return histogram(kept, "total", bins).withColumnRenamed("rows", "companies")


def username_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usernames that companies share with people or funds, with the records behind
    them: a check whether usernames can serve as a key. Case and outer white space
    don't count."""
    def usernames(table: str) -> DataFrame:
        rows = read_table(spark, base_dir, table).withColumn("username", clean_text("network_username"))
        return rows.where("username != ''")

    companies_with = usernames("company_rounds").groupBy("username").agg(
        F.count_distinct("company_id").alias("companies"))
    sources = [usernames(table).groupBy(F.lit(table).alias("source"), "username").agg(
        F.count(F.lit(1)).alias("records")) for table in ("people", "funds")]
    return (sources[0].unionByName(sources[1]).join(companies_with, "username")
            .select("source", "username", "records", "companies"))


def round_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funded companies and percent by number of funding rounds."""
    funded = _funded(spark, base_dir).where(F.col("funding_rounds").isNotNull())
    total = scalar_row(funded, n=F.count(F.lit(1)))["n"]
    per = funded.groupBy("funding_rounds").agg(F.count(F.lit(1)).cast("long").alias("companies"))
    return per.withColumn("pct", F.lit(100.0) * F.col("companies") / total)


def rounds_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rounds per status, beside the overall mean (to 3 places)."""
    funded = _funded(spark, base_dir)
    overall = scalar_row(funded, m=F.avg("funding_rounds"))["m"]
    per = funded.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.avg("funding_rounds").alias("mean_rounds"))
    return per.withColumn("overall_mean", F.round(overall, 3))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funded companies and share per category."""
    funded = _funded(spark, base_dir).where(F.col("category_code").isNotNull())
    total = scalar_row(funded, n=F.count(F.lit(1)))["n"]
    per = funded.groupBy("category_code").agg(F.count(F.lit(1)).cast("long").alias("companies"))
    return per.withColumn("share", F.col("companies") / total.cast("double"))


# ---------------------------------------------------------------- acquisitions

def token_price_acquisitions(spark: SparkSession, base_dir: str, max_price: int = TOKEN_PRICE) -> DataFrame:
    """Funded companies sold for a token price, one row each, with funding total and deals."""
    return _sold_for_a_token(_funded(spark, base_dir), _acquisitions(spark, base_dir), max_price)


def _sold_for_a_token(funded: DataFrame, acquisitions: DataFrame, max_price: int) -> DataFrame:
    deals = acquisitions.where(F.col("price_amount") <= max_price).select(
        F.col("id").alias("deal_id"), F.col("acquired_company_id").alias("company_id"))
    return funded.where(F.col("funding_total") > 0).join(deals, "company_id").groupBy("company_id").agg(
        F.min("name").alias("name"), F.min("category_code").alias("category_code"),
        F.max("funding_total").alias("funding_total"), F.count_distinct("deal_id").cast("long").alias("deals"))


def price_fences(spark: SparkSession, base_dir: str, k: float = 1.5, max_price: int = TOKEN_PRICE) -> DataFrame:
    """IQR fences fitted on token-price sales, and the percent of all funded
    companies at or beyond them."""
    funded = written_once(_funded(spark, base_dir).select("company_id", "name", "category_code", "funding_total"), "funded")
    fit = _sold_for_a_token(funded, _acquisitions(spark, base_dir), max_price)
    q = exact_quantile_row(fit, "funding_total", [0.25, 0.75])
    q1, q3 = q[0], q[1]
    iqr = q3 - q1
    lower, upper = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
    share = funded.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("funding_total") <= lower).alias("lo"),
                       F.count_if(F.col("funding_total") >= upper).alias("hi"))
    return share.select(q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"), lower.alias("lower"), upper.alias("upper"),
                        F.round(F.try_divide(F.lit(100.0) * F.col("lo"), F.col("n")), 2).alias("pct_low"),
                        F.round(F.try_divide(F.lit(100.0) * F.col("hi"), F.col("n")), 2).alias("pct_high"))


def price_by_category(spark: SparkSession, base_dir: str, min_deals: int = MIN_DEALS_PER_CATEGORY,
                      cap_quantile: float = PRICE_CAP_QUANTILE) -> DataFrame:
    """Mean, median and spread of positive prices per category with enough deals,
    after a quantile cap; both rules are fitted on all deals before either applies."""
    funded = _funded(spark, base_dir).select("company_id", "category_code")
    deals = _acquisitions(spark, base_dir).where(F.col("price_amount") > 0) \
        .select(F.col("acquired_company_id").alias("company_id"), "price_amount")
    joined = funded.join(deals, "company_id")
    cap = exact_quantile_row(joined, "price_amount", [cap_quantile])[0]
    counts = joined.where(F.col("category_code").isNotNull()).groupBy("category_code") \
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_deals).select("category_code")
    kept = joined.join(counts, "category_code", "left_semi").where(F.col("price_amount") <= cap)
    per = kept.groupBy("category_code").agg(
        F.count(F.lit(1)).cast("long").alias("deals"), F.avg("price_amount").alias("mean_price"),
        F.stddev_samp("price_amount").alias("std_price"))
    return per.join(exact_median(kept, "price_amount", ["category_code"], "median_price"), "category_code") \
        .select("category_code", "deals", "mean_price", "median_price", "std_price")


def acquisition_price_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of positive acquisition prices."""
    deals = _acquisitions(spark, base_dir).where(F.col("price_amount") > 0)
    return box_summary(deals, "price_amount")


def acquisition_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyer and target ids of the acquisitions are known companies."""
    known = _export(spark, base_dir).where(F.col("company_id").isNotNull()) \
        .select(F.col("company_id").alias("id")).distinct().withColumn("_known", F.lit(1))
    acq = _acquisitions(spark, base_dir)
    roles = acq.select(F.inline(F.array(
        F.struct(F.lit("acquiring").alias("role"), F.col("acquiring_company_id").alias("id")),
        F.struct(F.lit("acquired").alias("role"), F.col("acquired_company_id").alias("id")))))
    flagged = roles.join(known, "id", "left")
    ids = flagged.where(F.col("id").isNotNull()).groupBy("role", "id").agg(F.max("_known").alias("_known"))
    per_id = ids.groupBy("role").agg(F.count(F.lit(1)).alias("distinct_ids"), F.count("_known").alias("known"))
    per_deal = flagged.groupBy("role").agg(F.count_if(F.col("_known").isNull()).alias("deals_with_unknown"))
    spine = spark.createDataFrame([("acquiring",), ("acquired",)], "role string")
    out = spine.join(per_id, "role", "left").join(per_deal, "role", "left")
    distinct_ids = F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long")
    known_n = F.coalesce(F.col("known"), F.lit(0)).cast("long")
    return out.select("role", distinct_ids.alias("distinct_ids"), known_n.alias("known"),
                      (distinct_ids - known_n).alias("unknown"),
                      F.coalesce(F.col("deals_with_unknown"), F.lit(0)).cast("long").alias("deals_with_unknown"))
