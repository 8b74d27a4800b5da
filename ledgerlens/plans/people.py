"""People, companies and education records.

Inputs are DataFrames: `people` with (person_id, company_id) and `education`
with (person_id, graduated_at). Education fans out per person, so it is
aggregated to one row per person before it meets the people table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.binning import bin_by_edges
from ledgerlens.operators.profiling import describe

# Company-size bands: right-closed intervals with these upper edges; the last is open.
SIZE_EDGES = [0, 1, 2, 4, 7, 10, 20, 50, 100, float("inf")]
SIZE_LABELS = ["1", "2", "4", "7", "10", "20", "50", "100", "inf"]
HEADCOUNT_PERCENTILES = (0.25, 0.5, 0.75, 0.8, 0.9, 0.95)


def people_with_education(people: DataFrame, education: DataFrame) -> DataFrame:
    """One row per person with company, number of education records and earliest graduation."""
    persons = people.groupBy("person_id").agg(F.min("company_id").alias("company_id"))
    edu = education.groupBy("person_id").agg(F.count(F.lit(1)).alias("education_records"),
                                             F.min("graduated_at").alias("first_graduated"))
    return persons.join(edu, "person_id", "left").select(
        "person_id", "company_id", F.coalesce(F.col("education_records"), F.lit(0)).cast("long")
        .alias("education_records"), "first_graduated")


def company_headcounts(people: DataFrame) -> DataFrame:
    """People per non-NULL company."""
    return people.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("headcount"))


def headcount_distribution(people: DataFrame) -> DataFrame:
    """Count, mean, spread and selected percentiles of people per company."""
    return describe(company_headcounts(people), "headcount", HEADCOUNT_PERCENTILES)


def education_gap_by_company_size(people: DataFrame, education: DataFrame) -> DataFrame:
    """People and share without any education record, per company-size band.

    Company size is an aggregate joined back by company key, so a very large
    company is one skewed join partition that adaptive execution can split,
    rather than one window partition."""
    staff = people.where(F.col("company_id").isNotNull())
    sized = staff.join(company_headcounts(people), "company_id")
    educated = education.select("person_id").distinct().withColumn("_edu", F.lit(1))
    flagged = sized.join(educated, "person_id", "left")
    band = bin_by_edges(F.col("headcount").cast("double"), SIZE_EDGES, SIZE_LABELS, include_lowest=False)
    per = flagged.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("people"), F.count_if(F.col("_edu").isNull()).alias("_none"))
    return per.where(F.col("band").isNotNull()).select(
        "band", "people", (F.col("_none") / F.col("people")).alias("no_education_share"))
