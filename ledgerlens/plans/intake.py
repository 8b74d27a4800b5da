"""Loading exports: typed tables, and records set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import clean_text, prefixed_id
from ledgerlens.operators.relational import join_suffixed
from ledgerlens.plans.refresh import run_folder, store_tables
from ledgerlens.sources import SCHEMAS, read_table
from ledgerlens.sources.csv import Intake, read_records

#: The export heads two columns "company  ID" and "company id"; the second belongs to the round.
FUNDING_HEADERS = {"company_ID": "company_id", "company_id": "round_company_id"}
APP_SOURCES = {"visits": "app_visits", "orders": "app_orders", "costs": "app_costs"}
#: Per source the time of a record and the amount to check loads by.
APP_CHECKS = {"visits": ("session_start", None), "orders": ("event_dt", "revenue"), "costs": ("dt", "costs")}


def funding_export_intake(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load the funding export from headed CSV files and write it as a typed table.

    `NA` and empty fields are missing. Text is cleaned for matching, and the two round
    flags, which the source swaps, are put right. Unreadable records go to a table of
    their own. Returns the typed table."""
    schema = SCHEMAS["company_rounds"]
    folder = run_folder(spark, out_dir, "funding_export")
    intake = read_records(spark, path, schema, f"{folder}/staged", FUNDING_HEADERS, "NA")
    swapped = {"is_first_round": "is_last_round", "is_last_round": "is_first_round"}
    table = intake.loaded.select(*[
        (clean_text(field.name) if isinstance(field.dataType, T.StringType)
         else F.col(swapped.get(field.name, field.name))).alias(field.name) for field in schema.fields])
    store_tables(spark, [("funding_export", table), ("funding_export_rejected", intake.rejected)], folder)
    return spark.read.schema(schema).parquet(f"{folder}/funding_export")


def _load_check(source: str, intake: Intake) -> DataFrame:
    """One row: records loaded and rejected, their time span and total amount."""
    time, amount = APP_CHECKS[source]
    total = F.sum(F.col(amount).cast("decimal(38,6)")).cast("double") if amount else F.lit(None).cast("double")
    rejected = intake.rejected.agg(F.count(F.lit(1)).alias("rejected"))
    return intake.loaded.agg(
        F.count(F.lit(1)).alias("loaded"), F.min(time).cast("timestamp_ntz").alias("first_at"),
        F.max(time).cast("timestamp_ntz").alias("last_at"), total.alias("amount")).select(
        F.lit(source).alias("source"), (F.col("loaded") + rejected.scalar()).alias("records"), "loaded",
        rejected.scalar().alias("rejected"), "first_at", "last_at", "amount")


def app_export_intake(spark: SparkSession, paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Load the app's visits, orders and costs from headed CSV files, given by source.

    Writes a typed table per source and one of rejected records with their source, text
    and reason. Returns per source how many records were loaded and rejected, the time
    span and the total amount of those loaded."""
    folder = run_folder(spark, out_dir, "app_export")
    intakes = {source: read_records(spark, paths[source], SCHEMAS[table], f"{folder}/staged/{source}")
               for source, table in APP_SOURCES.items()}
    rejected, checks = None, None
    for source, intake in intakes.items():
        part, check = intake.rejected.select(F.lit(source).alias("source"), "*"), _load_check(source, intake)
        rejected = part if rejected is None else rejected.unionByName(part)
        checks = check if checks is None else checks.unionByName(check)
    store_tables(spark, [*((f"{APP_SOURCES[source]}_export", intake.loaded) for source, intake in intakes.items()),
                         ("app_export_rejected", rejected), ("app_export_checks", checks)], folder)
    return spark.read.parquet(f"{folder}/app_export_checks")


def education_records(education: DataFrame, degrees: DataFrame, people: DataFrame) -> DataFrame:
    """Education and degree records, one row each, with the person they belong to.

    Records are stacked before they meet the people, so a person's educations and
    degrees never multiply. status: linked; no_person, when no person has the id; bad_id,
    when a degree's object id is not `p:` and a number. Should an id name several
    people rows, the record takes the smallest of them."""
    records = (
        education.select(F.lit("education").alias("kind"), "id", "person_id", "institution", "graduated_at")
        .unionByName(degrees.select(F.lit("degree").alias("kind"), "id", prefixed_id("object_id", "p:").alias("person_id"),
                                    "degree_type", "subject"), allowMissingColumns=True))
    persons = people.groupBy("id").agg(F.min(F.struct("first_name", "last_name", "company_id")).alias("person"))
    status = (F.when((F.col("kind") == "degree") & F.col("person_id").isNull(), "bad_id")
              .when(F.col("id_of_person").isNotNull(), "linked").otherwise("no_person"))
    return (join_suffixed(records, persons, {"person_id": "id"}, ("_of_record", "_of_person"))
            .select("kind", F.col("id_of_record").alias("record_id"), "person_id", status.alias("status"), "person.*",
                    "institution", "graduated_at", "degree_type", "subject"))


def people_education_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link education and degree records to people. Writes the linked records to one
    table and the others, with their status, to another; returns all of them."""
    records = education_records(*(read_table(spark, base_dir, name) for name in ("education", "degrees", "people")))
    folder = run_folder(spark, out_dir, "education")
    names = ["education_linked", "education_quarantine"]
    linked = F.col("status") == "linked"
    store_tables(spark, [(names[0], records.where(linked)), (names[1], records.where(~linked))], folder)
    return spark.read.schema(records.schema).parquet(*[f"{folder}/{name}" for name in names])
