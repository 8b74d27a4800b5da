"""CSV intake, header clean-up, text cleaning and record linking, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from ledgerlens.functions.text import WHITE_SPACE, clean_text, prefixed_id
from ledgerlens.operators.relational import first_values, join_suffixed
from ledgerlens.plans.intake import education_records, people_education_ingest
from ledgerlens.sources.csv import clean_headers, read_records

SCHEMA = T.StructType().add("id", "long").add("note", "string").add("at", "timestamp_ntz").add("amount", "double")


def _intake(spark, text, **options):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/in.csv", "w", newline="") as out:
        out.write(text)
    return read_records(spark, f"{folder}/in.csv", SCHEMA, f"{folder}/staged", **options)


def test_quoted_breaks_quotes_and_commas_survive(spark):
    intake = _intake(spark, 'amount,note,id,at\n1.5,"a, ""b""\nc",1,2024-01-02 03:04:05.123456\nNA,  x ,2,\n,NA,3,NA\n',
                     null_token="NA")
    assert sorted(map(tuple, intake.loaded.collect())) == [
        (1, 'a, "b"\nc', dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 1.5), (2, "  x ", None, None), (3, None, None, None)]
    assert intake.rejected.count() == 0


def test_unreadable_records_are_set_aside_as_they_stand(spark):
    intake = _intake(spark, 'id,note,at,amount\n1,ok,,2\n2,"x\ny",soon,3\n3,short\n4,long,,5,6\nfive,ok,,1\n')
    assert [row.id for row in intake.loaded.collect()] == [1]
    assert {tuple(row) for row in intake.rejected.collect()} == {
        ('2,"x\ny",soon,3', "unreadable at"), ("3,short", "wrong number of fields"),
        ("4,long,,5,6", "wrong number of fields"), ("five,ok,,1", "unreadable id")}


def test_files_without_the_wanted_columns_stop_the_load(spark):
    with pytest.raises(ValueError, match="amount"):
        _intake(spark, "id,note,at\n1,x,\n")
    with pytest.raises(ValueError, match="no header"):
        _intake(spark, "")


def test_headers_that_differ_by_case_survive_and_collisions_stop():
    assert clean_headers(["company  ID", "company id", "a   b"], {"company_ID": "id"}) == ["id", "company_id", "a__b"]
    for headers in (["company  ID", "company id"], ["a b", "a_b"], ["x", "x"]):
        with pytest.raises(ValueError, match="more than once"):
            clean_headers(headers)


def test_clean_text_and_prefixed_ids(spark):
    texts = [f"{WHITE_SPACE}ÄB  c{WHITE_SPACE}", "İX", "ΑΣ", "", WHITE_SPACE, None]
    rows = spark.createDataFrame([(text,) for text in texts], "s string").select("s", clean_text("s")).collect()
    assert all(cleaned == (text and text.strip(WHITE_SPACE).lower()) for text, cleaned in rows)
    ids = {"p:42": 42, "p:007": 7, "p:9223372036854775807": 2 ** 63 - 1, "p:9223372036854775808": None, "p:": None,
           "p:-1": None, "p: 4": None, "p:4\n": None, "c:4": None, "P:4": None, "4": None, "p:٤": None}
    rows = spark.createDataFrame([(text,) for text in ids], "s string").select("s", prefixed_id("s", "p:")).collect()
    assert dict(map(tuple, rows)) == ids


def test_join_suffixed_keeps_every_column(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, name string")
    right = spark.createDataFrame([(1, "x", True), (None, "y", False)], "ID long, Name string, only boolean")
    joined = join_suffixed(left, right, {"id": "ID"}, ("_l", "_r"))
    assert joined.columns == ["id_l", "name_l", "ID_r", "Name_r", "only"]
    assert {tuple(row) for row in joined.collect()} == {
        (1, "a", 1, "x", True), (2, "b", None, None, None), (None, "c", None, None, None)}
    with pytest.raises(ValueError, match="clash"):
        join_suffixed(left.withColumnRenamed("name", "id_r"), right, {"id": "ID"}, ("_l", "_r"))


def test_first_values_are_each_columns_own(spark):
    rows = spark.createDataFrame([(1, 3, "c", None), (1, 1, None, "x"), (1, 2, "b", "y"), (2, 1, None, None)],
                                 "k int, t int, a string, b string")
    assert {tuple(row) for row in first_values(rows, ["k"], ["a", "b"], "t").collect()} == {
        (1, "b", "x"), (2, None, None)}


def test_records_of_one_person_never_combine(spark):
    people = spark.createDataFrame([(1, "Ann", None, 7), (2, None, "Lee", None)],
                                   "id long, first_name string, last_name string, company_id long")
    education = spark.createDataFrame([(10, 1, "X", None), (11, 1, "Y", dt.date(2001, 5, 1)), (12, 9, "Z", None)],
                                      "id long, person_id long, institution string, graduated_at date")
    degrees = spark.createDataFrame([(10, "p:1", "BA", None), (11, "p:01", "MA", "art"), (12, "c:1", None, None),
                                     (13, "p:3", None, None)],
                                    "id long, object_id string, degree_type string, subject string")
    rows = {tuple(row)[:7] for row in education_records(education, degrees, people).collect()}
    assert rows == {
        ("education", 10, 1, "linked", "Ann", None, 7), ("education", 11, 1, "linked", "Ann", None, 7),
        ("education", 12, 9, "no_person", None, None, None), ("degree", 10, 1, "linked", "Ann", None, 7),
        ("degree", 11, 1, "linked", "Ann", None, 7), ("degree", 12, None, "bad_id", None, None, None),
        ("degree", 13, 3, "no_person", None, None, None)}


def test_ingest_parts_records_and_loses_none(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = people_education_ingest(spark, data_dir, out)
    read = [spark.read.parquet(f"{data_dir}/{name}.parquet").count() for name in ("education", "degrees")]
    assert rows.count() == rows.select("kind", "record_id").distinct().count() == sum(read)
    linked, others = spark.table("education_linked"), spark.table("education_quarantine")
    assert linked.where("status != 'linked' or person_id is null").count() == 0
    assert others.where("status = 'linked'").count() == 0
    assert linked.count() + others.count() == sum(read)
