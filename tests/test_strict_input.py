"""Bodies that only begin like valid ones, and tables filled by more than one job."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowtally.functions import csv, json
from flowtally.plans import tables
from flowtally.sources.topics import read_topic_table


def test_text_behind_a_json_value_is_malformed(spark):
    """Made-up bodies, several of them broken on purpose."""
    expected = {'{"user_id":1} garbage': "malformed", '{"user_id":1}{"user_id":2}': "malformed", "5 x": "malformed", "1]": "malformed",
                "1,2": "malformed", "": "malformed", ' {"a":1}\n': None, "[]": "not_object", "null": "not_object"}
    rows = spark.createDataFrame([(b,) for b in expected], "body string").withColumn("value", F.col("body").cast("binary"))
    found = rows.select("body", json.error_reason(F.col("value"), json.parse_body(F.col("value")))).collect()
    assert {r[0]: r[1] for r in found} == expected


def test_csv_fields_of_odd_and_very_long_bodies(spark):
    """Made-up bodies, with the signs that the splitting itself uses."""
    expected = {'"a,b",c': ["a,b", "c"], 'a"b,c': ['a"b,c'], '1\x1f,\x1e2,"\x1f,"': ["1\x1f", "\x1e2", "\x1f,"], '"x",' * 100_000: ["x"] * 100_000 + [""]}
    rows = spark.createDataFrame([(b,) for b in expected], "body string")
    assert {r[0]: r[1] for r in rows.select("body", csv.split_fields(F.col("body"))).collect()} == expected
    assert not spark.createDataFrame([("12\n",)], "id string").where(F.col("id").rlike(csv.INT_OR_EMPTY)).count()
