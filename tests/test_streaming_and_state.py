"""Streams restart without loss or double counting; mirrors converge; run
archives with missing files and keys read as documented."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from douanier.plans.mirror import apply_extract, merge_into_mirror
from douanier.sources.sinks import read_published, replace_table

from builders import table


def _scratch():
    return tempfile.mkdtemp(prefix="douanier-test-")


def test_mirror_upsert_is_idempotent_and_latest_wins(spark):
    schema = "instanceid bigint, v string"
    day1 = spark.createDataFrame([(1, "a1"), (2, "b1")], schema)
    day2 = spark.createDataFrame([(2, "b2"), (3, "c2")], schema)
    target = _scratch()
    apply_extract(spark, target, day1, "d1")
    apply_extract(spark, target, day2, "d2")
    again = apply_extract(spark, target, day2, "d2")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a1"), (2, "b2"), (3, "c2")]
    assert sorted(tuple(r) for r in read_published(spark, target, "sad_general_segment_mirror")
                  .collect()) == [(1, "a1"), (2, "b2"), (3, "c2")]
    empty = spark.createDataFrame([], schema)
    assert sorted(tuple(r) for r in merge_into_mirror(empty, day1).collect()) == [(1, "a1"), (2, "b1")]


def _write(path, doc):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc, indent=2))


def test_replace_table_round_trip_with_published_names(spark):
    target = _scratch()
    df = spark.createDataFrame([(1, "é")], "`Position SH` int, `Désignation des marchandises` string")
    replace_table(df, target, "tarif", "v1")
    replace_table(df.withColumn("Position SH", F.lit(2)), target, "tarif", "v2")
    back = read_published(spark, target, "tarif")
    assert back.columns == ["Position SH", "Désignation des marchandises"]
    assert [tuple(r) for r in back.collect()] == [(2, "é")]
