"""Keeping a consumer's mirror of the header extract up to date.

The daily extracts overlap (a declaration stays in the change window while
it is open), so a consumer upserts each extract into its mirror: rows of
the extract replace the mirror's rows with the same ``instanceid`` in full,
and the other mirror rows stay.  Applying the same extract twice changes
nothing, and applying consecutive extracts in order leaves, per
declaration, its row from the latest extract holding it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from douanier.plans.extracts import extract_headers_job
from douanier.session import run_date, shared_dir
from douanier.sources.sinks import published_path, replace_table
from douanier.sources.tables import Tables

MIRROR_TABLE = "sad_general_segment_mirror"


def merge_into_mirror(mirror: DataFrame, extract: DataFrame, key: str = "instanceid") -> DataFrame:
    """Every extract row, plus every mirror row whose key is not in the
    extract (an anti join on the key, then a union)."""
    kept = mirror.join(extract.select(key), key, "left_anti")
    return extract.unionByName(kept.select(*extract.columns))


def apply_extract(spark: SparkSession, target: str, extract: DataFrame, version: str) -> DataFrame:
    """Upsert ``extract`` into the mirror under ``target`` and return the
    new mirror.  Every application writes a fresh version folder (never the
    one it reads) before readers switch to it, so a stop leaves the previous
    mirror intact and a rerun gives the same rows."""
    current = published_path(spark, target, MIRROR_TABLE)
    mirror = spark.read.parquet(current) if current else spark.createDataFrame([], extract.schema)
    shared_dir(spark)
    merged = merge_into_mirror(mirror, extract.checkpoint())
    path = replace_table(merged, target, MIRROR_TABLE, version)
    return spark.read.parquet(path)


def header_mirror_merge(spark: SparkSession, tables, as_of: dt.date, target: str) -> DataFrame:
    return apply_extract(spark, target, extract_headers_job(tables, as_of), as_of.isoformat())


def run_header_mirror_merge(spark: SparkSession, root: str) -> DataFrame:
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    return header_mirror_merge(spark, Tables(spark, root), run_date(spark),
                               shared_dir(spark, "mirrors", key))
