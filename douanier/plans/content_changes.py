"""Declarations whose content differs from the last extract, whatever their dates.

Each run keeps the count and a checksum of every declaration's header, items and tax
lines, and compares them with those of the run before.  Late, silently corrected and
deleted declarations show up, which a selection by dates misses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from douanier.sources.sinks import published_path, read_published, switch_tables, write_version

# Parts of a declaration and the tables that hold them.
PARTS = {"header": "sad_general_segment", "items": "sad_item", "taxes": "sad_tax"}

CONTENTS_TABLE = "declaration_contents"
CHANGES_TABLE = "declaration_changes"


def declaration_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per header, the number and the checksum of the rows of each part.  Order does
    not matter and repeated rows count each time; rows without a header are left out."""
    out = None
    for part, name in PARTS.items():
        rows = tables[name]
        columns = sorted(rows.columns)
        # Hashes skip NULLs, so which columns are NULL is hashed too.
        content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        sums = rows.groupBy("instanceid").agg(F.struct(
            F.count("*").alias("rows"), F.sum(content.cast("decimal(20,0)")).alias("checksum")).alias(part))
        out = sums if out is None else out.join(sums, "instanceid", "left")
    return out


def compare_contents(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per declaration that differs: instanceid, change (``new``, ``deleted`` or
    ``changed``), and which parts differ."""
    joined = before.select("instanceid", *[F.col(p).alias(f"old_{p}") for p in PARTS]).join(now, "instanceid", "full")
    differs = {p: ~F.col(p).eqNullSafe(F.col(f"old_{p}")) for p in PARTS}
    change = F.when(F.col("old_header").isNull(), "new").when(F.col("header").isNull(), "deleted").otherwise("changed")
    return joined.select("instanceid", change.alias("change"), *[d.alias(p) for p, d in differs.items()]) \
        .filter(" or ".join(PARTS))


def extract_content_changes(tables: Mapping[str, DataFrame], target: str, version: str) -> DataFrame:
    """Find what changed since the last run under ``target`` and keep the current state.

    Changes and state switch together, so a run that stops halfway finds the same
    changes again.  The first run reports every declaration as new.
    """
    spark = tables[PARTS["header"]].sparkSession
    now_path = write_version(declaration_contents(tables), target, CONTENTS_TABLE, version)
    now = spark.read.parquet(now_path)
    known = published_path(spark, target, CONTENTS_TABLE) is not None
    before = read_published(spark, target, CONTENTS_TABLE) if known else now.limit(0)
    changes_path = write_version(compare_contents(before, now), target, CHANGES_TABLE, version)
    switch_tables(spark, target, {CONTENTS_TABLE: now_path, CHANGES_TABLE: changes_path})
    return spark.read.parquet(changes_path)
