"""Cross-site boilerplate lines, found by the number of distinct sites that hold them.

Each line hash gets a HyperLogLog sketch of its sites; sketches merge by
aggregation, so a line on every page of a huge site costs one small sketch per
task.  Lines whose estimate lies near the threshold get an exact distinct
count.  Lines that reach the threshold are removed from every document.

The threshold is a share of all sites.  Ordinary lines of a few words reach any
number of sites by chance once the sites are large, so such a line must also
stand in a fair share of all documents, as menu entries do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.llm.common import written
from douanier.sources.tables import scan_table

# Share of all sites that must hold a line before it counts as boilerplate, and
# the least number of sites, for corpora of few sites.
SITE_SHARE = 0.05
MIN_SITES = 10
# Five words, or ten letters of a script that writes no spaces; a line with less
# must also stand in this share of the documents.
ENOUGH_WORDS = r"^\s*+(?:\S++\s++){4}\S|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{10}"
SHORT_LINE_SHARE = 0.1
# Estimates within this share of the threshold are counted exactly.  A sketch
# of 2^10 registers errs by about 3 %, so 25 % is over seven deviations.
NEAR = 0.25
SKETCH_BITS = 10


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _trimmed(line):
    """A line without white space at its ends, the carriage return of a CRLF text included."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_hash(line):
    return F.xxhash64(_trimmed(line))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                      site: str = "source") -> DataFrame:
    """Hashes of the lines found on at least SITE_SHARE of all sites, and on at
    least ``min_sites``; those of a few words also in SHORT_LINE_SHARE of the documents.

    Blank lines never count.  Rows without a site add none.
    """
    placed = docs.filter(F.col(site).isNotNull())
    all_sites, all_docs = placed.agg(F.count_distinct(F.col(site).cast("string")), F.count("*")).first()
    least = max(min_sites, math.ceil(SITE_SHARE * all_sites))
    own_lines = F.array_distinct(F.transform(_lines(F.col(text)), _trimmed))
    lines = placed.select(F.col(site).cast("string").alias("site"), F.explode(own_lines).alias("line")) \
        .filter("line != ''") \
        .select(_line_hash(F.col("line")).alias("line_hash"), "site", F.col("line").rlike(ENOUGH_WORDS).alias("long"))
    spread = lines.groupBy("line_hash").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
                                            F.count("*").alias("docs"), F.max("long").alias("long")) \
        .filter(F.col("long") | (F.col("docs") >= SHORT_LINE_SHARE * all_docs)) \
        .select("line_hash", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = written(spread.filter(F.col("sites") >= least * (1 - NEAR)), "line-spread")
    near = spread.filter(F.col("sites") <= least * (1 + NEAR)).select("line_hash")
    exact = lines.select("line_hash", "site").join(near, "line_hash", "left_semi").distinct() \
        .groupBy("line_hash").agg(F.count("*").alias("sites")).filter(F.col("sites") >= least)
    sure = spread.filter(F.col("sites") > least * (1 + NEAR))
    return written(sure.select("line_hash").unionByName(exact.select("line_hash")), "boilerplate")


def _size(text):
    """Characters other than white space."""
    return F.length(F.translate(text, " \t\r\n", ""))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                       site: str = "source", most: float = 1.0) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``removed_lines``.

    The other lines keep their order and bytes.  NULL and empty texts stay as
    they are; a text of boilerplate alone becomes ''.  A text that would lose more
    than the share ``most`` of its characters stays whole: it is rather a text that
    many sites copied.  Every row stays, repeated ones too; a column already named
    ``removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "removed_lines"]
    found = boilerplate_lines(docs, min_sites, text, site)
    hits = docs.select(F.xxhash64(text).alias("_text_hash"), F.explode(_lines(F.col(text))).alias("line")) \
        .select("_text_hash", _line_hash(F.col("line")).alias("line_hash")) \
        .join(found, "line_hash", "left_semi") \
        .groupBy("_text_hash").agg(F.collect_set("line_hash").alias("_drop"))
    marked = docs.select(*[f"`{c}`" for c in columns], F.xxhash64(text).alias("_text_hash")) \
        .join(hits, "_text_hash", "left")
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains("_drop", _line_hash(line)))
    whole = F.col("_drop").isNull()
    if most < 1:
        whole = whole | (_size(F.array_join(kept, "\n")) < (1 - most) * _size(F.col(text)))
    gone = F.when(whole, 0).otherwise(F.size(_lines(F.col(text))) - F.size(kept))
    cleaned = F.when(whole, F.col(text)).otherwise(F.array_join(kept, "\n"))
    return marked.select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in columns],
                         gone.cast("long").alias("removed_lines"))


def run_cross_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share, and how many went."""
    return remove_boilerplate(scan_table(spark, root, "documents").select("doc_id", "source", "text"))
