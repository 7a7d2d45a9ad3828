"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, root) and returns the documents it kept, with
the columns of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.llm import bpe, contamination, near_text, site_lines, toxicity
from douanier.llm.common import written
from douanier.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    weights = toxicity.train(docs, scan_table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, weights, into="_toxicity")
    return scored.filter("_toxicity < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many sites share.  A document that
    consists mostly of such lines stays whole, so that of a text that many sites
    copied the next stage can keep one."""
    cleaned = site_lines.remove_boilerplate(docs, most=0.5)
    changed = F.col("removed_lines") > 0
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the least doc_id.
    Of rows that repeat a doc_id in one group, one stays."""
    groups = near_text.near_duplicate_groups(docs)
    kept = groups.filter("kept").select("doc_id").distinct()
    match = docs["doc_id"].eqNullSafe(kept["doc_id"])
    return docs.join(kept, match, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    matched = contamination.benchmark_matches(docs, scan_table(spark, root, "benchmark"))
    return matched.filter(F.size("matches") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document, with its decoded text."""
    return bpe.encode_documents(docs.select("doc_id", "text"), bpe.default_vocabulary()) \
        .select("doc_id", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("shared_lines", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = scan_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
