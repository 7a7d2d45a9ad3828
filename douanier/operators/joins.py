"""Join operators the table jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numeric_key(c: Column) -> Column:
    """Text key compared as an integer: ``'0'`` equals ``'000'``; text that
    does not parse as an integer never matches."""
    return F.when(c.rlike(r"^ *[+-]?[0-9]+ *$"), F.trim(c).try_cast("long"))


def prefix_matches(codes: DataFrame, code_col: str, rules: DataFrame, prefix_col: str) -> DataFrame:
    """Pairs (code row, rule row) where the rule's prefix starts the code.

    Spark has no index for ``code LIKE prefix || '%'``: as a join condition
    it is a nested loop.  Instead every code is cut at each length from 0 to
    its own full length, and the cuts are equi-joined to the
    prefixes, so the join is a hash or sort-merge join on the prefix text.
    Every matching rule is returned, not only the longest; an empty prefix
    matches every non-NULL code.  The fan-out per code is its length + 1.
    """
    lengths = F.sequence(F.lit(0), F.length(F.col(code_col)))
    cuts = codes.withColumn("_cut_len", F.explode(lengths)) \
        .withColumn("_cut", F.left(F.col(code_col), F.col("_cut_len"))) \
        .drop("_cut_len")
    return cuts.join(rules, cuts["_cut"] == rules[prefix_col], "inner").drop("_cut")
