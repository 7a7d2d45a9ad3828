"""Secrets in texts: pattern candidates, with false positives removed by a random forest.

The forest sees a candidate's length, its character transitions, how much of it
dictionary words cover, whether it looks like a path, and the words before it.
It is trained from labelled findings.  Only DataFrame functions and Spark's own
forest run.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Any value given to a password, token, secret or key; else up to two
# neighbouring words without digits, then a run of at least 12 characters that
# holds a digit.  Neighbouring words give no value to a name, so none is skipped.
# A hit that could start inside a word could start a letter earlier too, unless the
# neighbouring word is cut to 40 letters, so other places inside words are not tried;
# nor are shorter forms of what was read (``+`` after a count), which never fit better.
CANDIDATE = (r"""(?i:passw|pwd|secret|token|key)[\w.-]{0,40}["']?\s{0,9}[=:]{1,2}>?\s{0,9}[^\s=:>]\S*"""
             r"|(?:(?<![^\s0-9=:])|(?=[=:]|[^\s0-9=:]{40}\s))"
             r"(?:(?:[^\s0-9=:]{1,40}+|[=:]{1,2}+>?+)\s++){0,2}+(?=[^\s0-9]*+[0-9])\S{12,}")
WORDS = ("about", "article", "example", "index", "login", "page", "password", "secret", "search", "token", "www")
FEATURES = ["length", "digits", "capitals", "hex", "transitions", "covered", "path", "assigned", "named"]
# Most labelled findings that the forest is fitted on.
FIT_FINDINGS = 20_000


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, place among the text's candidates (from 0),
    before (neighbouring words), candidate.  NULL and empty texts have none."""
    found = docs.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
                        .alias("place", "hit"))
    return found.select("doc_id", "place", F.regexp_extract("hit", r"^([\s\S]*\s)?\S+$", 1).alias("before"),
                        F.regexp_extract("hit", r"\S+$", 0).alias("candidate"))


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to candidates, as numbers."""
    c = F.col("candidate")
    size = F.length(c).cast("double")

    def share(pattern: str):
        return F.regexp_count(c, F.lit(pattern)) / size

    return found.withColumns({
        "length": F.least(size, F.lit(500.0)), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hex": share("[0-9a-f]"), "transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(c), "|".join(WORDS), "")) / size,
        "path": share(r"[/.@:]"), "assigned": F.concat("before", c).rlike("=").cast("double"),
        "named": F.lower(F.concat("before", c)).rlike("passw|secret|token|key").cast("double")})


def train_forest(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Fit the forest on candidates with a column ``label`` (1.0 secret, 0.0 not).
    Without a labelled secret there is nothing to learn, and no forest."""
    count, secrets = findings.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not secrets:
        return None
    share = min(1.0, FIT_FINDINGS / count)
    kept = F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_000)) < int(share * 1_000_000)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings.filter(kept)))
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=5).fit(data.select("features", "label"))


def judge_findings(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Candidates that the forest takes for secrets, with their probability; none
    without a forest."""
    if forest is None:
        return found.withColumn("probability", F.lit(None).cast("double")).filter(F.lit(False))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found))
    return forest.transform(data).select(
        *found.columns, F.element_at(vector_to_array("probability"), 2).alias("probability")).filter("probability >= 0.5")
