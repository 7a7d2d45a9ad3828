"""Allow and block rules for web addresses, applied by a sort-merge range join.

Written with its labels reversed, a host starts with the key of every domain
above it, so a rule covers one interval of the sorted keys.  Addresses and
rules are sorted together; the sweep carries one stack slot per label depth,
holding the latest rule opened at that depth.  The deepest slot whose key still
covers an address is its rule.  Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from douanier.sources.tables import scan_table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both '' without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url"))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return _lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` holds host, path and verdict.  A rule fits its host and all
    subdomains where the path starts with the rule's; the longest wins, and of
    rules for one host and path the least verdict.  Rows that no rule fits
    (NULL and malformed addresses too) have a NULL rule and the verdict
    ``otherwise``.  Columns with one of the four names are replaced.
    """
    spark = pages.sparkSession
    new = {"host", "path", "rule", "verdict"}
    passed = [c for c in pages.columns if c.lower() not in new]
    host, path = host_and_path(F.col("url"))
    pages = pages.select(*[f"`{c}`" for c in passed], host.alias("host"), path.alias("path"))
    rules = rules.filter("host is not null and path is not null") \
        .groupBy(_lower(F.col("host")).alias("host"), "path").agg(F.min("verdict").alias("verdict")) \
        .select(_host_key(F.col("host")).alias("key"), F.col("path").alias("prefix"),
                F.size(F.split("host", r"\.", -1)).alias("depth"),
                F.struct(F.length(F.concat("host", "path")).alias("length"),
                         F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    # Lengths of rule paths and label depths: a few small numbers each.
    lengths = sorted(r[0] for r in rules.select(F.length("prefix")).distinct().collect())
    depths = sorted(r[0] for r in rules.select("depth").distinct().collect())
    if not lengths:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    # One path may lead to most addresses, so each path's sweep runs in parts,
    # each with its own copy of the rules.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("host", "path").distinct() \
        .withColumn("size", F.explode(F.array(*map(F.lit, lengths)))).filter(F.length("path") >= F.col("size")) \
        .select("host", "path", _host_key(F.col("host")).alias("key"),
                F.expr("substring(path, 1, size)").alias("prefix"),
                F.pmod(F.xxhash64("host", "path"), F.lit(parts)).cast("int").alias("part")) \
        .join(rules.select("prefix").distinct(), "prefix", "left_semi")
    events = urls.unionByName(
        rules.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), allowMissingColumns=True)
    sweep = Window.partitionBy("prefix", "part").orderBy("key", F.col("found").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = {f"slot_{d}": F.last(F.when(F.col("depth") == d, F.struct("key", "found")), ignorenulls=True).over(sweep)
             for d in depths}
    top = F.coalesce(*[F.when(F.col("key").startswith(F.col(f"slot_{d}.key")), F.col(f"slot_{d}.found"))
                       for d in reversed(depths)])
    best = events.withColumns(stack).filter("found is null").select("host", "path", top.alias("top")) \
        .filter("top is not null").groupBy("host", "path").agg(F.max("top").alias("top"))
    return pages.join(best, ["host", "path"], "left").select(
        *[f"`{c}`" for c in passed], "host", "path", F.col("top.rule").alias("rule"),
        F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address under the standing rules."""
    return judge_urls(scan_table(spark, root, "pages").select("page_id", "url"),
                      spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
