"""Gaps and overlaps between the versions of a tariff line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from douanier.operators.validity import not_removed
from douanier.plans.tariff import LINE_KEY
from douanier.sources.tables import Tables


def version_faults(versions: DataFrame, keys: list[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Every longest run of days that no version of a key covers though it is covered
    before and after (``gap``), or that several cover (``overlap``).

    A version covers the days from its start to the one before its end; NULL is open.
    Starts and ends are swept in order, one key at a time, with the number of versions
    open on the way.  The columns are the keys, fault, first_day and last_day.
    """
    spans = versions.select(*keys, F.to_date(start).alias("from"), F.to_date(end).alias("to")) \
        .filter(F.col("from").isNull() | F.col("to").isNull() | (F.col("from") < F.col("to")))
    # NULL days come first in the sweep: they are open starts.  An open end never closes.
    changes = spans.select(*keys, F.col("from").alias("day"), F.lit(1).alias("change")).unionByName(
        spans.filter("to is not null").select(*keys, F.col("to").alias("day"), F.lit(-1).alias("change"))) \
        .groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    sweep = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
    running = F.sum("change").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    state = F.when(F.col("open") > 1, "overlap").when(F.col("open") == 0, "gap").otherwise("covered")
    states = changes.withColumn("open", running).withColumn("state", state)
    turns = states.withColumn("before", F.lag("state").over(sweep)).filter("before is null or state != before") \
        .withColumn("next", F.lead("day").over(sweep))
    # The days after the last version are no gap.
    return turns.filter("state = 'overlap' or (state = 'gap' and next is not null)") \
        .select(*keys, F.col("state").alias("fault"), F.col("day").alias("first_day"), F.date_sub("next", 1).alias("last_day"))


def tariff_version_faults(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Gaps and overlaps of the tariff lines, with the number of declared items whose
    registration falls on their days.  Items are counted per code and day first."""
    faults = version_faults(tables["untartab"].filter(not_removed()), LINE_KEY)
    days = tables["sad_item"].select("instanceid", F.concat("tar_hsc_nb1", "tar_hsc_nb2").alias("code")) \
        .join(tables["sad_general_segment"].select("instanceid", F.col("ide_reg_dat").alias("day")), "instanceid") \
        .filter("day is not null").groupBy("code", "day").agg(F.count("*").alias("items"))
    fault_key = [*LINE_KEY, "fault", "first_day"]
    touched = faults.withColumn("code", F.concat(*LINE_KEY)).join(days, "code").filter(
        (F.col("first_day").isNull() | (F.col("day") >= F.col("first_day"))) & (F.col("last_day").isNull() | (F.col("day") <= F.col("last_day")))) \
        .groupBy(*[F.col(c).alias(f"_{c}") for c in fault_key]).agg(F.sum("items").alias("items"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in fault_key]
    return faults.join(touched, same, "left").select(*fault_key, "last_day", F.coalesce("items", F.lit(0)).alias("items"))


def run_tariff_version_faults(spark: SparkSession, root: str) -> DataFrame:
    return tariff_version_faults(Tables(spark, root))


# Days from the first to the last bound of all versions, one by one.
TARIFF_VERSION_FAULTS_SQL = """
WITH v AS (
  SELECT hs6_cod, tar_pr1, tar_pr2, COALESCE(CAST(valid_from AS DATE), DATE '1900-01-01') AS f,
    COALESCE(CAST(valid_to AS DATE), DATE '2100-01-01') AS t
  FROM untartab WHERE flg_rem = false
), e AS (SELECT DISTINCT hs6_cod, tar_pr1, tar_pr2, unnest([f, t]) AS d FROM v WHERE f < t),
s AS (
  SELECT hs6_cod, tar_pr1, tar_pr2, d, LEAD(d) OVER w AS n FROM e WINDOW w AS (PARTITION BY hs6_cod, tar_pr1, tar_pr2 ORDER BY d)
), c AS (
  SELECT s.*, (SELECT COUNT(*) FROM v WHERE (v.hs6_cod, v.tar_pr1, v.tar_pr2) = (s.hs6_cod, s.tar_pr1, s.tar_pr2) AND v.f <= s.d AND v.t > s.d) AS k
  FROM s WHERE n IS NOT NULL
), i AS (
  SELECT *, CASE WHEN k = 0 THEN 'gap' WHEN k = 1 THEN 'covered' ELSE 'overlap' END AS fault,
    ROW_NUMBER() OVER (PARTITION BY hs6_cod, tar_pr1, tar_pr2 ORDER BY d)
    - ROW_NUMBER() OVER (PARTITION BY hs6_cod, tar_pr1, tar_pr2, least(k, 2) ORDER BY d) AS island FROM c
), r AS (
  SELECT hs6_cod, tar_pr1, tar_pr2, fault, MIN(d) AS a, MAX(n) - 1 AS b FROM i WHERE fault <> 'covered' GROUP BY 1, 2, 3, 4, island
)
SELECT hs6_cod, tar_pr1, tar_pr2, fault, nullif(a, DATE '1900-01-01'), nullif(b, DATE '2099-12-31'),
  (SELECT COUNT(*) FROM sad_item x JOIN sad_general_segment g USING (instanceid)
   WHERE x.tar_hsc_nb1 || x.tar_hsc_nb2 = r.hs6_cod || r.tar_pr1 || r.tar_pr2 AND g.ide_reg_dat BETWEEN r.a AND r.b)
FROM r
"""
