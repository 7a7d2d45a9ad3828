"""Duties charged against the tariff: an audit of the rates, and the effect of a reform.

A tax line meets the tariff version of its own day, not that of the run date.  Lines
are first reduced to the distinct codes, taxes and days they name, so the tariff is
read for a few rows per code and day and the hot commodities cost no more than others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.operators.validity import in_force, not_removed
from douanier.plans.tariff import SLOT_COLUMNS, SPECIFIC_RULES, default_change_dates
from douanier.session import run_date
from douanier.sources.tables import Tables

# Rules of imports.
IMPORT_RULE = 1


def import_tax_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tax lines of import items under taxes that the tariff gives a rate for, copies kept."""
    heads = tables["sad_general_segment"].filter(F.col("ide_typ_sad") == "IM") \
        .select("instanceid", "ide_reg_dat", "pty_sts")
    items = tables["sad_item"].select("instanceid", "key_itm_nbr", "tar_hsc_nb1",
                                      F.concat("tar_hsc_nb1", "tar_hsc_nb2").alias("code"))
    lines = tables["sad_tax"].filter(~F.col("tax_lin_cod").isin(*SPECIFIC_RULES)) \
        .select("instanceid", "key_itm_nbr", "tax_lin_cod", "tax_lin_bse", "tax_lin_rat")
    return lines.join(items, ["instanceid", "key_itm_nbr"]).join(heads, "instanceid")


def tariff_rates(wanted: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lowest rate of the tariff for each distinct (code, tax, day) of ``wanted``.

    A line's slots are those that a rule of the tax names on that day.  A slot holds
    a rate code in force, or the rate itself.  Pairs without a rate are absent.
    """
    def live(day: Column) -> Column:
        return in_force(day, require_start=False) & not_removed()

    day = F.col("day")
    lines = tables["untartab"].select(F.concat("hs6_cod", "tar_pr1", "tar_pr2").alias("code"),
                                      F.array(*SLOT_COLUMNS).alias("slots"), "valid_from", "valid_to", "flg_rem")
    rules = tables["taxation_rules"].filter(F.col("rul_typ") == IMPORT_RULE) \
        .select(F.col("rul_nam").alias("tax"), F.col("rul_rnk").cast("int").alias("rank"), "valid_from", "valid_to", "flg_rem")
    rates = tables["unrtxtab"].filter(F.col("rtx_rat").isNotNull()) \
        .select(F.col("rtx_cod").alias("slot"), "rtx_rat", "valid_from", "valid_to", "flg_rem")
    versions = ["valid_from", "valid_to", "flg_rem"]
    slots = wanted.select("code", "tax", "day").distinct().join(lines, "code").filter(live(day)).drop(*versions) \
        .join(rules, "tax").filter(live(day)).drop(*versions) \
        .select("code", "tax", "day", F.get("slots", F.col("rank") - 1).alias("slot")).filter("slot is not null").distinct()
    # Rate codes meet the few distinct slots and days, and go back to the slots.
    resolved = slots.select("slot", "day").distinct().join(rates, "slot").filter(live(day)) \
        .groupBy("slot", "day").agg(F.min("rtx_rat").alias("coded"))
    literal = F.when(F.col("slot").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("slot").try_cast("decimal(18,4)"))
    return slots.join(resolved, ["slot", "day"], "left").groupBy("code", "tax", "day") \
        .agg(F.min(F.coalesce("coded", literal)).alias("tariff_rate"))


def duty_rate_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rate charged on every import tax line against the lowest one of the tariff on
    its registration date, with the tax that a lower charge leaves out."""
    lines = import_tax_lines(tables).filter(F.col("ide_reg_dat").isNotNull()) \
        .withColumnsRenamed({"tax_lin_cod": "tax", "ide_reg_dat": "day"})
    rated = lines.join(tariff_rates(lines, tables), ["code", "tax", "day"], "left")
    gap = F.col("tariff_rate") - F.col("tax_lin_rat")
    verdict = F.when(gap.isNull(), "no_rate").when(gap > 0, "under").when(gap < 0, "over").otherwise("equal")
    # Rounding the hundredfold to a whole number rounds once, to cents.
    short = F.round(F.col("tax_lin_bse") * gap, 0).cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)")
    return rated.select("instanceid", "key_itm_nbr", F.col("tax").alias("tax_lin_cod"), "tax_lin_rat", "tariff_rate",
                        verdict.alias("verdict"), F.when(verdict == "under", short).otherwise(0).cast("decimal(28,2)").alias("shortfall"))


def run_duty_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    return duty_rate_audit(Tables(spark, root))


def tariff_reform_impact(tables: Mapping[str, DataFrame], as_of: dt.date, d1: dt.date, d2: dt.date) -> DataFrame:
    """What the imports of the year up to ``as_of`` would yield under the tariff of
    ``d1`` and that of ``d2``, per tax and chapter.  Lines that either tariff gives no
    rate for are counted apart."""
    lines = import_tax_lines(tables).filter(
        F.col("pty_sts").isNotNull() & (F.col("pty_sts") != "Cancelled") & F.col("tax_lin_bse").isNotNull()
        & (F.col("ide_reg_dat") > F.add_months(F.lit(as_of), -12)) & (F.col("ide_reg_dat") <= F.lit(as_of))) \
        .select("code", F.col("tax_lin_cod").alias("tax"), F.left("tar_hsc_nb1", F.lit(2)).alias("chapter"), "tax_lin_bse")
    # Lines of one code and tax have the same two rates.
    bases = lines.groupBy("code", "tax", "chapter").agg(F.count("*").alias("lines"), F.sum("tax_lin_bse").alias("base"))
    dates = F.explode(F.array(F.lit(d1), F.lit(d2)))
    both = tariff_rates(bases.withColumn("day", dates), tables).groupBy("code", "tax").agg(
        F.max(F.when(F.col("day") == F.lit(d1), F.col("tariff_rate"))).alias("r1"),
        F.max(F.when(F.col("day") == F.lit(d2), F.col("tariff_rate"))).alias("r2")).filter("r1 is not null and r2 is not null")

    def tax_yield(rate: str) -> Column:
        hundredfold = F.sum(F.col("base").cast("decimal(20,2)") * F.col(rate))
        return F.coalesce(F.round(hundredfold, 0).cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)"), F.lit(0)).cast("decimal(28,2)")

    out = bases.join(both, ["code", "tax"], "left").groupBy(F.col("tax").alias("tax_lin_cod"), "chapter").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(F.col("r1").isNull(), F.col("lines"))), F.lit(0)).alias("unrated"),
        tax_yield("r1").alias("yield_d1"), tax_yield("r2").alias("yield_d2"))
    return out.withColumn("difference", (F.col("yield_d2") - F.col("yield_d1")).cast("decimal(28,2)"))


def run_tariff_reform_impact(spark: SparkSession, root: str) -> DataFrame:
    as_of = run_date(spark)
    return tariff_reform_impact(Tables(spark, root), as_of, *default_change_dates(as_of))


# Rate of every (code, tax, day) of a relation ``k``, by looking at all versions.
_RATES_SQL = """
slots AS (
  SELECT t.hs6_cod || t.tar_pr1 || t.tar_pr2 AS code, t.valid_from, t.valid_to, u.rank, u.slot
  FROM untartab t, LATERAL (SELECT unnest(range(1, 16)) AS rank,
    unnest([tar_t01, tar_t02, tar_t03, tar_t04, tar_t05, tar_t06, tar_t07, tar_t08, tar_t09, tar_t10, tar_t11, tar_t12,
            tar_t13, tar_t14, tar_t15]) AS slot) u
  WHERE t.flg_rem = false AND u.slot IS NOT NULL
), found AS (
  SELECT DISTINCT k.code, k.tax, k.day, s.slot FROM k JOIN slots s ON s.code = k.code
    AND COALESCE(CAST(s.valid_from AS DATE) <= k.day, true) AND COALESCE(CAST(s.valid_to AS DATE) >= k.day, true)
  JOIN ref_tab r ON r.tab = 'taxation_rules' AND r.flg_rem = false AND r.rul_typ = 1 AND r.rul_nam = k.tax AND r.rul_rnk = s.rank
    AND COALESCE(CAST(r.valid_from AS DATE) <= k.day, true) AND COALESCE(CAST(r.valid_to AS DATE) >= k.day, true)
), rated AS (
  SELECT code, tax, day, MIN(COALESCE(
    (SELECT MIN(x.rtx_rat) FROM ref_tab x WHERE x.tab = 'unrtxtab' AND x.flg_rem = false AND x.rtx_cod = found.slot
       AND COALESCE(CAST(x.valid_from AS DATE) <= found.day, true) AND COALESCE(CAST(x.valid_to AS DATE) >= found.day, true)),
    CASE WHEN regexp_full_match(slot, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(slot AS DECIMAL(18,4)) END)) AS rate
  FROM found GROUP BY 1, 2, 3
)"""

DUTY_RATE_AUDIT_SQL = """
WITH l AS (
  SELECT t.*, i.tar_hsc_nb1 || i.tar_hsc_nb2 AS code, g.ide_reg_dat AS day
  FROM sad_tax t JOIN sad_item i USING (instanceid, key_itm_nbr) JOIN sad_general_segment g USING (instanceid)
  WHERE g.ide_typ_sad = 'IM' AND g.ide_reg_dat IS NOT NULL AND t.tax_lin_cod NOT IN ('TTE', 'APP', 'TPP', 'TAT')
), k AS (SELECT DISTINCT code, tax_lin_cod AS tax, day FROM l),""" + _RATES_SQL + """
SELECT l.instanceid, l.key_itm_nbr, l.tax_lin_cod, l.tax_lin_rat, r.rate,
  CASE WHEN r.rate IS NULL OR l.tax_lin_rat IS NULL THEN 'no_rate' WHEN l.tax_lin_rat < r.rate THEN 'under'
       WHEN l.tax_lin_rat > r.rate THEN 'over' ELSE 'equal' END,
  CASE WHEN l.tax_lin_rat < r.rate THEN round(l.tax_lin_bse * (r.rate - l.tax_lin_rat), 0) / 100 ELSE 0 END::DECIMAL(28,2)
FROM l LEFT JOIN rated r ON r.code = l.code AND r.tax = l.tax_lin_cod AND r.day = l.day
"""

TARIFF_REFORM_IMPACT_SQL = """
WITH l AS (
  SELECT t.*, i.tar_hsc_nb1 || i.tar_hsc_nb2 AS code, left(i.tar_hsc_nb1, 2) AS chapter
  FROM sad_tax t JOIN sad_item i USING (instanceid, key_itm_nbr) JOIN sad_general_segment g USING (instanceid)
  WHERE g.ide_typ_sad = 'IM' AND g.pty_sts <> 'Cancelled' AND t.tax_lin_cod NOT IN ('TTE', 'APP', 'TPP', 'TAT')
    AND t.tax_lin_bse IS NOT NULL AND g.ide_reg_dat > {as_of} - INTERVAL 1 YEAR AND g.ide_reg_dat <= {as_of}
), k AS (SELECT DISTINCT code, tax_lin_cod AS tax, unnest([{d1}, {d2}]) AS day FROM l),""" + _RATES_SQL + """,
p AS (
  SELECT l.*, CASE WHEN a.rate IS NOT NULL AND b.rate IS NOT NULL THEN a.rate END AS r1, b.rate AS r2 FROM l
  LEFT JOIN rated a ON a.code = l.code AND a.tax = l.tax_lin_cod AND a.day = {d1}
  LEFT JOIN rated b ON b.code = l.code AND b.tax = l.tax_lin_cod AND b.day = {d2}
), y AS (
  SELECT tax_lin_cod, chapter, COUNT(*) AS lines, COUNT(*) FILTER (WHERE r1 IS NULL) AS unrated,
    COALESCE((round(SUM(tax_lin_bse * r1), 0) / 100)::DECIMAL(28,2), 0) AS y1,
    COALESCE((round(SUM(CASE WHEN r1 IS NOT NULL THEN tax_lin_bse * r2 END), 0) / 100)::DECIMAL(28,2), 0) AS y2
  FROM p GROUP BY 1, 2
)
SELECT *, y2 - y1 FROM y
"""
