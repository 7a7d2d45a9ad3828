"""Yearly and monthly figures for the budget: revenue, revenue forgone, and what the
risk-selection criteria yield."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from douanier.plans.revenue import payable_tax_lines, tax_lines
from douanier.sources.tables import Tables

# Columns that each level of the bulletin groups by.
LEVELS = {"month_code": ["year", "month", "code"], "month": ["year", "month"], "year_code": ["year", "code"],
          "year": ["year"], "total": []}

CRITERIA_TABLES = ["sel_loc_param_tab", "sel_nat_param_tab", "sel_reg_param_tab"]


def revenue_bulletin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tax paid per month, year and tax code with all subtotals, the year before, and
    the declarations and payers behind each figure.

    Lines are summed per declaration first; one pass over these sums then gives all
    levels.  ``level`` tells the subtotal of a month from its lines without a code.
    """
    lines = payable_tax_lines(tables["sad_general_segment"], tables["sad_tax"], tables["sad_global_taxes"],
                              ["ide_rcp_dat", "cmp_con_cod"]).filter(F.col("ide_rcp_dat").isNotNull())
    sums = lines.groupBy(F.year("ide_rcp_dat").alias("year"), F.month("ide_rcp_dat").alias("month"), "code",
                         "instanceid", "cmp_con_cod").agg(F.sum("amount").alias("amount"))
    columns = LEVELS["month_code"]
    # One bit per column that a level leaves out, the first column's being the highest.
    level = F.lit(None).cast("string")
    for name, kept in LEVELS.items():
        mask = sum(2 ** i for i, c in enumerate(reversed(columns)) if c not in kept)
        level = F.when(F.grouping_id() == mask, name).otherwise(level)
    grouped = sums.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns).agg(
        level.alias("level"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.countDistinct("instanceid").alias("declarations"), F.countDistinct("cmp_con_cod").alias("payers")) \
        .filter("declarations > 0")
    year_before = Window.partitionBy("level", "month", "code").orderBy("year").rangeBetween(-1, -1)
    previous = F.when(F.col("level") != "total", F.max("amount").over(year_before))
    return grouped.withColumn("previous_year", previous) \
        .select("level", *columns, "amount", "previous_year", "declarations", "payers")


def run_revenue_bulletin(spark: SparkSession, root: str) -> DataFrame:
    return revenue_bulletin(Tables(spark, root))


REVENUE_BULLETIN_SQL = """
WITH l AS (
  SELECT year(g.ide_rcp_dat)::INT AS y, month(g.ide_rcp_dat)::INT AS m, x.code, x.amount, x.instanceid, g.cmp_con_cod
  FROM (SELECT instanceid, tax_lin_cod AS code, tax_lin_amt AS amount, tax_lin_mop AS mode FROM sad_tax
        UNION ALL SELECT instanceid, tax_cod, tax_amt, tax_mop FROM sad_global_taxes) x
  JOIN sad_general_segment g USING (instanceid)
  WHERE x.mode = '1' AND x.amount > 0 AND g.pty_sts <> 'Cancelled' AND g.ide_rcp_dat IS NOT NULL
), s AS (
  SELECT 'month_code' AS level, y, m, code, SUM(amount) a, COUNT(DISTINCT instanceid) d, COUNT(DISTINCT cmp_con_cod) p FROM l GROUP BY 2, 3, 4
  UNION ALL SELECT 'month', y, m, NULL, SUM(amount), COUNT(DISTINCT instanceid), COUNT(DISTINCT cmp_con_cod) FROM l GROUP BY 2, 3
  UNION ALL SELECT 'year_code', y, NULL, code, SUM(amount), COUNT(DISTINCT instanceid), COUNT(DISTINCT cmp_con_cod) FROM l GROUP BY 2, 4
  UNION ALL SELECT 'year', y, NULL, NULL, SUM(amount), COUNT(DISTINCT instanceid), COUNT(DISTINCT cmp_con_cod) FROM l GROUP BY 2
  UNION ALL SELECT 'total', NULL, NULL, NULL, SUM(amount), COUNT(DISTINCT instanceid), COUNT(DISTINCT cmp_con_cod) FROM l HAVING COUNT(*) > 0
)
SELECT s.level, s.y, s.m, s.code, s.a, b.a, s.d, s.p
FROM s LEFT JOIN s b ON b.level = s.level AND b.y = s.y - 1 AND b.m IS NOT DISTINCT FROM s.m AND b.code IS NOT DISTINCT FROM s.code
"""


def tax_expenditure_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue forgone per year of assessment, relief and tax, with the declarations and
    consignees that profit and the tax assessed in that year under the same code."""
    heads = tables["sad_general_segment"].filter(
        F.col("ide_ast_dat").isNotNull() & F.col("pty_sts").isNotNull() & (F.col("pty_sts") != "Cancelled")) \
        .select("instanceid", F.year("ide_ast_dat").alias("year"), "cmp_con_cod")
    # Copies are equal in all columns, so they are dropped before the columns are.
    reliefs = tables["sad_relief"].distinct().select("instanceid", F.upper(F.trim("rel_cod")).alias("relief"), "tax_cod", "rel_amt")
    forgone = reliefs.join(heads, "instanceid").groupBy("year", "relief", "tax_cod").agg(
        F.coalesce(F.sum("rel_amt"), F.lit(0)).cast("decimal(28,2)").alias("forgone"),
        F.countDistinct("instanceid").alias("declarations"), F.countDistinct("cmp_con_cod").alias("beneficiaries"))
    assessed = tax_lines(tables["sad_tax"], tables["sad_global_taxes"]).join(heads, "instanceid") \
        .groupBy("year", F.col("code").alias("tax_cod")).agg(F.sum("amount").alias("assessed"))
    return forgone.join(assessed, ["year", "tax_cod"], "left").select(
        "year", "relief", "tax_cod", "forgone", "declarations", "beneficiaries",
        F.coalesce("assessed", F.lit(0)).cast("decimal(28,2)").alias("assessed"))


def run_tax_expenditure_report(spark: SparkSession, root: str) -> DataFrame:
    return tax_expenditure_report(Tables(spark, root))


TAX_EXPENDITURE_REPORT_SQL = """
WITH g AS (
  SELECT *, year(ide_ast_dat)::INT AS y FROM sad_general_segment WHERE ide_ast_dat IS NOT NULL AND pty_sts <> 'Cancelled'
), r AS (
  SELECT g.y, upper(trim(d.rel_cod)) AS relief, d.tax_cod, d.rel_amt, g.instanceid, g.cmp_con_cod
  FROM (SELECT DISTINCT * FROM sad_detail WHERE tab = 'sad_relief') d JOIN g USING (instanceid)
), t AS (
  SELECT g.y, x.code, SUM(x.amount) AS a
  FROM (SELECT instanceid, tax_lin_cod AS code, tax_lin_amt AS amount FROM sad_tax
        UNION ALL SELECT instanceid, tax_cod, tax_amt FROM sad_global_taxes) x JOIN g USING (instanceid) GROUP BY 1, 2
)
SELECT r.y, r.relief, r.tax_cod, COALESCE(SUM(r.rel_amt), 0), COUNT(DISTINCT r.instanceid), COUNT(DISTINCT r.cmp_con_cod),
  COALESCE(ANY_VALUE(t.a), 0)
FROM r LEFT JOIN t ON t.y = r.y AND t.code = r.tax_cod GROUP BY 1, 2, 3
"""


def selection_criteria_yield(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Items and declarations that each risk-selection criterion hits, and how much more
    often these declarations are amended later than others (``lift``).

    Hits are counted per criterion and declaration before they meet the headers.
    """
    heads = tables["sad_general_segment"].select("instanceid", F.col("ide_pst_dat").isNotNull().cast("long").alias("amended"))
    hits = tables["sad_itm_blk"].filter(F.col("cri_cod").isNotNull()).groupBy("cri_cod", F.col("instance_id").alias("instanceid")) \
        .agg(F.countDistinct("key_itm_nbr").alias("items")).join(heads, "instanceid", "left") \
        .groupBy("cri_cod").agg(F.sum("items").alias("items"), F.count("amended").alias("declarations"), F.sum("amended").alias("amended"))
    criteria = None
    for name in CRITERIA_TABLES:
        part = tables[name].filter(F.col("cri_cod").isNotNull()).select("cri_cod", F.col("dat_end").isNull().alias("live"))
        criteria = part if criteria is None else criteria.unionByName(part)
    criteria = criteria.groupBy("cri_cod").agg(F.max("live").alias("live"))
    share = heads.agg(F.avg("amended")).first()[0] or None

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    rate = F.when(count("declarations") > 0, count("amended") / count("declarations"))
    return criteria.join(hits, "cri_cod", "full").select(
        "cri_cod", F.coalesce("live", F.lit(False)).alias("live"), count("items").alias("items_hit"),
        count("declarations").alias("declarations_hit"), count("amended").alias("amended"),
        rate.alias("amended_rate"), (rate / F.lit(share).cast("double")).alias("lift"))


def run_selection_criteria_yield(spark: SparkSession, root: str) -> DataFrame:
    return selection_criteria_yield(Tables(spark, root))


SELECTION_CRITERIA_YIELD_SQL = """
WITH h AS (SELECT * FROM sad_detail WHERE tab = 'sad_itm_blk' AND cri_cod IS NOT NULL),
c AS (SELECT * FROM ref_tab WHERE tab LIKE 'sel!____!_param!_tab' ESCAPE '!' AND cri_cod IS NOT NULL),
x AS (
  SELECT k.cri_cod, EXISTS (SELECT 1 FROM c WHERE c.cri_cod = k.cri_cod AND c.dat_end IS NULL),
    (SELECT COUNT(DISTINCT (h.instanceid, h.key_itm_nbr)) FROM h WHERE h.cri_cod = k.cri_cod),
    (SELECT COUNT(*) FROM sad_general_segment g WHERE EXISTS (SELECT 1 FROM h WHERE h.cri_cod = k.cri_cod AND h.instanceid = g.instanceid)) AS d,
    (SELECT COUNT(ide_pst_dat) FROM sad_general_segment g WHERE EXISTS (SELECT 1 FROM h WHERE h.cri_cod = k.cri_cod AND h.instanceid = g.instanceid)) AS a
  FROM (SELECT cri_cod FROM h UNION SELECT cri_cod FROM c) k
)
SELECT *, a / nullif(d, 0), a / nullif(d, 0) / nullif((SELECT COUNT(ide_pst_dat) / COUNT(*) FROM sad_general_segment), 0) FROM x
"""
