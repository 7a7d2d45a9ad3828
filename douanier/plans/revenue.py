"""Tax revenue jobs: payable lines, the monthly report and revenue monitors.

Item tax lines (``sad_tax``) and declaration tax lines (``sad_global_taxes``)
are stacked under one schema and joined once to their headers.  Headers are
unique per ``instanceid`` and the join is a shuffle on that key, which spreads
evenly even when one customs office holds half of the declarations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from douanier.functions.formats import month_text, year_from_text, year_month_text, year_text
from douanier.session import run_date
from douanier.sources.sinks import publish
from douanier.sources.tables import Tables

HEADER_DATES = ["ide_ast_dat", "ide_rcp_dat"]

# Products whose volumes the monthly report carries: petrol, then gas oil.
FUEL_PRODUCTS = ("27101212", "27101921")

# Tax code of the petroleum products levy, the line that carries fuel volumes.
FUEL_TAX_CODE = "TPP"

# First year covered by the monthly report.
REPORT_FIRST_YEAR = 2023


def tax_lines(taxes: DataFrame, global_taxes: DataFrame) -> DataFrame:
    """Item and declaration tax lines under one schema, copies kept."""
    item = taxes.select(
        "instanceid", "key_itm_nbr", F.lit("item").alias("source"),
        F.col("tax_lin_cod").alias("code"), F.col("tax_lin_amt").alias("amount"),
        F.col("tax_lin_mop").alias("mode"))
    glob = global_taxes.select(
        "instanceid", F.lit(None).cast("bigint").alias("key_itm_nbr"),
        F.lit("global").alias("source"), F.col("tax_cod").alias("code"),
        F.col("tax_amt").alias("amount"), F.col("tax_mop").alias("mode"))
    return item.unionByName(glob)


def payable_tax_lines(headers: DataFrame, taxes: DataFrame, global_taxes: DataFrame,
                      header_columns: list[str] | None = None) -> DataFrame:
    """Lines payable in cash on declarations that are not cancelled.

    Payable: header status set and not ``Cancelled``, mode exactly ``'1'``
    and amount > 0.  Lines without a header drop.  ``header_columns`` are
    carried from the header (default: office and the two basis dates).
    """
    cols = header_columns or ["ide_cuo_cod", *HEADER_DATES]
    lines = tax_lines(taxes, global_taxes).filter(
        (F.col("mode") == F.lit("1")) & (F.col("amount") > 0))
    heads = headers.filter(F.col("pty_sts").isNotNull()
                           & (F.col("pty_sts") != F.lit("Cancelled"))) \
        .select("instanceid", *cols)
    return lines.join(heads, "instanceid", "inner")


def payable_tax_lines_job(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = payable_tax_lines(tables["sad_general_segment"], tables["sad_tax"],
                            tables["sad_global_taxes"])
    return out.select("instanceid", "key_itm_nbr", "source", "code", "amount", "mode",
                      "ide_cuo_cod", "ide_ast_dat", "ide_rcp_dat")


def run_payable_tax_lines(spark: SparkSession, root: str) -> DataFrame:
    return payable_tax_lines_job(Tables(spark, root))


def monthly_revenue(tables: Mapping[str, DataFrame], *,
                    first_year: int = REPORT_FIRST_YEAR,
                    products: tuple[str, str] = FUEL_PRODUCTS) -> DataFrame:
    """Assessed against paid tax per month and tax code, with fuel volumes.

    Assessed amounts group by the month of ``ide_ast_dat`` over headers whose
    assessment year text ``ast_ayr`` is at least ``first_year``; paid amounts
    group by the month of ``ide_rcp_dat`` with that year at least
    ``first_year``.  The two sides line up as a full outer join on (year,
    month, code) in which NULL keys never match; volumes of the two products
    (``TPP`` item lines, rank-1 supplementary unit, paid declarations only)
    are attached on the assessed side's keys, so paid-only rows have NULL
    volumes.

    Plan: the tax lines are joined to headers once; each line then yields one
    row per date basis (``explode``) and a single aggregation computes both
    sides, with a separator key that keeps NULL-keyed groups of the two bases
    apart (the full join never matches them).  Only the fuel ``TPP`` lines
    are joined to items and units.
    """
    headers = tables["sad_general_segment"]
    lines = payable_tax_lines(headers, tables["sad_tax"], tables["sad_global_taxes"],
                              header_columns=["ast_ayr", *HEADER_DATES])
    amount_rows = lines.select(
        "code", "amount", "ast_ayr", *HEADER_DATES,
        F.lit(None).cast("string").alias("product"),
        F.lit(None).cast("decimal(18,3)").alias("qty"),
        F.lit(None).cast("string").alias("unit"))

    items = tables["sad_item"].filter(F.col("tar_hsc_nb1").isin(*products)) \
        .select("instanceid", "key_itm_nbr", F.col("tar_hsc_nb1").alias("product"))
    units = tables["sad_supplementary_unit"].filter(F.col("key_sup_rnk") == 1) \
        .select("instanceid", "key_itm_nbr", F.col("tar_sup_qty").alias("qty"),
                F.col("tar_sup_cod").alias("unit"))
    fuel = lines.filter((F.col("source") == "item") & (F.col("code") == FUEL_TAX_CODE)
                        & F.col("ide_rcp_dat").isNotNull()) \
        .join(items, ["instanceid", "key_itm_nbr"]) \
        .join(units, ["instanceid", "key_itm_nbr"])
    volume_rows = fuel.select(
        "code", F.lit(None).cast("decimal(18,2)").alias("amount"), "ast_ayr",
        *HEADER_DATES, "product", "qty", "unit")

    rows = amount_rows.withColumn("is_volume", F.lit(False)) \
        .unionByName(volume_rows.withColumn("is_volume", F.lit(True)))

    assessed = F.struct(
        F.lit("L").alias("basis"), year_text("ide_ast_dat").alias("annee"),
        month_text("ide_ast_dat").alias("mois"),
        (year_from_text(F.col("ast_ayr")) >= first_year).alias("in_scope"))
    paid = F.struct(
        F.lit("Q").alias("basis"), year_text("ide_rcp_dat").alias("annee"),
        month_text("ide_rcp_dat").alias("mois"),
        (F.year("ide_rcp_dat") >= first_year).alias("in_scope"))
    based = rows.select("*", F.explode(F.array(assessed, paid)).alias("b")) \
        .filter(F.col("b.in_scope")) \
        .select("code", "amount", "product", "qty", "unit", "is_volume",
                F.col("b.basis").alias("basis"), F.col("b.annee").alias("annee"),
                F.col("b.mois").alias("mois"))
    # A NULL in any key never matches the other side: such groups stay apart
    # per basis.
    based = based.withColumn(
        "unmatched_basis",
        F.when(F.col("annee").isNull() | F.col("mois").isNull() | F.col("code").isNull(),
               F.col("basis")))

    is_l = F.col("basis") == "L"
    is_q = F.col("basis") == "Q"
    vol = F.col("is_volume")
    # The lines are summed per group and unit code with numeric state only, so
    # that step hashes and never sorts; the few sums are then added up and the
    # greatest unit code of each group is taken from them.
    sums, units_of = [], []
    flags = [
        F.max((is_l & ~vol).cast("int")).alias("has_l"),
        F.max((is_q & ~vol).cast("int")).alias("has_q"),
        F.max((is_l & vol).cast("int")).alias("has_vol_l"),
        F.max((is_q & vol).cast("int")).alias("has_vol_q"),
    ]
    for a, kind in (("sum_l", is_l), ("sum_q", is_q)):
        sums.append(F.sum(F.when(kind & ~vol, F.col("amount"))).alias(a))
    for p in products:
        qty_p = F.when(F.col("product") == p, F.col("qty")).otherwise(F.lit(0).cast("decimal(18,3)"))
        units_of.append(F.when(is_l & vol & (F.col("product") == p), F.col("unit")).alias(f"uc_{p}"))
        sums += [
            F.sum(F.when(is_l & vol, qty_p)).alias(f"vl_{p}"),
            F.sum(F.when(is_q & vol, qty_p)).alias(f"vq_{p}"),
        ]
    keys = ["annee", "mois", "code", "unmatched_basis"]
    per_unit = based.groupBy(*keys, *units_of).agg(*flags, *sums)
    unit_names = [f"uc_{p}" for p in products]
    added = [c for c in per_unit.columns if c not in keys and c not in unit_names]
    grouped = per_unit.groupBy(*keys).agg(
        *[(F.max(c) if c.startswith("has_") else F.sum(c).cast(per_unit.schema[c].dataType)).alias(c) for c in added],
        *[F.array_max(F.collect_set(c)).alias(c) for c in unit_names]) \
        .filter((F.col("has_l") == 1) | (F.col("has_q") == 1))

    # Volumes join on the assessed side's keys: they need an assessed row
    # with non-NULL keys.
    attach = (F.col("has_l") == 1) & F.col("unmatched_basis").isNull()
    zero = F.lit(0).cast("decimal(28,2)")
    out = [
        "annee", "mois", "code",
        F.coalesce(F.col("sum_l"), zero).cast("decimal(28,2)").alias("montant_liquide"),
        F.coalesce(F.col("sum_q"), zero).cast("decimal(28,2)").alias("montant_paye"),
    ]
    for p in products:
        out += [
            F.when(attach & (F.col("has_vol_l") == 1), F.col(f"vl_{p}")).cast("decimal(28,3)")
            .alias(f"volume_liquide_{p}"),
            F.when(attach & (F.col("has_vol_q") == 1), F.col(f"vq_{p}")).cast("decimal(28,3)")
            .alias(f"volume_paye_{p}"),
            F.when(attach & (F.col("has_vol_l") == 1), F.col(f"uc_{p}")).alias(f"uc_{p}"),
        ]
    return grouped.select(*out)


def run_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build the monthly report and replace ``recette_mensuelle``."""
    return publish(monthly_revenue(Tables(spark, root)), "recette_mensuelle", run_date(spark))


# ------------------------------------------------------- revenue monitors

def revenue_by_office_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assessed and paid tax per office and month, all years.

    Each payable line yields one row per basis whose date is set; one
    aggregation computes the amounts and distinct declaration counts.
    """
    lines = payable_tax_lines(tables["sad_general_segment"], tables["sad_tax"],
                              tables["sad_global_taxes"])
    based = lines.select(
        "instanceid", "amount", F.col("ide_cuo_cod").alias("office"),
        F.explode(F.array(
            F.struct(F.lit("assessed").alias("basis"), F.col("ide_ast_dat").alias("d")),
            F.struct(F.lit("paid").alias("basis"), F.col("ide_rcp_dat").alias("d")))).alias("b")) \
        .filter(F.col("b.d").isNotNull())
    return based.groupBy("office", F.col("b.basis").alias("basis"),
                         year_month_text(F.col("b.d")).alias("month")) \
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"),
             F.count_distinct("instanceid").alias("declarations"))


def run_revenue_by_office_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_office_month(Tables(spark, root))


def collection_rate_by_tax_year(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Share of assessed tax paid by ``as_of``, per tax code and year."""
    d = F.lit(as_of)
    lines = payable_tax_lines(tables["sad_general_segment"], tables["sad_tax"],
                              tables["sad_global_taxes"]) \
        .filter(F.col("ide_ast_dat").isNotNull() & (F.col("ide_ast_dat") <= d))
    paid = F.col("ide_rcp_dat").isNotNull() & (F.col("ide_rcp_dat") <= d)
    g = lines.groupBy("code", F.year("ide_ast_dat").alias("year")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("assessed"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("paid"))
    return g.withColumn("rate", (F.col("paid").cast("double") / F.col("assessed").cast("double")))


def run_collection_rate_by_tax_year(spark: SparkSession, root: str) -> DataFrame:
    return collection_rate_by_tax_year(Tables(spark, root), run_date(spark))


def top_consignees_by_paid_tax(tables: Mapping[str, DataFrame], k: int = 10,
                               spread: int = 64) -> DataFrame:
    """The ``k`` consignees paying the most tax in each year of payment.

    Two-stage top-k: the per-(year, consignee) totals are ranked first within
    ``spread`` hash buckets of consignees, keeping ``k`` per bucket, and only
    those candidates are ranked per year.  The global top ``k`` of a year is
    always among its buckets' top ``k``, so the result is exact while no task
    sorts all consignees of a year.
    """
    lines = payable_tax_lines(tables["sad_general_segment"], tables["sad_tax"],
                              tables["sad_global_taxes"],
                              header_columns=["ide_rcp_dat", "cmp_con_cod"]) \
        .filter(F.col("ide_rcp_dat").isNotNull() & F.col("cmp_con_cod").isNotNull())
    totals = lines.groupBy(F.year("ide_rcp_dat").alias("year"), "cmp_con_cod") \
        .agg(F.sum("amount").cast("decimal(28,2)").alias("paid"))
    order = [F.col("paid").desc(), F.col("cmp_con_cod").asc()]
    bucket = F.pmod(F.xxhash64("cmp_con_cod"), F.lit(spread))
    w_bucket = Window.partitionBy("year", "_bucket").orderBy(*order)
    candidates = totals.withColumn("_bucket", bucket) \
        .withColumn("_r", F.row_number().over(w_bucket)).filter(F.col("_r") <= k)
    w_year = Window.partitionBy("year").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w_year)).filter(F.col("rank") <= k) \
        .select("year", F.col("rank").cast("int").alias("rank"), "cmp_con_cod", "paid")


def run_top_consignees_by_paid_tax(spark: SparkSession, root: str) -> DataFrame:
    return top_consignees_by_paid_tax(Tables(spark, root))


def assessed_total_mismatch(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Headers whose assessed total differs from the sum of their tax lines.

    Lines are pre-aggregated per declaration before the join, so the join
    sees one row per declaration and side.
    """
    per_decl = tax_lines(tables["sad_tax"], tables["sad_global_taxes"]) \
        .groupBy("instanceid").agg(F.sum("amount").alias("_lines"))
    heads = tables["sad_general_segment"].filter(F.col("ast_tot").isNotNull()) \
        .select("instanceid", "ast_tot")
    j = heads.join(per_decl, "instanceid", "left") \
        .withColumn("lines_total", F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(28,2)"))
    return j.filter(F.col("lines_total") != F.col("ast_tot")).select(
        "instanceid", "ast_tot", "lines_total",
        (F.col("ast_tot") - F.col("lines_total")).cast("decimal(28,2)").alias("difference"))


def run_assessed_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return assessed_total_mismatch(Tables(spark, root))


_PAYABLE_SQL = """
WITH lines AS (
  SELECT instanceid, key_itm_nbr, 'item' AS source, tax_lin_cod AS code, tax_lin_amt AS amount,
         tax_lin_mop AS mode FROM sad_tax
  UNION ALL
  SELECT instanceid, NULL, 'global', tax_cod, tax_amt, tax_mop FROM sad_global_taxes
), payable AS (
  SELECT t.*, g.ide_cuo_cod, g.ide_ast_dat, g.ide_rcp_dat, g.cmp_con_cod
  FROM lines t JOIN sad_general_segment g ON g.instanceid = t.instanceid
  WHERE g.pty_sts IS NOT NULL AND g.pty_sts <> 'Cancelled' AND t.mode = '1' AND t.amount > 0
)
"""

PAYABLE_TAX_LINES_SQL = _PAYABLE_SQL + """
SELECT instanceid, key_itm_nbr, source, code, amount, mode, ide_cuo_cod, ide_ast_dat, ide_rcp_dat
FROM payable
"""

REVENUE_BY_OFFICE_MONTH_SQL = _PAYABLE_SQL + """
SELECT ide_cuo_cod, 'assessed', strftime(ide_ast_dat, '%Y-%m'), CAST(SUM(amount) AS DECIMAL(28,2)),
       COUNT(DISTINCT instanceid)
FROM payable WHERE ide_ast_dat IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT ide_cuo_cod, 'paid', strftime(ide_rcp_dat, '%Y-%m'), CAST(SUM(amount) AS DECIMAL(28,2)),
       COUNT(DISTINCT instanceid)
FROM payable WHERE ide_rcp_dat IS NOT NULL GROUP BY 1, 2, 3
"""

COLLECTION_RATE_BY_TAX_YEAR_SQL = _PAYABLE_SQL + """
SELECT code, CAST(year(ide_ast_dat) AS INTEGER), CAST(SUM(amount) AS DECIMAL(28,2)) AS a,
  CAST(COALESCE(SUM(amount) FILTER (WHERE ide_rcp_dat IS NOT NULL AND ide_rcp_dat <= {as_of}), 0) AS DECIMAL(28,2)) AS p,
  CAST(CAST(COALESCE(SUM(amount) FILTER (WHERE ide_rcp_dat IS NOT NULL AND ide_rcp_dat <= {as_of}), 0) AS DECIMAL(28,2)) AS DOUBLE)
    / CAST(CAST(SUM(amount) AS DECIMAL(28,2)) AS DOUBLE)
FROM payable WHERE ide_ast_dat IS NOT NULL AND ide_ast_dat <= {as_of} GROUP BY 1, 2
"""

TOP_CONSIGNEES_BY_PAID_TAX_SQL = _PAYABLE_SQL + """
SELECT year, rnk, cmp_con_cod, paid FROM (
  SELECT year, cmp_con_cod, paid,
    CAST(row_number() OVER (PARTITION BY year ORDER BY paid DESC, cmp_con_cod) AS INTEGER) AS rnk
  FROM (SELECT CAST(year(ide_rcp_dat) AS INTEGER) AS year, cmp_con_cod,
               CAST(SUM(amount) AS DECIMAL(28,2)) AS paid
        FROM payable WHERE ide_rcp_dat IS NOT NULL AND cmp_con_cod IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 10
"""

ASSESSED_TOTAL_MISMATCH_SQL = """
WITH l AS (
  SELECT instanceid, tax_lin_amt AS amount FROM sad_tax
  UNION ALL SELECT instanceid, tax_amt FROM sad_global_taxes
), s AS (SELECT instanceid, SUM(amount) AS total FROM l GROUP BY 1)
SELECT g.instanceid, g.ast_tot, CAST(COALESCE(s.total, 0) AS DECIMAL(28,2)),
       CAST(g.ast_tot - COALESCE(s.total, 0) AS DECIMAL(28,2))
FROM sad_general_segment g LEFT JOIN s USING (instanceid)
WHERE g.ast_tot IS NOT NULL AND COALESCE(s.total, 0) <> g.ast_tot
"""
