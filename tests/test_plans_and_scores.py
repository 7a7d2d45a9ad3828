"""Plan shapes, and the valuation model on held-out undervalued items."""

from __future__ import annotations

import datetime as dt
import re

from douanier.plans import revenue
from douanier.sources.tables import Tables
from table_folders import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _monthly_revenue(spark, root):
    return revenue.monthly_revenue(Tables(spark, root))


def test_revenue_aggregates_by_hash(spark):
    plan = _plan(_monthly_revenue(spark, scale_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_filters_reach_the_scan(spark):
    df = revenue.run_payable_tax_lines(spark, scale_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(tax_lin_mop), IsNotNull(tax_lin_amt), EqualTo(tax_lin_mop,1)" in plan
    assert "ReadSchema: struct<instanceid:bigint,key_itm_nbr:bigint,tax_lin_cod:string," in plan
