"""Monthly revenue and payable lines on hand-built declarations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from douanier.plans.revenue import monthly_revenue, payable_tax_lines_job

from builders import tables


def _header(i, ast, rcp, sts="Paid", ayr=None):
    return {"instanceid": i, "ide_ast_dat": ast, "ide_rcp_dat": rcp, "pty_sts": sts,
            "ast_ayr": ayr or (str(ast.year) if ast else None), "dec_cod": "D", "dec_ref_nbr": "1",
            "dec_ref_yer": 2024, "ide_typ_prc": "4", "ide_typ_sad": "IM", "pty_nbr_itm": 1}


def _rows(df):
    return {(r["annee"], r["mois"], r["code"]): r.asDict() for r in df.collect()}


def test_paid_month_loses_its_volume(spark):
    # One TPP line of 100 with 7 units of petrol, assessed in January and
    # paid in February: February has amounts but no volumes.
    t = tables(spark,
               sad_general_segment=[_header(1, dt.date(2024, 1, 10), dt.date(2024, 2, 5))],
               sad_tax=[{"instanceid": 1, "key_itm_nbr": 1, "tax_lin_cod": "TPP",
                         "tax_lin_amt": D("100.00"), "tax_lin_mop": "1"}],
               sad_item=[{"instanceid": 1, "key_itm_nbr": 1, "tar_hsc_nb1": "27101212"}],
               sad_supplementary_unit=[{"instanceid": 1, "key_itm_nbr": 1, "key_sup_rnk": 1,
                                        "tar_sup_cod": "LTR", "tar_sup_qty": D("7.000")}])
    rows = _rows(monthly_revenue(t))
    jan, feb = rows[("2024", "01", "TPP")], rows[("2024", "02", "TPP")]
    assert (jan["montant_liquide"], jan["montant_paye"]) == (D("100.00"), D("0.00"))
    assert (jan["volume_liquide_27101212"], jan["volume_liquide_27101921"]) == (D("7.000"), D("0.000"))
    assert jan["volume_paye_27101212"] is None and jan["uc_27101212"] == "LTR"
    assert jan["uc_27101921"] is None
    assert (feb["montant_liquide"], feb["montant_paye"]) == (D("0.00"), D("100.00"))
    assert all(feb[k] is None for k in feb if k.startswith(("volume", "uc")))


def test_null_keys_never_match(spark):
    # Made-up lines with a NULL tax code on an assessed and paid header, and
    # an assessment year without an assessment date.
    t = tables(spark,
               sad_general_segment=[_header(1, dt.date(2024, 3, 1), dt.date(2024, 3, 2)),
                                    _header(2, None, dt.date(2024, 3, 9), ayr="2024")],
               sad_tax=[{"instanceid": 1, "key_itm_nbr": 1, "tax_lin_cod": None,
                         "tax_lin_amt": D("5.00"), "tax_lin_mop": "1"},
                        {"instanceid": 2, "key_itm_nbr": 1, "tax_lin_cod": "DD",
                         "tax_lin_amt": D("8.00"), "tax_lin_mop": "1"}])
    got = sorted(((r["annee"], r["mois"], r["code"], r["montant_liquide"], r["montant_paye"])
                  for r in monthly_revenue(t).collect()), key=repr)
    assert got == sorted([
        ("2024", "03", None, D("5.00"), D("0.00")),
        ("2024", "03", None, D("0.00"), D("5.00")),
        (None, None, "DD", D("8.00"), D("0.00")),
        ("2024", "03", "DD", D("0.00"), D("8.00")),
    ], key=repr)


def test_payable_filter(spark):
    heads = [_header(1, dt.date(2024, 1, 1), None), _header(2, dt.date(2024, 1, 1), None, sts="Cancelled"),
             _header(3, dt.date(2024, 1, 1), None, sts=None)]
    lines = [{"instanceid": i, "key_itm_nbr": 1, "tax_lin_cod": "DD", "tax_lin_amt": amt, "tax_lin_mop": mop}
             for i in (1, 2, 3) for amt, mop in ((D("1.00"), "1"), (D("0.00"), "1"), (D("2.00"), " 1"),
                                                 (None, "1"), (D("3.00"), "1"))]
    glob = [{"instanceid": 1, "tax_cod": "TVA", "tax_amt": D("4.00"), "tax_mop": "1"},
            {"instanceid": 9, "tax_cod": "TVA", "tax_amt": D("4.00"), "tax_mop": "1"}]
    t = tables(spark, sad_general_segment=heads, sad_tax=lines, sad_global_taxes=glob)
    got = sorted((r["instanceid"], r["source"], r["code"], r["amount"], r["key_itm_nbr"])
                 for r in payable_tax_lines_job(t).collect())
    assert got == [(1, "global", "TVA", D("4.00"), None), (1, "item", "DD", D("1.00"), 1),
                   (1, "item", "DD", D("3.00"), 1)]
