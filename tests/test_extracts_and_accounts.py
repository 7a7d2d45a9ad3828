"""Change window, extracts and account statements on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from douanier.plans.extracts import change_window_keys, extract_items_job, run_change_window_keys

from builders import tables
from table_folders import scale_dir

AS_OF = dt.date(2024, 6, 30)
P = dt.date(2024, 6, 23)


def _h(i, **kw):
    base = {"instanceid": i, "dec_cod": "D", "dec_ref_nbr": "1", "dec_ref_yer": 2024,
            "ide_typ_prc": "4", "ide_typ_sad": "IM", "pty_nbr_itm": 1}
    base.update(kw)
    return base


def test_change_window_branches(spark):
    day = dt.timedelta(days=1)
    heads = [
        _h(1, ide_ast_dat=P, ide_reg_dat=P),                        # assessed on the cut-off day
        _h(2, ide_ast_dat=P - day, ide_reg_dat=P),                  # assessed before
        _h(3, ide_pst_dat=P - day, ide_ast_dat=AS_OF, ide_reg_dat=P),  # old amendment hides it
        _h(4, ide_pst_dat=P, ide_ast_dat=P - 9 * day, ide_reg_dat=P),
        _h(5, ide_ast_dat=P - 9 * day, ide_rcp_dat=P, ide_reg_dat=P),
        _h(6, ide_reg_dat=dt.date(2020, 1, 1)),                     # never assessed
        _h(7),                                                      # not even registered
        _h(8, pty_sts="Cancelled", ide_ast_dat=dt.date(2020, 1, 1), ide_reg_dat=dt.date(2020, 1, 1)),
        _h(9, pty_sts="cancelled", ide_ast_dat=dt.date(2020, 1, 1), ide_reg_dat=dt.date(2020, 1, 1)),
        _h(10, ide_ast_dat=dt.date(2030, 1, 1), ide_reg_dat=P),     # future dates count
    ]
    t = tables(spark, sad_general_segment=heads)
    got = {r[0] for r in change_window_keys(t["sad_general_segment"], AS_OF).collect()}
    assert got == {1, 4, 5, 6, 8, 10}


def test_every_extracted_item_has_an_extracted_header(spark):
    root = scale_dir("sf0.01")
    from douanier.sources.tables import Tables

    t = Tables(spark, root)
    keys = run_change_window_keys(spark, root)
    items = extract_items_job(t, AS_OF)
    assert items.join(keys, "instanceid", "left_anti").count() == 0
    expected = t["sad_item"].join(keys, "instanceid", "left_semi").count()
    assert items.count() == expected
    cleaned = items.filter(F.col("gds_dsc").rlike(r"[\x{0000}-\x{001F}“”«»‘’‚„]")).count()
    assert cleaned == 0
