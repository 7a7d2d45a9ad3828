"""Publishing and quarantine: what the jobs write besides what they return."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D
from douanier.sources.sinks import publish, read_published

from builders import tables

AS_OF = dt.date(2024, 6, 30)


def _h(i, **kw):
    base = {"instanceid": i, "dec_cod": "D", "dec_ref_nbr": "1", "dec_ref_yer": 2024,
            "ide_typ_prc": "4", "ide_typ_sad": "IM", "pty_nbr_itm": 1}
    base.update(kw)
    return base


def _orphan_inputs(spark):
    heads = [_h(1), _h(2), _h(3)]
    items = [{"instanceid": 1, "key_itm_nbr": 1, "tar_hsc_nb1": "27101921"},
             {"instanceid": 2, "key_itm_nbr": 1, "tar_hsc_nb1": "27101921"},
             {"instanceid": 9, "key_itm_nbr": 1, "tar_hsc_nb1": "27101921"}]        # no header
    taxes = [{"instanceid": 1, "key_itm_nbr": 1, "tax_lin_cod": "DD"},
             {"instanceid": 1, "key_itm_nbr": 1, "tax_lin_cod": "DD"},              # loaded twice
             {"instanceid": 1, "key_itm_nbr": 2, "tax_lin_cod": "TVA"},             # no item
             {"instanceid": 8, "key_itm_nbr": 1, "tax_lin_cod": "TVA"}]             # neither
    units = [{"instanceid": 2, "key_itm_nbr": None, "key_sup_rnk": 1}]             # NULL key
    accounts = [{"acc_cod": "CRE1"}, {"acc_cod": "cre2"}]
    moves = [{"acc_cod": "CRE1", "instance_id": 1, "tot_bal": D("-1.00")},
             {"acc_cod": "CRE2", "instance_id": 2, "tot_bal": D("-2.00")},          # case differs
             {"acc_cod": "CRE1 ", "instance_id": 3, "tot_bal": D("-3.00")}]         # trailing space
    guarantees = [{"acc_cod": "GTY1"}]
    gty_moves = [{"acc_cod": "CRE1", "instance_id": 4, "tot_bal": D("0.00")}]      # credit code in guarantees
    return tables(spark, sad_general_segment=heads, sad_item=items, sad_tax=taxes,
                  sad_supplementary_unit=units, csh_cre=accounts, csh_cre_mvt=moves,
                  gty_cmp=guarantees, csh_gty_mvt=gty_moves)


def _brute_orphans(t, child, parent, keys):
    parents = {tuple(r[k] for k in keys) for r in t[parent].collect()}
    return sorted((r for r in t[child].collect()
                   if any(r[k] is None for k in keys) or tuple(r[k] for k in keys) not in parents),
                  key=repr)


def test_publish_moves_the_pointer_to_a_new_version(spark):
    target = tempfile.mkdtemp(prefix="douanier-publish-")
    first = publish(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t", AS_OF, target)
    assert [tuple(r) for r in first.collect()] == [(1, "a")]
    second = publish(spark.createDataFrame([(2, "b"), (3, None)], "k bigint, v string"), "t", AS_OF, target)
    assert sorted(tuple(r) for r in second.collect()) == [(2, "b"), (3, None)]
    assert sorted(tuple(r) for r in read_published(spark, target, "t").collect()) == [(2, "b"), (3, None)]
    # The first version is untouched by the second run.
    assert [tuple(r) for r in first.collect()] == [(1, "a")]
