"""Changed contents, faults between versions and publication status on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from douanier.plans import content_changes
from douanier.plans.tariff_versions import version_faults

from builders import table


def contents(spark, heads, items, taxes):
    return {"sad_general_segment": table(spark, "sad_general_segment", heads), "sad_item": table(spark, "sad_item", items),
            "sad_tax": table(spark, "sad_tax", taxes)}


def test_changes_are_found_once_and_a_stopped_run_loses_none(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="douanier-test-")

    def run(*parts):
        found = content_changes.extract_content_changes(contents(spark, *parts), target, "test")
        return {tuple(r) for r in found.collect()}

    heads = [{"instanceid": i, "pty_sts": "Paid"} for i in range(1, 6)]
    items = [{"instanceid": i, "key_itm_nbr": 1, "tar_prc_ext": "x"} for i in (1, 2, 3, 9)]
    taxes = [{"instanceid": 1, "key_itm_nbr": 1}] * 2
    first = {(1, "new", True, True, True), (2, "new", True, True, False), (3, "new", True, True, False),
             (4, "new", True, False, False), (5, "new", True, False, False)}
    assert run(heads, items, taxes) == first
    assert run(heads[::-1], items[::-1], taxes) == set()
    # 1 loses a repeated tax line, a value of 2 moves to another column, 3 and its item go, 6 is new.
    heads = [h for h in heads if h["instanceid"] != 3] + [{"instanceid": 6}]
    items = [items[0], {"instanceid": 2, "key_itm_nbr": 1, "tar_prc_nat": "x"}]
    changed = {(1, "changed", False, False, True), (2, "changed", False, True, False), (3, "deleted", True, True, False),
               (6, "new", True, False, False)}
    with monkeypatch.context() as m:
        def stop(*_):
            raise OSError("stopped")
        m.setattr(content_changes, "switch_tables", stop)
        with pytest.raises(OSError):
            run(heads, items, taxes[:1])
    assert run(heads, items, taxes[:1]) == changed
    assert run(heads, items, taxes[:1]) == set()


def test_gaps_and_overlaps_equal_a_count_of_days(spark):
    day = dt.date(2024, 1, 1)

    def at(n):
        return None if n is None else day + dt.timedelta(n)

    lines = {"touching": [(0, 5), (5, 9)], "gap": [(None, 3), (7, None)], "inside": [(0, 20), (2, 4), (4, 6), (9, 10)],
             "same": [(1, 3), (1, 3), (1, 3)], "open": [(None, None), (None, 4), (6, None)], "empty": [(4, 4), (6, 5), (0, 1)],
             "far": [(0, 1), (3, 4), (2, 3)]}
    rows = [(k, at(a), at(b)) for k, spans in lines.items() for a, b in spans]
    got = {tuple(r) for r in version_faults(spark.createDataFrame(rows, "k string, valid_from date, valid_to date"), ["k"]).collect()}
    want = set()
    for k, spans in lines.items():
        covered = [sum((a is None or a <= n) and (b is None or n < b) for a, b in spans if None in (a, b) or a < b) for n in range(-5, 30)]
        state, start = None, None
        for n, c in zip(range(-5, 31), [*covered, None]):
            new = None if c is None else "overlap" if c > 1 else "gap" if c == 0 and any(covered[:n + 5]) and any(covered[n + 5:]) else None
            if new != state or c is None:
                if state:
                    want.add((k, state, None if start == -5 else at(start), None if c is None else at(n - 1)))
                state, start = new, n
    assert got == want and len(want) > 6
