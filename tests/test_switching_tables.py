"""Publication tables stay whole when a run stops at any point."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from builders import tables
from douanier.plans import extracts, mirror, runs
from douanier.sources import sinks

AS_OF = dt.date(2024, 6, 30)


def _rows(spark, target, name):
    return sorted(tuple(r) for r in sinks.read_published(spark, target, name).collect())


@pytest.mark.parametrize("stop_at", ["write_version", "write_text", "_file_system"])
def test_a_stopped_merge_keeps_the_old_mirror(spark, tmp_path, monkeypatch, stop_at):
    day1 = spark.createDataFrame([(1, "a1"), (2, "b1")], "instanceid long, v string")
    day2 = spark.createDataFrame([(2, "b2"), (3, "c2")], "instanceid long, v string")
    target, table = str(tmp_path), mirror.MIRROR_TABLE
    mirror.apply_extract(spark, target, day1, "d1")
    real = getattr(sinks, stop_at)

    def stop(*args):
        # Before the folder is written, before the switch, or before its rename.
        if stop_at != "_file_system" or str(args[1]).endswith(".json") and "000002" in args[1]:
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(sinks, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            mirror.apply_extract(spark, target, day2, "d2")
    assert _rows(spark, target, table) == [(1, "a1"), (2, "b1")]
    mirror.apply_extract(spark, target, day2, "d2")
    assert _rows(spark, target, table) == [(1, "a1"), (2, "b2"), (3, "c2")]


def test_unknown_tables_are_an_error(spark, tmp_path):
    with pytest.raises(LookupError):
        sinks.read_published(spark, str(tmp_path), "nothing")


def test_extracts_switch_together(spark, tmp_path, monkeypatch):
    t = {name: tables(spark, sad_general_segment=[], sad_item=[])["sad_item"].limit(0)
         for name in ("sad_containers", "sad_containers_line", "sad_relief")}
    blocks = spark.createDataFrame([], ", ".join(f"{c} string" for c in extracts.ITEM_BLOCK_COLUMNS))

    def day(i):
        made = tables(spark, sad_general_segment=[{"instanceid": i, "ide_reg_dat": AS_OF}],
                      sad_item=[{"instanceid": i, "key_itm_nbr": 1}, {"instanceid": 99, "key_itm_nbr": 1}],
                      sad_tax=[], sad_supplementary_unit=[])
        return {**{k: made[k] for k in ("sad_general_segment", "sad_item", "sad_tax", "sad_supplementary_unit")},
                **t, "sad_itm_blk": blocks}

    def published():
        return [[r.instanceid for r in sinks.read_published(spark, str(tmp_path), name).collect()]
                for name in ("sad_general_segment", "sad_item")]

    extracts.extract_change_set(day(1), AS_OF, str(tmp_path))
    assert published() == [[1], [1]]
    real = extracts.write_version

    def stop(df, target, name, version):
        if name == "sad_tax":
            raise KeyboardInterrupt
        return real(df, target, name, version)

    monkeypatch.setattr(extracts, "write_version", stop)
    with pytest.raises(KeyboardInterrupt):
        extracts.extract_change_set(day(2), AS_OF, str(tmp_path))
    assert published() == [[1], [1]]


def test_children_are_not_published_without_their_headers(spark, tmp_path):
    def day(i, headers_fail):
        t = tables(spark, sad_general_segment=[{"instanceid": i, "ide_reg_dat": AS_OF}])

        def headers(t, d):
            if headers_fail:
                raise ValueError("no headers")
            return t["sad_general_segment"].select("instanceid")

        builds = {"sad_general_segment": headers, "sad_item": lambda t, d: t["change_window_keys"],
                  "report": lambda t, d: t["sad_general_segment"].select("instanceid")}
        rows = runs.daily_refresh_run(t, AS_OF, builds, str(tmp_path / "out"), str(tmp_path / "runs"), {n: n for n in builds})
        return {r.table: (r.status, r.decision, r.rows) for r in rows.collect()}

    assert set(day(1, False).values()) == {("success", "publish", 1)}
    assert day(2, True) == {"sad_general_segment": ("error", "skip_status", None), "sad_item": ("skipped", "skip_status", None),
                            "report": ("success", "publish", 1)}
    assert [_rows(spark, str(tmp_path / "out"), n) for n in ("sad_general_segment", "sad_item", "report")] == [[(1,)], [(1,)], [(2,)]]
