"""Column functions and validity predicates on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import unicodedata

from pyspark.sql import functions as F

from douanier.functions.formats import code_levels, flag_label, format_money, format_rate
from douanier.functions.text import blank_controls, clean_text, straighten_quotes, whitelist_chars
from douanier.operators.validity import (drop_soft_deleted, valid_end_exclusive, valid_open_ended,
                                         valid_open_start, valid_strict)

AS_OF = dt.date(2024, 6, 30)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).head()[0]


def test_blank_controls_each_character_one_space(spark):
    assert _one(spark, "a\x01b\tc\x85d\x7fe", blank_controls) == "a b c d e"
    assert _one(spark, None, blank_controls) is None


def test_quotes_straightened(spark):
    assert _one(spark, "l’eau «x» “y” ‚z„ ‘w", straighten_quotes) == 'l"eau "x" "y" "z" "w'


def test_clean_text_examples(spark):
    assert _one(spark, "l’eau", clean_text) == 'l"eau'
    assert _one(spark, "ﬁ m²", clean_text) == "fi m2"
    assert _one(spark, "é", clean_text) == "é"
    assert _one(spark, "  Ａ b\x02 ", clean_text) == "  A b  "


def test_clean_text_matches_python_on_odd_strings(spark):
    # Made-up strings for the test: controls, ligatures, full-width letters.
    samples = ["x\u0001y", "ﬀ“q”", "Ｆｕｌｌ", "Ω", "ä", None, "", "ok"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]

    def expected(s):
        if s is None:
            return None
        s = "".join(" " if (ord(c) < 0x20 or 0x7F <= ord(c) <= 0x9F) else c for c in s)
        s = "".join('"' if c in "“”«»‘’‚„" else c for c in s)
        return unicodedata.normalize("NFKC", s)

    assert got == [expected(s) for s in samples]


def test_vessel_name_whitelist(spark):
    assert _one(spark, "Max-2é", whitelist_chars) == "M x 2é"
    # "]" is U+005D, just past the kept range.
    assert _one(spark, "ÉCOLE :[x]\\", whitelist_chars) == "ÉCOLE :[x \\"
    assert _one(spark, "Ωmexa", whitelist_chars) == "   x "
    assert _one(spark, None, whitelist_chars) is None


def test_money_text(spark):
    def money(x):
        return _one(spark, decimal.Decimal(x) if x is not None else None, format_money, "v decimal(19,3)")
    assert money("-1234.25") == "-1 235.75"
    assert money("9.999") == "9.00"
    assert money("1234567.5") == "1 234 567.50"
    assert money("0") == "0.00"
    assert money(None) is None


def test_rate_labels(spark):
    rows = [("0", "ad valorem", None, "EX"), ("5", "ad valorem", None, "5%"),
            ("2.50", "ad valorem", None, "2.5%"), ("12000000", "ad valorem", None, "12000000%"),
            ("10", "specifique", "LTR", "10F/LTR"), ("10", "specifique", None, None),
            ("", "ad valorem", None, None), ("5F", "ad valorem", None, None),
            (None, "ad valorem", None, None), ("0.001", "ad valorem", None, "0%"),
            ("18.0000", "specifique", "KGM", "18F/KGM")]
    df = spark.createDataFrame([r[:3] for r in rows], "rate string, kind string, unit string")
    got = [r[0] for r in df.select(format_rate(F.col("rate"), F.col("kind"), F.col("unit"))).collect()]
    assert got == [r[3] for r in rows]


def test_flag_labels(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    assert [r[0] for r in df.select(flag_label(F.col("v"), "O", "N")).collect()] == ["O", "N", "N"]


def test_code_levels_short_codes(spark):
    df = spark.createDataFrame([("27101921",), ("2710",), ("",)], "c string")
    lv = code_levels(F.col("c"))
    rows = df.select(*[v.alias(k) for k, v in lv.items()]).collect()
    assert tuple(rows[0]) == ("27", "2710", "271019", "27101921", "2710.19", "2710.19.21")
    assert tuple(rows[1]) == ("27", "2710", "2710", "2710", "2710.", "2710..")
    assert tuple(rows[2]) == ("", "", "", "", ".", "..")


# Validity boundaries: (start, end, strict, open start, end exclusive, open ended).
BOUNDARIES = [
    (dt.datetime(2024, 1, 1), None, True, True, True, True),
    (dt.datetime(2024, 6, 30, 23, 0), None, True, True, True, True),
    (dt.datetime(2024, 7, 1), None, False, False, False, True),
    (dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 29), False, False, False, False),
    (dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 30), True, True, False, False),
    (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), True, True, True, False),
    (None, None, False, True, True, True),
    (None, dt.datetime(2024, 6, 30, 8, 0), False, True, False, False),
]


def test_validity_rules_at_the_boundaries(spark):
    df = spark.createDataFrame([(i, b[0], b[1]) for i, b in enumerate(BOUNDARIES)],
                               "i int, valid_from timestamp_ntz, valid_to timestamp_ntz")

    def kept(f):
        return {r[0] for r in f.select("i").collect()}

    for col, rule in ((2, valid_strict(df, AS_OF)), (3, valid_open_start(df, AS_OF)),
                      (4, valid_end_exclusive(df, AS_OF)), (5, valid_open_ended(df))):
        assert kept(rule) == {i for i, b in enumerate(BOUNDARIES) if b[col]}


def test_removed_flag_null_drops(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, None)], "i int, flg_rem boolean")
    assert [r[0] for r in drop_soft_deleted(df).collect()] == [1]
