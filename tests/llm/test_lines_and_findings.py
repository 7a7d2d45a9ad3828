"""Blank lines of CRLF texts, and secret scans with nothing to learn from."""

from __future__ import annotations

from douanier.llm import secret_findings, site_lines


def test_blank_lines_of_crlf_texts_stay(spark):
    shared = "These five words stand everywhere"
    rows = [(i, f"site{i}", f"Own line {i} of this text\r\n\r\n \t\r\n{shared}{end}\nEnd {i}") for i, end in enumerate(["\r", "", "\t\r"] * 7)]
    got = site_lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"Own line {i} of this text\r\n\r\n \t\r\nEnd {i}" for i in range(21)}


def test_nothing_to_learn_from_finds_nothing(spark):
    def scan(texts, label):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = secret_findings.candidates(docs)
        forest = secret_findings.train_forest(found.selectExpr("*", f"{label} AS label"))
        return secret_findings.judge_findings(found, forest)

    # Made-up texts: none at all, none with a candidate, and harmless numbers only.
    for texts in ([], ["no candidates here", None, ""], ["call 0123456789012 or 9876543210987"]):
        result = scan(texts, "0.0D")
        assert result.collect() == [] and result.columns[-1] == "probability"
    assert scan(["password = a1b2c3d4e5f6g7"] * 3, "1.0D").count() == 3
