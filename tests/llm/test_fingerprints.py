"""Fingerprints against whole shingle sets and a plain reading of the edit."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from douanier.llm import fingerprints as fp


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def resemblance(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    base = [f"w{i}" for i in range(3000)]
    texts = [" ".join(base[i * 7:i * 7 + rng.randrange(1200)]) for i in range(60)]
    return texts + [None, "", " \n ", "two words", "Two  WORDS", "éé 日本 x", "a" * 5000, texts[3], texts[3]]


def test_edited_texts_and_estimates(spark):
    texts = made_up_texts()
    ids = random.Random(1).sample(range(-50, 10 ** 12), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, range string")
    got = {r.doc_id: r for r in fp.edited_fingerprints(docs.repartition(7)).collect()}
    ordered = sorted(zip(ids, texts), reverse=True)
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after, row = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for estimate, other in ((row.near_edited, edited), (row.near_next, after)):
            exact = max(len(shingles(text)), len(shingles(other))) < fp.SIZE
            assert abs(estimate - resemblance(text, other)) <= (1e-12 if exact else 0.2)
    same = {got[i].fingerprint for i, t in zip(ids, texts) if t == texts[3]}
    assert len(same) == 1


def test_one_document_repeated_ids_and_no_documents(spark):
    one = spark.createDataFrame([(5, "ab")], "doc_id int, text string")
    assert fp.edited_fingerprints(one).first().edited_sha256 == hashlib.sha256(b"aa").hexdigest()
    rows = [(1, "bb"), (1, "aa"), (None, "cc"), (2, None)]
    got = fp.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {"": "", "aa": "ab", "bb": "bc", "cc": "c"}  # the order is 2, 1 (aa), 1 (bb), NULL
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in want.values())
    assert fp.edited_fingerprints(one.limit(0)).collect() == []


def test_parts_of_a_text_merge_to_its_fingerprint(spark):
    text = " ".join(f"word{i % 700}" for i in range(2000))
    whole = fp.fingerprint_texts([text])[0]
    for size in (1, 40, 5000):
        parts = [fp.fingerprint_texts([p])[0] for p in fp.text_parts(text, size)]
        assert np.array_equal(fp.merge(parts), whole)
    for short in ("", "one two three", " a\tb \n"):
        parts = [fp.fingerprint_texts([p])[0] for p in fp.text_parts(short, 1)]
        assert np.array_equal(fp.merge(parts), fp.fingerprint_texts([short])[0])
    rows = [("a", p) for p in fp.text_parts(text, 500)] + [("b", "x y z"), (None, None), ("b", "")]
    parts = fp.with_fingerprint(spark.createDataFrame(rows, "site string, text string").repartition(5))
    got = {r.site: r.fingerprint for r in fp.merge_fingerprints(parts, "site").collect()}
    assert got == {"a": fp.to_text(whole), "b": fp.to_text(fp.fingerprint_texts(["x y z"])[0]), None: ""}


def test_comparison_estimates_containment_and_size(spark):
    words = [f"v{i}" for i in range(20_000)]
    pair = [(" ".join(words[:5000]), " ".join(words[:20_000]))]
    df = fp.with_fingerprint(fp.with_fingerprint(spark.createDataFrame(pair, "a string, b string"), "a", "fa"), "b", "fb")
    row = fp.compare_fingerprints(df, "fa", "fb").first()
    assert abs(row.resemblance - 0.25) < 0.15 and row.left_in_right > 0.95 and abs(row.right_in_left - 0.25) < 0.15
    assert abs(row.left_shingles / 4996 - 1) < 0.3 and abs(row.right_shingles / 19_996 - 1) < 0.3
