"""Training-data operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

import corpus_pipeline
from douanier.llm import arc, bpe, contamination, near_text, secret_findings, site_lines, toxicity, url_rules
from douanier.llm.common import sifted

WORDS = [f"w{i}x" for i in range(400)]


def test_encoding_equals_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ["", None, "It's ΑΣ <|endoftext|> x", "a" * 5000, "日本 é½ 12", " \n "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_documents(docs, path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_stored_ids_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = bpe.ForcedBoundaryEncoder(path)
    ids = [encoder.vocab["the</w>"], encoder.special["<|endoftext|>"], encoder.vocab["a</w>"]]
    rows = [(0, np.array(ids, "<u4").tobytes()), (1, b""), (2, None)]
    got = bpe.decode_documents(spark.createDataFrame(rows, "doc_id long, token_ids binary"), path).collect()
    assert {r.doc_id: r.decoded for r in got} == {0: "the</w> <|endoftext|> a</w>", 1: "", 2: ""}


def test_near_copies_group_and_others_stay(spark):
    base = WORDS[:100]
    changed = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 100, 10)]
    texts = [" ".join(base), " ".join(base).upper(), *changed, " ".join(WORDS[200:300]), "", None, "one two", "One two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_text.near_duplicate_groups(df).collect()}
    assert got == {**dict.fromkeys(range(12), 0), 12: 12, 13: 13, 14: 14, 15: 15, 16: 15}


def test_chains_of_near_copies_equal_brute_force(spark):
    rng, texts = np.random.default_rng(5), []
    for start in range(6):  # made-up texts, each a little changed from the one before
        words = list(rng.choice(WORDS, 80))
        for step in range(20):
            texts.append(" ".join(words))
            for k in rng.integers(0, 80, 1 + step % 3):
                words[k] = f"new{start}x{step}"
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for a, b in [(a, b) for a in want for b in range(a)]:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((want[a], want[b]))
            want = [low if c == high else c for c in want]
    assert 6 < len(set(want)) < 60
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_text.near_duplicate_groups(df).collect()}
    assert got == dict(enumerate(want))


def test_only_texts_of_possible_copies_are_joined_again(spark, monkeypatch):
    passed = []

    def noted(rows, key, wanted, sift=near_text.sifted):
        kept = sift(rows, key, wanted)
        passed.append((key, kept.count()))
        return kept

    monkeypatch.setattr(near_text, "sifted", noted)
    texts = [" ".join(f"own{i}x{k}" for k in range(50)) for i in range(100)]
    texts += [" ".join(WORDS[:100]), " ".join(WORDS[:99]), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_text.near_duplicate_groups(df).collect()}
    assert got == {i: 100 if i == 101 else i for i in range(104)}
    assert {key for key, _ in passed} == {"text_hash", "node"} and max(n for _, n in passed) <= 4


def test_sifting_keeps_every_row_with_a_partner(spark):
    ends = [-2 ** 63, -1, 0, 1, 2 ** 63 - 1]
    rows = spark.createDataFrame([(n,) for n in [*ends, *ends, *range(1000, 2000)]], "key long")
    wanted = spark.createDataFrame([(n,) for n in ends], "other long")
    assert sorted(r.key for r in sifted(rows, "key", wanted).collect()) == sorted(ends + ends)
    assert sifted(rows, "key", wanted.limit(0)).count() == 0


def test_texts_whose_own_words_rule_out_links_meet_only_the_first_stars(spark, monkeypatch):
    met = []

    def noted(pairs, table, value, join=near_text._with_sides):
        if value == "signature":
            met.append(pairs.count())
        return join(pairs, table, value)

    monkeypatch.setattr(near_text, "_with_sides", noted)
    texts = [" ".join(WORDS[:100] + [f"own{i}x{k}" for k in range(45)]) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_text.near_duplicate_groups(df).collect()}
    assert got == {i: i for i in range(60)}
    assert met[0] > 0 and sum(met[1:]) == 0


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"s{i % 12}", f"own {i}\nshared line\n\nend {i}") for i in range(60)]
    rows += [(60, "s0", None), (61, None, ""), (62, "s1", "shared line")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in site_lines.remove_boilerplate(df).collect()}
    assert got[3] == ("own 3\n\nend 3", 1)
    assert (got[60], got[61], got[62]) == ((None, 0), ("", 0), ("", 1))


def test_short_lines_and_few_of_many_sites_do_not_count(spark):
    rows = [(i, f"s{i % 40}", "And so.\nAll rights reserved by us" if i < 40 else f"own {i}") for i in range(500)]
    rows += [(500 + i, f"t{i}", "Seen on twelve sites only" if i < 12 else "") for i in range(260)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in site_lines.remove_boilerplate(df).collect()}
    assert got == {i: "And so." if i < 40 else t for i, _, t in rows}


def test_one_of_a_text_on_many_sites_is_left(spark):
    copied = "\n".join(" ".join(WORDS[i:i + 10]) for i in range(0, 100, 10))
    rows = [(i, f"s{i}", copied + f"\nown {i}" * (i % 2), 0) for i in range(12)]
    rows += [(12 + i, f"s{i}", " ".join(WORDS[100 + 20 * i:120 + 20 * i]) + "\nAll rights reserved by us", 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int")
    left = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert left.count() == 24
    got = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_near_copies(spark, left, "").collect()}
    assert got == {0: copied} | {i: t.split("\n")[0] for i, _, t, _ in rows[12:]}


def test_edited_passages_are_found():
    passage = " ".join(WORDS[:40])
    edited = passage.replace("w7x", "w7y").replace("w20x ", "").upper()
    index = contamination.PassageIndex([(5, passage)])
    found = index.search(["", "nothing here", "before " + edited + " after", " ".join(WORDS[50:150])])
    assert [len(f) for f in found] == [0, 0, 1, 0]
    assert found[2][0][0] == 5 and found[2][0][3] == 6


def test_alignment_equals_a_full_table():
    def fewest(pattern, region):
        row = [0] * (len(region) + 1)
        for i, c in enumerate(pattern, 1):
            last, row = row, [i]
            for j, d in enumerate(region, 1):
                row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
        return min(row), row.index(min(row))

    rng = np.random.default_rng(3)
    within = 0
    for _ in range(400):
        pattern = rng.integers(97, 100, rng.integers(10, 40)).astype(np.uint8)
        copy = np.delete(np.insert(pattern, rng.integers(0, 9), 97), rng.integers(0, 9, 2))
        region = np.concatenate([rng.integers(97, 100, rng.integers(0, 9)), copy, rng.integers(97, 100, rng.integers(0, 9))]).astype(np.uint8)
        budget, want = int(rng.integers(0, 5)), fewest(pattern, region)
        assert contamination.banded_alignment(pattern, region, budget) == (want if want[0] <= budget else None)
        within += want[0] <= budget
    assert 50 < within < 400


def test_runs_of_one_letter_and_texts_shorter_than_a_passage():
    index = contamination.PassageIndex([(1, "a" * 300), (2, " ".join(WORDS[:90]))])
    found = index.search(["a" * 20_000, WORDS[89], " ".join(WORDS[80:90]), "a" * 299])
    assert len(found[0]) >= 20_000 // 330 and [len(f) for f in found[1:]] == [0, 0, 1]
    assert {m[0] for m in found[0]} == {1}


def test_classifier_separates_held_out_texts():
    rng = np.random.default_rng(1)

    def text(bad):  # made-up words; "zorgle" plays the toxic one
        return " ".join([*rng.choice(WORDS, 80), *(["zorgle"] * 4 if bad else [])])

    texts = [text(True) for _ in range(60)] + [text(i % 10 == 0) for i in range(400)]
    weights = toxicity.fit(texts, np.arange(460) < 60, 0.1)
    z = toxicity.logits([text(True) for _ in range(50)] + [text(False) for _ in range(50)] + [""], weights)
    assert (z[:50] > 0).mean() > 0.9 and (z[50:] > 0).mean() < 0.1


def test_candidates_equal_the_plain_pattern(spark, monkeypatch):
    # All names and values are made up for this test.
    pieces = ["und", "x" * 39, "x" * 40, "y" * 41, "z" * 90, "a1b", "12ab", "=", "::", "=>", "==>", ":::", "foo=", "=bar", "é", "token",
              "my_key", "secret:", "9807915762804490", "abc=def456ghi789", "kk" * 30 + "7", "keyed" * 10, "a:b", "hunter2"]
    rng = np.random.default_rng(8)
    texts = ["".join(p + str(rng.choice([" ", " ", "  ", "\n", ""])) for p in rng.choice(pieces, 12)) for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secret_findings.candidates(docs).collect()
    monkeypatch.setattr(secret_findings, "CANDIDATE", (
        r"""(?i:passw|pwd|secret|token|key)[\w.-]{0,40}["']?\s{0,9}[=:]{1,2}>?\s{0,9}[^\s=:>]\S*"""
        r"|(?:(?:[^\s0-9=:]{1,40}|[=:]{1,2}>?)\s+){0,2}(?=[^\s0-9]*[0-9])\S{12,}"))
    assert len(got) > 4000 and sorted(got) == sorted(secret_findings.candidates(docs).collect())


def test_short_secrets_are_candidates(spark):
    # The passwords and tokens are made up for this test.
    texts = ["my password = hunter2 und 9807915762804490", "x secret: abc 9807915762804490", "a PASSWORD=Swordfish, b",
             'und so token = "04dbebab91ab85687d33" x', "the key to it", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.place, r.candidate) for r in secret_findings.candidates(docs).collect())
    assert got == [(0, 0, "hunter2"), (0, 1, "9807915762804490"), (1, 0, "abc"), (1, 1, "9807915762804490"),
                   (2, 0, "PASSWORD=Swordfish,"), (3, 0, '"04dbebab91ab85687d33"')]


def test_archive_round_trip(spark, tmp_path):
    body = b"a\r\n\r\nWARC/1.1\r\n\r\nb\xff"
    v1 = b"http://x/ 1.2.3.4 20010203040506 text/html %d\n" % len(body) + body
    v2 = b"http://y/ 1.2.3.4 20010203040506 text/html 200 - - 0 f.arc 0\n"
    df = spark.createDataFrame([(3, v1), (1, v1), (2, v2), (4, b"broken"), (5, None)], "key long, record binary")
    arc.write_warc(df, str(tmp_path / "out"))
    got = {r.key: (r.record_type, r.refers_to, r.payload) for r in arc.read_warc(spark, str(tmp_path / "out")).collect()}
    assert got == {1: ("response", None, body), 3: ("revisit", 1, None), 2: ("response", None, b""),
                   4: ("response", None, b"broken"), 5: ("revisit", 2, None)}
    assert arc.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39a3ee")


def test_http_header_of_a_record_is_no_payload():
    def record(body):
        return b"http://x/ 1.2.3.4 20010203040506 text/html 404 - - 0 f.arc %d\n" % len(body) + body

    sent = arc.parse_arc(record(b"HTTP/1.0 404 Gone away\r\nServer: a\r\n\r\nbody\r\n\r\nmore"))
    assert sent["payload"] == b"body\r\n\r\nmore"
    assert arc.http_header(sent) == b"HTTP/1.0 404 Gone away\r\nServer: a\r\n\r\n"
    assert arc.http_header(arc.parse_arc(record(b"plain"))).startswith(b"HTTP/1.1 404 Not Found\r\n")


def test_longest_rule_wins(spark):
    urls = ["https://A.example.net/en/1", "http://net/x", "http://net", "http://b.org/fr/?q", "nothing", None, "http://planet/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: r.rule for r in url_rules.judge_urls(df, rules).collect()}
    assert got == {0: "example.net/en/", 1: "net/", 2: None, 3: "org/fr/", 4: None, 5: None, 6: None}
