"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from douanier.llm.phrases import PhraseCounter, PhraseTrie, _numbered, collocations


def brute_force(rows, least, per_language):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    found = {}
    for (lang, *w), a in counts.items():
        if len(w) > 1 and a >= least:
            cuts = [(2_000_000 * a // (counts[(lang, *w[:k])] + counts[(lang, *w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found[(lang, *w)] = (score, a, counts[(lang, *w[:k])], counts[(lang, *w[k:])])
    inside = {(p[0], *p[i:i + n]) for p, v in found.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
              if 100 * v[1] >= 80 * found[(p[0], *p[i:i + n])][1]}
    out = set()
    for lang in words:
        kept = sorted((-v[0], -v[1], " ".join(p[1:]).encode(), v) for p, v in found.items() if p[0] == lang and p not in inside)
        out |= {(lang, i + 1, p.decode(), v[1], v[2], v[3], words[lang], v[0])
                for i, (_, _, p, v) in enumerate(kept[:per_language])}
    return out


def made_up_rows():
    rng = random.Random(5)
    common = ["new", "york", "City", "of", "the", "é", "Éa", "x\x00y", "a-b"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(common if rng.random() < 0.7 else ["rare%d" % rng.randrange(300)])
                       + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\r\n", ","]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return rows + [("en", None), ("en", ""), ("en", " \n "), ("de", "new york")] + [("en", "in spite of that")] * 50


def test_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    for least, per_language in ((30, 2000), (3, 40)):
        got = [tuple(r) for r in collocations(docs.repartition(5), least_count=least, per_language=per_language).collect()]
        want = brute_force(rows, least, per_language)
        assert len(want) > 2 and len(got) == len(want) and set(got) == want


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counts_survive_short_slices_and_little_memory():
    texts = [t for _, t in made_up_rows()]
    whole, cut = Counter(), Counter()
    for lengths in ((1,), (2,), (3, 4)):
        for total, limits in ((whole, {}), (cut, {"task_entries": 50, "task_words": 90, "slice_bytes": 40})):
            counter = PhraseCounter(lengths, None, **limits)
            for runs in (counter.add("en", texts), counter.finish()):
                for run in runs:
                    phrases = [p.split(" ") + (r.split(" ") if r else [])
                               for p, r in zip(run["prefix"].to_pylist(), run["rest"].to_pylist())]
                    assert phrases == sorted(phrases)
                    for phrase, count in zip(phrases, run["f"].to_pylist()):
                        total[" ".join(phrase)] += count
    assert whole == cut and len(whole) > 1000


def test_full_containers_burst_without_changing_counts():
    keys = np.random.default_rng(1).integers(0, 30, 20_000) ** 2 << 32 | np.random.default_rng(2).integers(0, 90, 20_000)
    trie = PhraseTrie(burst_entries=500)
    for part in np.array_split(keys, 40):
        trie.add(part)
    assert trie.own and len(trie) == len(np.unique(keys))
    total = Counter()
    for container in trie.spill(-1):
        total.update(container)
    assert total == Counter(keys.tolist()) and len(trie) == 0


def test_counting_many_phrases_takes_less_than_a_dictionary_of_them():
    rng = np.random.default_rng(3)
    parts = [rng.integers(0, 50_000, 100_000) << 32 | rng.integers(0, 50_000, 100_000) for _ in range(5)]

    def seconds(counts, add):
        start = time.process_time()
        for part in parts:
            add(part)
        return time.process_time() - start, counts

    def by_dictionary():
        counts = Counter()
        return seconds(counts, lambda part: counts.update(part.tolist()))

    def by_trie():
        trie = PhraseTrie()
        return seconds(trie, trie.add)

    plain, sorted_keys = [by_dictionary() for _ in range(5)], [by_trie() for _ in range(5)]
    total = Counter()
    for container in sorted_keys[0][1].spill(-1):
        total.update(container)
    assert total == plain[0][1]
    assert min(s for s, _ in sorted_keys) < min(s for s, _ in plain)


def test_numbering_words_takes_less_than_making_arrow_scalars_of_them():
    words = pa.array([b"word %d" % i for i in range(200_000)], pa.binary())
    numbers = dict(zip(words.to_pylist(), range(len(words))))

    def seconds(step):
        start = time.process_time()
        step()
        return time.process_time() - start

    assert _numbered(numbers, words).tolist() == list(range(len(words)))
    assert min(seconds(lambda: _numbered(numbers, words)) for _ in range(5)) < min(seconds(words.to_pylist) for _ in range(5))
