"""Phrases whose words stand together more often than their parts suggest.

Each task counts phrases in sorted containers under a shallow trie: all phrases
share one container until the phrases of one head fill it, which then burst into
containers of their own.  When memory runs short, whole containers leave the task
as sorted runs, and Spark merges the runs of one prefix in one partition.

Phrases grow by length.  A phrase is at most as frequent as its parts, so a
longer one is counted only where its parts may be frequent.  That is looked up in
a bit table of fixed size, filled from the counts of the shorter phrases over all
documents; a false hit costs time and never changes a count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from douanier.llm.common import written
from douanier.sources.tables import scan_table

LEAST_COUNT = 30
PER_LANGUAGE = 2000
# A phrase is dropped for a longer one with this share of its occurrences.
INSIDE_PERCENT = 80

# Bits of the table of frequent parts: a prime near 2 ** 26, 8 MB.
SPOTS = 67_108_859
# Bytes of one of the bitmaps that Spark aggregates.
BITMAP_BYTES = 4096
# What a task keeps at once: rows and bytes being read, counts, and different words.
STEP_ROWS = 1000
SLICE_BYTES = 2_000_000
BURST_ENTRIES = 200_000
TASK_ENTRIES = 800_000
TASK_WORDS = 500_000

# End of a piece, and what else separates words.
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_BREAK = 1
# Lower half of a key.
WORD = 0xFFFFFFFF


def spot(first, second=0):
    """Place of a word or a pair in the bit table, from the CRC-32 of its words;
    numpy arrays and columns alike."""
    return (first * 1_640_531 + second * 946_361) % SPOTS


class Container(Mapping):
    """Counts per key, kept as a sorted array of keys and an array of their counts."""

    def __init__(self, names: np.ndarray, counts: np.ndarray):
        self.names, self.counts = names, counts

    def __len__(self) -> int:
        return len(self.names)

    def __iter__(self) -> Iterator[int]:
        return iter(self.names.tolist())

    def __getitem__(self, key: int) -> int:
        at = np.searchsorted(self.names, key)
        if at == len(self.names) or self.names[at] != key:
            raise KeyError(key)
        return int(self.counts[at])

    def add(self, names: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of keys that are sorted and differ."""
        at = np.searchsorted(self.names, names)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == names[known]
        self.counts[at[known]] += counts[known]
        new = ~known
        self.names, self.counts = np.insert(self.names, at[new], names[new]), np.insert(self.counts, at[new], counts[new])


class PhraseTrie:
    """Counts per 64-bit key, whose upper half is the phrase's head."""

    def __init__(self, burst_entries: int = BURST_ENTRIES):
        self.burst_entries = burst_entries
        self.shared = self._empty()
        self.own: dict[int, Container] = {}

    @staticmethod
    def _empty() -> Container:
        return Container(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.own.values()))

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        if self.own:
            apart = np.isin(keys >> 32, np.fromiter(self.own, np.int64))
            own_keys, own_counts = keys[apart], counts[apart]
            heads, starts = np.unique(own_keys >> 32, return_index=True)
            for head, a, b in zip(heads.tolist(), starts, np.append(starts[1:], len(own_keys))):
                self.own[head].add(own_keys[a:b], own_counts[a:b])
            keys, counts = keys[~apart], counts[~apart]
        self.shared.add(keys, counts)
        if len(self.shared) > self.burst_entries:
            self._burst()

    def _burst(self) -> None:
        """Heads with many phrases leave the shared container."""
        names, counts = self.shared.names, self.shared.counts
        heads, starts, sizes = np.unique(names >> 32, return_index=True, return_counts=True)
        large = sizes > self.burst_entries // 64
        for head, a, size in zip(heads[large].tolist(), starts[large], sizes[large]):
            # Copies, so that the shared arrays are given back.
            self.own[head] = Container(names[a:a + size].copy(), counts[a:a + size].copy())
        stay = ~np.repeat(large, sizes)
        self.shared = Container(names[stay], counts[stay])

    def spill(self, keep: int) -> Iterator[Container]:
        """Take out whole containers, the largest first, until ``keep`` entries stay."""
        size = len(self)
        for head in sorted(self.own, key=lambda h: -len(self.own[h])):
            if size <= keep:
                return
            container = self.own.pop(head)
            size -= len(container)
            yield container
        if size > keep and self.shared:
            container, self.shared = self.shared, self._empty()
            yield container


def _numbered(numbers: dict, values: pa.Array) -> np.ndarray:
    """The number of every value; new values get the next ones."""
    coded = values.dictionary_encode()
    # By way of numpy, which makes a list of Python values much faster than Arrow.
    known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return np.fromiter(map(numbers.__getitem__, known), np.int64, len(known))[coded.indices.to_numpy()]


class PhraseCounter:
    """Counts the phrases of one task's texts and hands them out as sorted runs of
    (lang, prefix, rest, f), where the prefix is up to two words.  Keys hold two symbols: words, or pairs of words."""

    def __init__(self, lengths: tuple[int, ...], likely: np.ndarray | None,
                 task_entries: int = TASK_ENTRIES, task_words: int = TASK_WORDS, slice_bytes: int = SLICE_BYTES):
        self.lengths, self.likely = lengths, likely
        self.task_entries, self.task_words, self.slice_bytes = task_entries, task_words, slice_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.pairs = defaultdict(), defaultdict()
        self.words.default_factory, self.pairs.default_factory = self.words.__len__, self.pairs.__len__
        self.words[b""], self.words[b"\n"]
        self.hashes = np.zeros(0, np.int64)
        self.tries: dict[tuple[str, int], PhraseTrie] = {}

    def _runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        words = pa.array(self.words, pa.binary()).cast(pa.string())
        place = np.empty(len(words), np.int64)
        place[pc.sort_indices(words)] = np.arange(len(words))
        pairs = np.fromiter(self.pairs, np.int64, len(self.pairs))
        for (lang, n), trie in self.tries.items():
            for container in trie.spill(keep // len(self.tries)):
                keys = container.names
                symbols = [keys >> 32, keys & WORD][:n]
                if n > 2:
                    head, tail = pairs[symbols[0]], symbols[1]
                    symbols = [head >> 32, head & WORD, *([tail] if n == 3 else [pairs[tail] >> 32, pairs[tail] & WORD])]
                # Two places make one number, which sorts faster than two columns.
                ranks = [place[s] for s in symbols] + [0] * (n % 2)
                ranks = [a * len(words) + b for a, b in zip(ranks[::2], ranks[1::2])]
                order = np.argsort(ranks[0]) if n < 3 else np.lexsort(ranks[::-1])
                text = [words.take(pa.array(s[order])) for s in symbols]
                rest = pc.binary_join_element_wise(*text[2:], " ") if n > 2 else pa.nulls(len(keys), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pc.binary_join_element_wise(*text[:2], " "), rest, pa.array(container.counts[order])],
                    names=["lang", "prefix", "rest", "f"])

    def _slices(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        data = b"\n".join((t or "").encode("utf-8", "replace") for t in texts).lower().translate(_MARKS) + b"\n"
        start = 0
        while start < len(data):
            # A slice ends with a blank, so no word is cut.
            ends = [e for e in (data.find(b, start + self.slice_bytes) for b in (b" ", b"\n")) if e >= 0]
            end = min(ends) + 1 if ends else len(data)
            yield data[start:end]
            start = end

    def add(self, lang: str, texts: Iterable[str | None]) -> Iterator[pa.RecordBatch]:
        """Count texts of one language; yields the runs that memory had no room for."""
        before = np.zeros(0, np.int64)
        for part in self._slices(texts):
            tokens = pc.split_pattern(pa.array([part.replace(b"\n", b" \n ")], pa.binary()), b" ").values
            ids = _numbered(self.words, tokens)
            if self.likely is not None and len(self.hashes) < len(self.words):
                new = [*islice(reversed(self.words), len(self.words) - len(self.hashes))][::-1]
                self.hashes = np.concatenate([self.hashes, np.fromiter(map(crc32, new), np.int64, len(new))])
            ids = np.concatenate([before, ids[ids != 0]])
            self._count(lang, ids, len(before))
            last = ids[-(max(self.lengths) - 1):] if max(self.lengths) > 1 else ids[:0]
            if len(self.words) > self.task_words or len(self.pairs) > self.task_words:
                names = list(self.words)
                kept = [names[i] for i in last.tolist()]
                yield from self._runs(0)
                self._forget()
                last = np.array([self.words[w] for w in kept], dtype=np.int64)
            elif sum(map(len, self.tries.values())) > self.task_entries:
                yield from self._runs(self.task_entries // 2)
            before = last

    def _count(self, lang: str, ids: np.ndarray, old: int) -> None:
        """Count the phrases that end after the first ``old`` ids."""
        real, hashes = ids != _BREAK, self.hashes[ids] if self.likely is not None and len(ids) else ids
        pairs = None
        for n in self.lengths:
            size = len(ids) - n + 1
            if size <= 0:
                continue
            fits = np.arange(size) >= old - n + 1
            for i in range(n):
                fits &= real[i:i + size]
            if n == 2 and self.likely is not None:
                known = is_set(self.likely, spot(hashes))
                fits &= known[:size] & known[1:]
            if n > 2:
                if pairs is None:
                    known = is_set(self.likely, spot(hashes[:-1], hashes[1:])) if self.likely is not None else real[:-1]
                    pairs = ids[:-1] << 32 | ids[1:]
                for i in range(n - 1):
                    fits &= known[i:i + size]
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            if n == 1:
                keys = ids[at] << 32
            elif n == 2:
                keys = ids[at] << 32 | ids[at + 1]
            else:
                tail = ids[at + 2] if n == 3 else _numbered(self.pairs, pa.array(pairs[at + 2]))
                keys = _numbered(self.pairs, pa.array(pairs[at])) << 32 | tail
            self.tries.setdefault((lang, n), PhraseTrie()).add(keys)

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self._runs(-1)
        self._forget()


def _counted(docs: DataFrame, lengths: tuple[int, ...], likely: np.ndarray | None) -> DataFrame:
    """(lang, phrase, f) of all phrases of the given lengths that may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, likely)

        for batch in batches:
            # A few rows at a time, so that their texts are not all in memory as text, bytes and words.
            for start in range(0, batch.num_rows, STEP_ROWS):
                part, texts = batch.slice(start, STEP_ROWS), {}
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    yield from counter.add(lang, own)
        yield from counter.finish()

    runs = docs.mapInArrow(run, "lang string, prefix string, rest string, f long")
    return runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("f").alias("f")) \
        .select("lang", F.concat_ws(" ", "prefix", "rest").alias("phrase"), "f")


def _likely(frequent: DataFrame) -> np.ndarray:
    """Bit table of the frequent words or pairs, packed; its size does not depend on the data."""
    word = F.split("phrase", " ")
    codes = [F.crc32(F.coalesce(F.get(word, F.lit(i)), F.lit("")).cast("binary")) for i in range(2)]
    # The CRC-32 of no bytes is 0.  Spark numbers the bits of its bitmaps from 1.
    bit = spot(*codes) + 1
    maps = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    table = np.zeros(SPOTS // 8 + BITMAP_BYTES, dtype=np.uint8)
    for part, bits in maps:
        table[(part - 1) * BITMAP_BYTES:part * BITMAP_BYTES] = np.frombuffer(bits, dtype=np.uint8)
    return table


def is_set(table: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Whether the packed ``table`` holds the bits."""
    return (table[spots >> 3] >> (spots & 7).astype(np.uint8) & 1).astype(bool)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least_count: int = LEAST_COUNT,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of two to four words of each language.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts at the cut that binds least), n (words of the language) and score, which is
    2,000,000 a / (l + r), rounded down.  Phrases found mostly inside a longer one are
    left out.  A NULL language counts as ``und``; NULL and empty texts hold no
    phrase; repeated rows count each time.  No documents give no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = written(_counted(docs, (1,), None), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    enough = F.col("f") >= least_count
    single = words.filter(enough)
    double = written(_counted(docs, (2,), _likely(single)).filter(enough), "word-pairs")
    longer = written(_counted(docs, (3, 4), _likely(double)).filter(enough), "long-phrases")
    found = double.unionByName(longer).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    parts = single.unionByName(double).unionByName(longer)

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    size = F.size("w")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))) \
        .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]) \
        .withColumn("score", F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.filter(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1))) \
        .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1))) \
        .select("lang", joined(F.col("start"), F.col("length")).alias("phrase"), F.col("a").alias("outer")) \
        .groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    covered = 100 * F.coalesce("outer", F.lit(0)) >= INSIDE_PERCENT * F.col("a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(inner, ["lang", "phrase"], "left").filter(~covered) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score") \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_language) \
        .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(scan_table(spark, root, "documents"))
