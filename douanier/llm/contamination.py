"""Benchmark passages inside training documents, by the q-gram lemma.

A passage of m characters copied with at most k edits still shares at least
m + 1 - q(k + 1) character q-grams with its source, all within k diagonals of
each other.  Shared q-grams are counted in overlapping diagonal bands of width
2k; regions that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from douanier.llm.common import SPACE, joined_bytes, with_text_columns
from douanier.sources.tables import scan_table

Q = 8
# Edits allowed per character of a benchmark passage.
EDIT_SHARE = 0.1
# Bytes of benchmark text matched in one pass over the documents.
BLOCK_BYTES = 16_000_000
# Shared q-grams looked at together.
SHARED_GRAMS = 4_000_000
_SLOT_BITS = 22


def edit_budget(length: int, q: int = Q, share: float = EDIT_SHARE) -> int:
    """Allowed edits: the given share, less where the q-gram bound would fall below 1."""
    return max(0, min(int(length * share), length // q - 1))


def squeezed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with each run of white space as one blank, the offsets
    of the texts, and each byte's place in the original joined bytes."""
    raw, offsets = joined_bytes(texts, b"\x00")
    blank = SPACE[raw]
    keep = ~blank
    keep[0] = True
    keep[1:] |= ~blank[:-1]
    place = np.flatnonzero(keep)
    data = np.where(blank, np.uint8(32), raw)[place]
    return data, np.searchsorted(place, offsets), place


def gram_codes(data: np.ndarray, q: int = Q) -> np.ndarray:
    """One 64-bit code for the q-gram (at most 8 bytes) that starts at each place."""
    n = max(0, len(data) - q + 1)
    codes = np.zeros(n, dtype=np.uint64)
    for i in range(q):
        codes = (codes << np.uint64(8)) | data[i:i + n]
    return codes


def banded_alignment(pattern: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``pattern`` into some stretch of ``region``, and
    where that stretch ends; None above ``budget``.

    One row per pattern character.  A row holds the diagonals that an alignment
    within ``budget`` can touch, wherever in ``region`` it starts.
    """
    slack = len(region) - len(pattern)
    if slack < -budget:
        return None
    steps = np.arange(slack + 3 * budget + 1)
    text = np.pad(region.astype(np.int16), (budget, 2 * budget), constant_values=-1)
    row = np.where(steps < budget, len(pattern) + len(region), 0)
    for i, c in enumerate(pattern.tolist()):
        best = row + (text[i:i + len(steps)] != c)
        np.minimum(best[:-1], row[1:] + 1, out=best[:-1])
        best -= steps
        row = np.minimum.accumulate(best)
        row += steps
        if i % 8 == 7 and row.min() > budget:
            return None
    end = int(row.argmin())
    return (int(row[end]), len(pattern) + end - budget) if row[end] <= budget else None


class PassageIndex:
    """The q-grams of a bounded block of benchmark passages."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.patterns = []
        for _, text in items:
            data, _, _ = squeezed([text.strip()])
            self.patterns.append(data[:-1])
        codes = [gram_codes(p) for p in self.patterns]
        code = np.concatenate([np.empty(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(c)) for c in codes]])[order]
        self.present = np.zeros(1 << _SLOT_BITS, dtype=bool)
        self.present[self.slot(self.code)] = True
        self.budget = np.array([edit_budget(len(p)) for p in self.patterns], dtype=np.int64)
        lengths = np.array([len(p) for p in self.patterns], dtype=np.int64)
        # Added to diagonals, which are negative where a text starts inside a passage.
        self.lowest = 2 * int(lengths.max(initial=0)) + 1
        self.bound = np.maximum(1, lengths + 1 - Q * (self.budget + 1))

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def _regions(self, where: np.ndarray, low: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Regions, as item and diagonal band in one number, and how many places of
        the text share a q-gram with each."""
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        spot, item = np.repeat(where, many), self.item[entry]
        # Bands of width 2k + 1 start every k + 1 diagonals, so any k + 1
        # neighbouring diagonals lie wholly inside one of them.
        band = (spot - self.at[entry] + self.lowest) // (self.budget[item] + 1)
        # A q-gram that repeats in the passage counts once for each place of the text.
        # Its entries stand together, the bands in falling order.
        key = item << 40 | band
        fresh = np.ones(len(key), dtype=bool)
        fresh[1:] = (key[1:] != key[:-1]) | (spot[1:] != spot[:-1])
        key, spot = key[fresh], spot[fresh]
        below = np.ones(len(key), dtype=bool)
        below[:-1] = (key[:-1] - 1 != key[1:]) | (spot[1:] != spot[:-1])
        return np.unique(np.concatenate([key, key[below] - 1]), return_counts=True)

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """(item, start, end, edits) per text; start and end count UTF-8 bytes."""
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        data, offsets, place = squeezed(texts)
        codes = gram_codes(data)
        where = np.flatnonzero(self.present[self.slot(codes)])
        low = np.searchsorted(self.code, codes[where], "left")
        many = np.searchsorted(self.code, codes[where], "right") - low
        # A text that repeats a passage's q-grams over and over shares very many: count them in parts.
        part = np.cumsum(many) // SHARED_GRAMS
        parts = [self._regions(where[part == p], low[part == p], many[part == p]) for p in np.unique(part)]
        regions, first = np.unique(np.concatenate([np.empty(0, np.int64), *[r for r, _ in parts]]), return_inverse=True)
        counts = np.bincount(first, np.concatenate([np.empty(0), *[n for _, n in parts]]), len(regions))
        items = regions >> 40
        passed = counts >= self.bound[items]
        seen: dict[tuple[int, int], int] = {}
        for region, i in zip(regions[passed], items[passed]):
            k, pattern = int(self.budget[i]), self.patterns[i]
            first = int(region & ((1 << 40) - 1)) * (k + 1) - self.lowest
            doc = int(np.searchsorted(offsets, min(max(first + len(pattern) // 2, 0), len(data) - 1), "right")) - 1
            a = max(first - k, int(offsets[doc]))
            b = min(first + len(pattern) + 3 * k + 2, int(offsets[doc + 1]) - 1)
            if a < seen.get((doc, int(i)), -1):
                continue
            match = banded_alignment(pattern, data[a:b], k)
            if match:
                edits, length = match
                back = banded_alignment(pattern[::-1], data[a:a + length][::-1], k)
                start, end = a + length - back[1], a + length
                seen[doc, int(i)] = end - len(pattern) // 2
                origin = place[offsets[doc]]
                found[doc].append((self.ids[i], int(place[start] - origin), int(place[end - 1] + 1 - origin), edits))
        return found


MATCH = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("edits", T.LongType())]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``matches``: the benchmark passages found in each text, as item, byte
    range and number of edits.

    Case and runs of white space don't count.  The benchmark is the stated query
    set: it is matched in blocks of bounded size, each against all documents.
    NULL, blank and very short passages (under q characters) match nothing; NULL
    and empty texts hold nothing.  A column named ``matches`` is replaced.
    """
    items = benchmark.select("item_id", "text").filter(F.length(F.trim("text")) >= Q)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.distinct().collect()])

        def prepare(shared=shared):
            index = PassageIndex(shared.value)
            return lambda texts: [[[dict(zip(("item_id", "start", "end", "edits"), m)) for m in found]
                                   for found in index.search(texts)]]

        name = "matches" if block == 0 else "_matches"
        out = with_text_columns(out, text, [T.StructField(name, MATCH)], prepare)
        if block:
            out = out.withColumn("matches", F.concat("matches", "_matches")).drop("_matches")
    return out


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each benchmark passage found in a document, with its place."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    return benchmark_matches(docs, scan_table(spark, root, "benchmark")).select("doc_id", F.inline("matches"))
