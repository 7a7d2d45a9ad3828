"""Near-duplicate documents: MinHash candidates, sequential Bayesian verification.

Documents with one shingle set form a class, compared once.  Banded MinHash
signatures give candidates.  Their signatures are compared batch by batch, and
a pair is dropped once the posterior probability that its similarity reaches
the threshold falls below the chosen miss probability.  Survivors are confirmed
on their full shingle sets.

A band's bucket is joined as stars: its most central classes, the least changed
copies of a text, meet all others, which links a large group with about as many
pairs as it has members.  What the first stars leave apart is compared further, by more
stars and then pair by pair, only where enough of a set is found in other groups at
all, so a class whose own changes already rule out every link costs nothing more.  No
link is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from douanier.llm.common import SPACE, joined_bytes, mix64, sifted, with_text_columns, written
from douanier.llm.components import connected_components
from douanier.sources.tables import scan_table

WORDS = 5
HASHES = 128
BAND_ROWS = 4
BATCH = 16
MISS_PROBABILITY = 1e-6
# Similarity 75 / 100, compared in whole numbers.
PERCENT = 75
# Central classes of a bucket that meet all others, by round.
HUBS = (1, 8)
# Bit maps of 64 places for a class's shingles; more of them bound better what two share.
MAPS = 8

_RANDOM = np.random.default_rng(7)
_FACTOR = _RANDOM.integers(1, 2 ** 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(0, 2 ** 63, HASHES, dtype=np.uint64)
_BYTE = _RANDOM.integers(0, 2 ** 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2 ** 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the place of each text's first word."""
    data, offsets = joined_bytes(texts)
    blank = SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    span = np.diff(np.append(starts, len(data)))
    depth = np.arange(starts[0], len(data)) - np.repeat(starts, span)
    power = np.cumprod(np.full(int(depth.max()) + 1, 0x5851F42D4C957F2D, dtype=np.uint64))
    value = np.where(blank, np.uint64(0), _BYTE[data])[starts[0]:] * power[depth]
    return mix64(np.add.reduceat(value, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; a text with one
    to four words has its whole word sequence as the only one."""
    words, first = word_hashes(texts)
    n = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for i in range(WORDS):
        shingles += words[i:i + n] * _PLACE[i]
    shingles = mix64(shingles)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(shingles[a:b - WORDS + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix64(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least of each hash function's values over a set, in parts that stay in cache."""
    least = np.full(HASHES, 2 ** 64 - 1, dtype=np.uint64)
    for a in range(0, len(shingles), 512):
        values = shingles[a:a + 512, None] * _FACTOR + _SHIFT
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def least_matches() -> np.ndarray:
    """Matches that a pair needs after each batch to stay a candidate.

    The prior is uniform, so after m matches in n hashes the similarity follows
    Beta(m + 1, n - m + 1); its upper tail equals a binomial sum.
    """
    t, needed = PERCENT / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        k = np.arange(n + 2)
        log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 2)))])
        chance = np.exp(log_factorial[n + 1] - log_factorial[k] - log_factorial[n + 1 - k]
                        + k * np.log(t) + (n + 1 - k) * np.log(1 - t))
        needed.append(int(np.searchsorted(np.cumsum(chance), MISS_PROBABILITY)))
    return np.array(needed)


def _pairs_kept(pairs: DataFrame, judge) -> DataFrame:
    """The pairs (src, dst) that ``judge`` keeps by their binary columns a and b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                keep = judge(part.column(2).to_pylist(), part.column(3).to_pylist())
                yield part.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))

    return pairs.select("src", "dst", "a", "b").mapInArrow(run, "src long, dst long")


def _alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
    a = np.frombuffer(b"".join(left), "<u4").reshape(-1, HASHES)
    b = np.frombuffer(b"".join(right), "<u4").reshape(-1, HASHES)
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for batch, needed in enumerate(least_matches()):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= needed]
    keep = np.zeros(len(a), dtype=bool)
    keep[alive] = True
    return keep


def _confirmed(left: list[bytes], right: list[bytes]) -> list[bool]:
    keep = []
    for x, y in zip(left, right):
        a, b = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
        both = len(np.intersect1d(a, b, assume_unique=True))
        keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
    return keep


def _with_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    return pairs.join(table.select(F.col("node").alias("src"), F.col(value).alias("a")), "src") \
        .join(table.select(F.col("node").alias("dst"), F.col(value).alias("b")), "dst")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the least doc_id reachable over links, ``kept`` marks
    that document.  Texts without words (NULL, empty, blank) link with nothing.
    Words end at ASCII white space; A-Z count as a-z.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))

    def describe():
        def run(texts):
            sets = shingle_sets(texts)
            node = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                    if len(s) else None for s in sets]
            return [[len(s) for s in sets], node, [signature(s).tobytes() if len(s) else None for s in sets]]
        return run

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
              T.StructField("signature", T.BinaryType())]
    rows = written(with_text_columns(docs, "text", fields, describe)
                   .select("doc_id", "text_hash", *[f.name for f in fields]), "signatures")
    classes = written(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("text_hash", "signature")).alias("one"))
        .select("node", "least", "one.*"), "shingle-classes")
    width = 4 * BAND_ROWS
    bands = classes.select("node", F.posexplode(F.array(*[
        F.xxhash64(F.substring("signature", 1 + i * width, width), F.lit(i))
        for i in range(HASHES // BAND_ROWS)])).alias("band", "bucket")).select("bucket", "node")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    bands = bands.join(shared, "bucket")
    # The least changed copy of a text shares the most and fullest buckets.
    central = bands.groupBy("node").agg(F.sum("size").alias("weight"))
    bands = written(bands.select("bucket", "node").join(central, "node"), "buckets")

    def shingles_of(nodes: DataFrame, packed: bool = False) -> DataFrame:
        """Shingle set of each class of ``nodes``, from one of its texts, beside the columns of ``nodes``."""
        wanted = written(classes.join(nodes, "node").select("text_hash", *nodes.columns), "wanted-texts")
        # Only the texts that are needed are shuffled.
        texts = sifted(docs.select("text_hash", "text"), "text_hash", wanted.select("text_hash")).join(wanted, "text_hash") \
            .dropDuplicates(["text_hash", "node"]).drop("text_hash")
        if packed:
            return with_text_columns(texts, "text", [T.StructField("shingles", T.BinaryType())],
                                     lambda: lambda texts: [[s.tobytes() for s in shingle_sets(texts)]]).drop("text")
        return with_text_columns(texts, "text", [T.StructField("tokens", T.ArrayType(T.LongType()))],
                                 lambda: lambda texts: [[s.view(np.int64) for s in shingle_sets(texts)]]).drop("text")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("src", "dst")).alias("node"))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs.distinct(), "pairs")
        alike = written(_pairs_kept(_with_sides(pairs, sifted(classes, "node", ends(pairs)), "signature"), _alike), "alike")
        sets = shingles_of(ends(alike).distinct(), packed=True)
        return written(_pairs_kept(_with_sides(alike, written(sets, "shingle-sets"), "shingles"), _confirmed), "links")

    def several(rows: DataFrame, name: str) -> DataFrame:
        """Rows of the buckets that hold more than one component."""
        apart = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        return written(rows.join(apart.select("bucket"), "bucket"), name)

    def relabelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
        later = groups.select("node", F.col("component").alias("later"))
        return rows.join(later, "node", "left").withColumn("component", F.coalesce("later", "component")).drop("later")

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        """Groups after further links; whole groups meet, not their members."""
        ends = links.select("src", "dst", F.explode(F.array("src", "dst")).alias("node")).withColumn("component", F.col("node"))
        edges = relabelled(ends, groups).groupBy("src", "dst").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
            .select(F.col("low").alias("src"), F.col("high").alias("dst"))
        wider = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
        moved = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
        return written(groups.join(moved, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
                       .unionByName(wider.join(groups, "node", "left_anti")), "groups")

    def peers(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", *[F.col(c).alias(f"peer_{c}") for c in rows.columns if c != "bucket"])

    def hubs(rows: DataFrame, count: int) -> DataFrame:
        """The most central classes of each bucket."""
        slot = F.pmod(F.xxhash64("node"), F.lit(count))
        whole = F.struct("weight", "node", *[c for c in rows.columns if c not in ("bucket", "weight", "node")])
        return peers(rows.groupBy("bucket").agg(F.array(*[F.max(F.when(slot == i, whole)) for i in range(count)]).alias("hubs"))
                     .select("bucket", F.explode("hubs").alias("hub")).select("bucket", "hub.*"))

    def paired(rows: DataFrame, others: DataFrame, possible=F.lit(True)) -> DataFrame:
        return rows.join(others, "bucket").filter("component != peer_component").filter(possible) \
            .select(F.least("node", "peer_node").alias("src"), F.greatest("node", "peer_node").alias("dst"))

    bands = bands.withColumn("component", F.col("node"))
    links = confirm(paired(bands, hubs(bands, HUBS[0])))
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    apart = several(relabelled(bands, groups), "apart")

    # Shingles that other groups hold too, and a bit map of them, bound what two
    # classes can share.  Groups only grow later, so the bounds stay true.
    left = apart.select("node", "component").distinct()
    tokens = written(shingles_of(left).select("node", "component", F.explode("tokens").alias("token")), "tokens")
    elsewhere = tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    known = F.col("low").isNotNull()
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(token, 8), 64) as int))")
    sizes = tokens.join(elsewhere, "token", "left").groupBy("node").agg(
        F.count("*").alias("size"), F.count("low").alias("common"),
        *[F.coalesce(F.bit_or(F.when(known & (F.pmod("token", F.lit(MAPS)) == i), bit)), F.lit(0)).alias(f"map{i}") for i in range(MAPS)]) \
        .filter(100 * F.col("common") >= PERCENT * F.col("size"))
    open_ends = several(apart.join(sizes, "node"), "open-ends")

    def most_shared(a: str, b: str):
        """A shingle of one class is not in the other if that has none with its bit."""
        return F.col(f"{a}common") - sum((F.bit_count(F.col(f"{a}map{i}").bitwiseAND(F.bitwise_not(f"{b}map{i}"))) for i in range(MAPS)), F.lit(0))

    possible = (100 + PERCENT) * F.least(most_shared("", "peer_"), most_shared("peer_", "")) >= PERCENT * (F.col("size") + F.col("peer_size"))
    groups = merged(groups, confirm(paired(open_ends, hubs(open_ends, HUBS[1]), possible)))
    open_ends = several(relabelled(open_ends, groups), "still-open-ends")
    # Pairs inside a bucket's main group need no look.
    main = open_ends.groupBy("bucket").agg(F.max_by("component", F.struct("weight", "node")).alias("main"))
    others = open_ends.join(main, "bucket").filter("component != main").drop("main")
    groups = merged(groups, confirm(paired(open_ends, peers(others), possible)))
    members = classes.join(groups, "node").select("node", "component", "least")
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = members.join(least, "component").select("node", "component_id")
    alone = classes.join(linked, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(alone, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(scan_table(spark, root, "documents"))
