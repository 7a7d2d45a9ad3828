"""Fingerprints of texts: the least hashes of their five-word shingles.

A fingerprint keeps the ``SIZE`` least distinct shingle hashes of a text, or all
of a short one.  The fingerprint of several parts is that of their merged hashes,
so parts can be read apart and in any order.  Two fingerprints estimate how alike
the texts are, how much of one is in the other, and how many distinct shingles each
has; up to ``SIZE`` shingles the answers are exact.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from douanier.llm.common import chunks, with_text_columns
from douanier.llm.near_text import WORDS, shingle_sets
from douanier.sources.tables import scan_table

SIZE = 128
# A longer text is read in parts of about this many bytes.
PART_BYTES = 4_000_000
# Ranges of doc_id that are read in order, each by one task.
RANGES = 512

_BLANK = re.compile(rb"[\t-\r ]")


def text_parts(text: str, part_bytes: int = PART_BYTES) -> Iterator[str]:
    """Parts of a text that hold each of its shingles at least once and no others."""
    data, start, before, first = text.encode("utf-8", "replace"), 0, b"", True
    while start < len(data) or first:
        blank = _BLANK.search(data, start + part_bytes)
        end = blank.end() if blank else len(data)
        part = before + data[start:end]
        words = part.rsplit(None, WORDS - 1)
        start = end
        if len(words) == WORDS or (first and end == len(data)):
            yield part.decode("utf-8")
            first = False
        before = b" ".join(words[1 - WORDS:]) + b" "


def fingerprint_texts(texts: list[str]) -> list[np.ndarray]:
    """The least shingle hashes of every text, in ascending order."""
    if sum(map(len, texts)) <= PART_BYTES:
        return [s[:SIZE] for s in shingle_sets(texts)]
    return [merge([s[:SIZE] for part in text_parts(t) for s in shingle_sets([part])]) for t in texts]


def merge(parts: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(parts))[:SIZE]


def to_text(fingerprint: np.ndarray) -> str:
    return b64encode(fingerprint.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint or ""), "<u8")


def distinct_shingles(a: np.ndarray) -> int:
    """Estimated number of distinct shingles."""
    return len(a) if len(a) < SIZE else round((SIZE - 1) / ((int(a[-1]) + 1) / 2 ** 64))


def likeness(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Estimated resemblance of two texts, share of the first one's shingles that the
    second has, and the reverse.  Texts without shingles equal each other and
    nothing else; all of their none is in any text."""
    # Below this bound both fingerprints know every hash of their text.
    bound = min([x[-1] for x in (a, b) if len(x) == SIZE], default=np.uint64(2 ** 64 - 1))
    a, b = a[a <= bound], b[b <= bound]
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both / either if either else 1.0, both / len(a) if len(a) else 1.0, both / len(b) if len(b) else 1.0


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; NULL counts as empty."""
    return with_text_columns(docs, text, [T.StructField(into, T.StringType())],
                             lambda: lambda texts: [[to_text(f) for f in fingerprint_texts(texts)]])


def merge_fingerprints(parts: DataFrame, group: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint for all rows of a group.

    Every task first merges the groups of its own rows, so a group of any size
    reaches the second step as one row per task.  Rows arrive sorted by group and
    only one fingerprint is in memory.  NULL groups form one group; NULL
    fingerprints add nothing.
    """
    rows = parts.select(F.col(group), F.col(fingerprint).cast("string").alias(fingerprint))
    names = to_arrow_schema(rows.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], names.types[0]), pa.array([to_text(total)], pa.string())], schema=names)

        key, total = None, None
        for batch in batches:
            for new, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if total is not None and new != key:
                    yield row()
                    total = None
                key, total = new, merge([from_text(text)] + ([] if total is None else [total]))
        if total is not None:
            yield row()

    def merged(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(group).mapInArrow(run, rows.schema)

    return merged(merged(rows).repartition(group))


def compare_fingerprints(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add resemblance, left_in_right, right_in_left, left_shingles and right_shingles,
    estimated from two columns of fingerprints; NULL counts as that of an empty text."""
    added = T.StructType([T.StructField(n, T.DoubleType()) for n in ("resemblance", "left_in_right", "right_in_left")]
                         + [T.StructField(n, T.LongType()) for n in ("left_shingles", "right_shingles")])
    kept = pairs.drop(*added.names)
    schema = T.StructType(kept.schema.fields + added.fields)
    places = [kept.columns.index(c) for c in (left, right)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [list(map(from_text, batch.column(i).to_pylist())) for i in places]
            values = [(*likeness(a, b), distinct_shingles(a), distinct_shingles(b)) for a, b in zip(*sides)]
            columns = [pa.array([v[i] for v in values], t) for i, t in enumerate(to_arrow_schema(added).types)]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Rows (range, guest, doc_id, text) that hold, sorted, every document right before
    the next one in descending order of doc_id.

    Ranges of doc_id are sorted apart.  The first document of the next range joins
    each range as a guest; after the last range comes the first again.  NULL
    doc_ids come last.
    """
    number = docs.withColumn("_number", F.col("doc_id").cast("double"))
    cuts = number.agg(F.percentile_approx("_number", [i / RANGES for i in range(1, RANGES)], 100 * RANGES)).first()[0]
    ranges = Bucketizer(splits=[-float("inf"), *sorted(set(cuts or [0.0])), float("inf")], inputCol="_number",
                        outputCol="_range", handleInvalid="keep")
    placed = ranges.transform(number).select(
        F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("_range").cast("int")).alias("range"), "doc_id", "text")
    # At most one row per range.
    heads = placed.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy(F.desc("range")).collect()
    guests = [(h["range"], heads[(i + 1) % len(heads)]["range"], heads[(i + 1) % len(heads)]["head"]) for i, h in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(guests, T.StructType([
        T.StructField("host", T.IntegerType()), T.StructField("range", T.IntegerType()), T.StructField("head", docs.schema["doc_id"].dataType)]))
    first = placed.join(F.broadcast(guests), "range").filter(F.col("doc_id").eqNullSafe(F.col("head"))) \
        .groupBy("host", "doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text")) \
        .select(F.col("host").alias("range"), F.lit(True).alias("guest"), "doc_id", "text")
    order = ["range", "guest", F.desc_nulls_last("doc_id"), F.coalesce("text", F.lit(""))]
    return placed.select("range", F.lit(False).alias("guest"), "doc_id", "text").unionByName(first) \
        .repartition("range").sortWithinPartitions(*order)


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every document and of a version whose second half is replaced by
    the start of the next document, in descending order of the numeric ``doc_id``.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (resemblance to the edited text and to the next
    document).  After the last document comes the first; a single one is its own next.
    NULL texts count as empty; rows that repeat a doc_id follow each other by text.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_chars", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                          + [T.StructField(n, T.DoubleType()) for n in ("near_edited", "near_next")])
    names = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row before, whose next document is not known yet
        for batch in batches:
            for a, b in chunks(batch.column(3).to_pylist()):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column(3).to_pylist()]
                rows = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist(),
                                texts, fingerprint_texts(texts)))
                pairs = list(zip([waiting] + rows[:-1], rows))
                # A guest only lends its text; only the first one counts.
                pairs = [(x, y) for x, y in pairs if x is not None and x[0] == y[0] and not x[1]]
                waiting = rows[-1]
                edited = [x[3][:len(x[3]) - len(x[3]) // 2] + y[3][:len(x[3]) // 2] for x, y in pairs]
                after = fingerprint_texts(edited)
                columns = [[x[2] for x, _ in pairs], [len(x[3]) for x, _ in pairs],
                           [sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                           [to_text(x[4]) for x, _ in pairs], list(map(to_text, after)),
                           [likeness(x[4], e)[0] for (x, _), e in zip(pairs, after)], [likeness(x[4], y[4])[0] for x, y in pairs]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, names.types)], schema=names)

    return _with_neighbours(docs).mapInArrow(run, schema)


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edited_fingerprints(scan_table(spark, root, "documents"))
