"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from douanier.session import shared_dir

# Characters handed to one vectorised step; a longer text makes a step of its own.
CHUNK_CHARS = 2_000_000

# Bits that keys are sifted by: a prime near 2 ** 26, 8 MB.
SIFT_BITS = 67_108_859

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks it was running.
    """
    path = shared_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sifted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key``, a whole number, may be in the only column of ``wanted``.

    Sifting before a join keeps most rows without a partner out of its shuffle; a
    few of them pass, so the join is still needed.  The bitmaps of the wanted keys
    are broadcast: they take 8 MB at most, whatever the size of the data.
    """
    def bit(name: str):
        return F.pmod(name, F.lit(SIFT_BITS)) + 1

    maps = wanted.select(bit(wanted.columns[0]).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), F.bitmap_bucket_number(bit(key)) == F.col("_part")) \
        .filter(F.getbit(byte, place % 8) == 1).drop("_part", "_bits")


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about CHUNK_CHARS characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if size and size + n > CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def with_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                      prepare: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """Add columns computed from whole texts, a few million characters at a time.

    ``prepare`` runs once per task and returns the function from a list of
    texts (NULL arrives as '') to one sequence per field.  Columns of ``df``
    that already have a field's name are replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in names or c == text]
    passed = [c for c in kept if c.lower() not in names]
    schema = T.StructType([df.schema[c] for c in passed] + fields)
    added = to_arrow_schema(T.StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            values = batch.column(kept.index(text)).to_pylist()
            for a, b in chunks(values):
                columns = compute([v or "" for v in values[a:b]])
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(kept.index(c)) for c in passed]
                    + [pa.array(c, type=f.type) for c, f in zip(columns, added)],
                    names=passed + added.names)

    return df.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def joined_bytes(texts: list[str], gap: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with A-Z lower-cased, each followed by ``gap``,
    and the offset of each text (plus the total length)."""
    parts = [t.encode("utf-8", "replace") + gap for t in texts]
    offsets = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return LOWER[np.frombuffer(b"".join(parts), dtype=np.uint8)], offsets


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
