"""Subword encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged
across, so it marks a certain cut.  Words are cut there, the fragments are
encoded independently and their ids concatenated: the result equals encoding
the whole word, while the memory of solved fragments is shared by many words.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from douanier.llm.common import with_text_columns
from douanier.sources.tables import scan_table

# Solved words kept per Python worker before the memory starts afresh.
MEMORY_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


class ForcedBoundaryEncoder:
    """Encoder for a word-level byte BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.inner = set()
        for token in self.vocab:
            body = token.removesuffix(self.end)
            self.inner.update(zip(body, body[1:]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.symbols = byte_symbols()
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.fragments: dict[tuple[str, ...], list[str]] = {}
        self.solved: dict[str, bytes] = {}

    def fragment(self, symbols: tuple[str, ...]) -> list[str]:
        """Merge the symbols of one fragment, lowest rank first, leftmost on ties."""
        if symbols in self.fragments:
            return self.fragments[symbols]
        parts: list[str | None] = list(symbols)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(self.rank[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.rank]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    near = (parts[left], parts[after[left]])
                    if near in self.rank:
                        heapq.heappush(heap, (self.rank[near], left, near))
        found = [p for p in parts if p is not None]
        self.fragments[symbols] = found
        return found

    def word(self, word: str) -> bytes:
        """Packed ids of one word."""
        text = [self.symbols[b] for b in word.encode("utf-8")]
        cuts = [0, *(i for i in range(1, len(text)) if (text[i - 1], text[i]) not in self.inner), len(text)]
        text[-1] += self.end
        tokens = [t for a, b in zip(cuts, cuts[1:]) for t in self.fragment(tuple(text[a:b]))]
        return np.array([self.vocab[t] for t in tokens], dtype="<u4").tobytes()

    def plain(self, text: str) -> list[bytes]:
        # Lower-casing goes letter by letter, without the special final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        solved, out = self.solved, []
        for w in self.words.findall(text):
            hit = solved.get(w)
            if hit is None:
                hit = solved[w] = self.word(w)
            out.append(hit)
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self.solved) > MEMORY_WORDS:
            self.solved.clear()
            self.fragments.clear()
        pieces: list[bytes] = []
        for part in self.special_split.split(text) if "<|" in text else [text]:
            if part in self.special:
                pieces.append(self.special[part].to_bytes(4, "little"))
            elif part:
                pieces.extend(self.plain(part))
        return b"".join(pieces)

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, space-separated.  An unknown id is an error."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit), ``n_tokens``
    and ``decoded`` (the ids turned back into tokens, space-separated) to each row.

    NULL and empty texts have no tokens and decode to ''.  Other columns pass
    through; columns with one of the three names are replaced.  ``vocabulary``
    is a file that the submitting machine can read; Spark ships it to executors.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def prepare():
        encoder = ForcedBoundaryEncoder(SparkFiles.get(name))

        def compute(texts: list[str]) -> list:
            ids = [encoder.encode(t) for t in texts]
            return [ids, [encoder.decode(i) for i in ids]]

        return compute

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return with_text_columns(docs.drop("n_tokens"), text, fields, prepare) \
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` to rows that hold ids as ``encode_documents`` packs them.

    NULL and empty ids decode to ''; a column already named ``decoded`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def prepare():
        encoder = ForcedBoundaryEncoder(SparkFiles.get(name))
        return lambda packed: [[encoder.decode(ids or b"") for ids in packed]]

    return with_text_columns(docs, token_ids, [T.StructField("decoded", T.StringType())], prepare)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, default_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
