"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on negatives is estimated
as the unlabelled risk less the share that hidden positives contribute (their
class prior), and is kept from falling below zero.  Several linear classifiers
over byte 5-grams are trained side by side with numpy, each in its own task on
all toxic examples and its own part of the unlabelled texts, and averaged; both
samples are bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from douanier.llm.common import chunks, joined_bytes, with_text_columns
from douanier.sources.tables import scan_table

GRAM = 5
SLOT_BITS = 18
MEMBERS = 3
# Most confirmed toxic and unlabelled texts used for fitting, over all members.
TOXIC_TEXTS = 3_000
UNLABELLED_TEXTS = 12_000
STEPS = 60
# Brings length-damped counts of a usual text to the order of one.
DAMPING = 16
# Least log ratio between toxic and other texts for a 5-gram to be a feature.
TELLING = 1.0
# Standard deviations by which its count must exceed the expected one.
DEVIATIONS = 3


def gram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of the 5-gram at each byte of the texts, and the texts' offsets."""
    data, offsets = joined_bytes([" " + t for t in texts], b" \x00\x00\x00\x00")
    code = np.zeros(len(data), dtype=np.uint64)
    for i in range(GRAM):
        code[:len(data) - i] += data[i:].astype(np.uint64) << np.uint64(8 * i)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32), offsets


def logits(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Weights summed over each text's 5-grams, damped by its length, plus the bias."""
    slots, offsets = gram_slots(texts)
    total = np.add.reduceat(weights[slots].astype(np.float64), offsets[:-1])
    return DAMPING * total / np.sqrt(np.diff(offsets)) + weights[-1]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(texts: list[str], toxic: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """One classifier: a weight for each slot and, last, the bias.

    ``toxic`` marks confirmed examples; all other texts are unlabelled.
    """
    # One entry for each text and slot, with its damped count; a few texts at a time,
    # as their single 5-grams take many times the memory of the texts.
    parts = []
    for a, b in chunks(texts):
        slots, offsets = gram_slots(texts[a:b])
        length = np.diff(offsets)
        scale = (DAMPING / np.sqrt(length)).astype(np.float32)
        key, count = np.unique(np.repeat(np.arange(b - a), length) << SLOT_BITS | slots, return_counts=True)
        row = (key >> SLOT_BITS).astype(np.int32)
        parts.append((row + np.int32(a), (key & ((1 << SLOT_BITS) - 1)).astype(np.int32), count.astype(np.float32) * scale[row]))
    row, slots, value = map(np.concatenate, zip(*parts))
    del parts
    size = 1 << SLOT_BITS
    p, u = max(1, toxic.sum()), max(1, (~toxic).sum())
    # Features are the 5-grams that toxic texts hold significantly more often,
    # stretched by how much more often.
    in_toxic = np.bincount(slots[toxic[row]], minlength=size)
    in_rest = np.bincount(slots[~toxic[row]], minlength=size)
    expected = p * (in_rest + 1) / (u + 2)
    stretch = np.log((in_toxic + 2) / (expected + 2))
    stretch[(stretch < TELLING) | (in_toxic - expected < DEVIATIONS * np.sqrt(expected + 1))] = 0
    telling = stretch[slots] != 0
    row, slots, value = row[telling], slots[telling], value[telling]
    value *= stretch[slots].astype(np.float32)
    w, bias = np.full(size, 0.5), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=value * w[slots], minlength=len(texts)) + bias
        s = sigmoid(z)
        softplus = np.logaddexp(0, z)
        negative = softplus[~toxic].sum() / u - prior * softplus[toxic].sum() / p
        as_negative = np.where(toxic, -prior * s / p, s / u)
        slope = as_negative + np.where(toxic, -prior * (1 - s) / p, 0) if negative >= 0 else -as_negative
        grad = np.append(np.bincount(slots, weights=value * slope[row], minlength=size) + 1e-6 * w, slope.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - float(move[-1])
    return np.append(w * stretch, bias).astype(np.float32)


def learnable(doc_id: str = "doc_id"):
    """Whether labels of this row may be learned from (a fifth is held out)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS,
          unlabelled_texts: int = UNLABELLED_TEXTS, members: int = MEMBERS) -> np.ndarray:
    """Averaged weights of the classifiers.

    The class prior is the share of toxic rows among all labels that may be
    learned from.  Without a confirmed example every text scores near 0.
    """
    known = labels.filter(learnable() & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, positive = known.agg(F.count("*"), F.sum("toxic")).first()
    if not positive:
        return np.append(np.zeros(1 << SLOT_BITS), -10).astype(np.float32)
    prior = min(max(positive / total, 1e-4), 0.9)
    usable = docs.filter(learnable() & F.col("text").isNotNull()).select("doc_id", "text")

    def share(most: int, of: int):
        return F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, most / max(1, of)))

    chosen = known.filter((F.col("toxic") == 1) & share(toxic_texts, positive)).select("doc_id")
    confirmed = usable.join(chosen, "doc_id").withColumn("toxic", F.lit(True)) \
        .withColumn("member", F.explode(F.sequence(F.lit(0), F.lit(members - 1))))
    unlabelled = usable.filter(share(unlabelled_texts, usable.count())).withColumn("toxic", F.lit(False)) \
        .withColumn("member", F.pmod(F.xxhash64("doc_id"), F.lit(members)).cast("int"))
    sample = confirmed.unionByName(unlabelled)

    def one(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "toxic"])
        toxic = part["toxic"].to_numpy(dtype=bool)
        if not toxic.any() or toxic.all():
            return pd.DataFrame({"weights": []})
        return pd.DataFrame({"weights": [fit(part["text"].tolist(), toxic, prior).tobytes()]})

    fitted = sample.groupBy("member").applyInPandas(one, "weights binary").collect()
    if not fitted:
        return np.append(np.zeros(1 << SLOT_BITS), -10).astype(np.float32)
    return np.mean([np.frombuffer(r[0], dtype=np.float32) for r in fitted], axis=0)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1; a NULL text counts as
    empty.  A column already named ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def prepare():
        return lambda texts: [sigmoid(logits(texts, shared.value))]

    return with_text_columns(docs, text, [T.StructField(into, T.DoubleType())], prepare)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of learning."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    weights = train(docs, scan_table(spark, root, "labels"))
    return score_toxicity(docs, weights, into="score").select(
        "doc_id", (~learnable()).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
