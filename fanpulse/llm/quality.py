"""Quality scores by logistic regression over hashed word n-grams.

A word counts as itself and as its shape: the kinds of its first and last characters, and whether it
repeats the word before. So what makes a text poor can be learned where its words were never seen. The
weights are learned one text after the other by follow-the-regularised-leader updates, which leave
n-grams without evidence at zero; a score is the sparse dot product with the text's n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.hashing import Joined, groups, mix

SLOTS = 1 << 18
#: Labelled texts that a model learns from at most, chosen by hash of their key.
SAMPLE = 8_000
#: Kinds of characters: capital, small or not ASCII, digit; every other character is a kind of its own.
KINDS = np.arange(256, dtype=np.uint64)
KINDS[65:91], KINDS[97:123], KINDS[128:], KINDS[48:58] = 65, 97, 97, 48


def n_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of the texts, those of each text together, and how many each text has."""
    joined = Joined(texts)
    starts, ends = joined.words()
    words = joined.range_hashes(starts, ends)
    owner = np.searchsorted(joined.ends, starts)
    follows = np.concatenate([np.zeros(min(1, len(owner)), bool), owner[1:] == owner[:-1]])
    last = np.roll(words, 1)
    repeats = (follows & (words == last)).astype(np.uint64)
    edge = [KINDS[joined.data[i]] for i in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1)]
    shapes = mix(edge[0] | edge[1] << np.uint64(8) | edge[2] << np.uint64(16) | edge[3] << np.uint64(24) | repeats << np.uint64(32))
    before = np.where(follows, np.roll(shapes, 1), np.uint64(1))
    pairs = np.where(follows, last, np.uint64(1)) * np.uint64(3) + words
    grams = np.stack([words, mix(pairs), shapes, mix(before * np.uint64(5) + shapes)], axis=1)
    return (grams >> np.uint64(64 - 18)).astype(np.int64).ravel(), 4 * np.bincount(owner, minlength=len(texts))


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader for logistic loss."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, slots=slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) > self.l1, w, 0)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        self.z[slots] += slope - (np.sqrt(self.n[slots] + slope**2) - np.sqrt(self.n[slots])) / self.alpha * w
        self.n[slots] += slope**2


#: Weight of all n-grams of a text together, against 1 for the constant term.
SCALE = 20.0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          epochs: int = 4) -> np.ndarray:
    """Weights by slot, with the constant term last, from at most ``SAMPLE`` labelled whole texts.

    ``labels`` has ``key`` and a ``label`` of 0 or 1; null labels and null texts teach nothing.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(SAMPLE)
    texts = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(1).cast(pa.binary()).to_pylist():
                slots, counts = np.unique(n_grams([t])[0], return_counts=True)
                rows.append((slots.astype(np.int32).tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
            slots, shares = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(slots, pa.binary()), pa.array(shares, pa.binary())],
                ["key", "label", "slots", "shares"])

    rows = texts.select(F.xxhash64(key), text, "_label").mapInArrow(
        represent, "key long, label int, slots binary, shares binary").toArrow().sort_by("key")
    model = FollowTheLeader()
    examples = [
        (np.append(np.frombuffer(s, np.int32), SLOTS), np.append(SCALE * np.frombuffer(v, np.float32), 1.0), y)
        for s, v, y in zip(rows["slots"].to_pylist(), rows["shares"].to_pylist(), rows["label"].to_pylist())
    ]
    for _ in range(epochs):
        for example in examples:
            model.learn(*example)
    return model.weights()


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the probability of a good text as ``into`` (replaced if there).

    A null, empty or blank text has the score of the constant term alone.
    """
    kept = [c for c in docs.columns if c not in (text, into)]
    weights = weights.astype(np.float32)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(kept)).cast(pa.binary()).to_pylist()]
            sums = np.zeros(len(texts))
            for first, last in groups(texts):
                slots, counts = n_grams(texts[first:last])
                total = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
                ends = np.cumsum(counts)
                sums[first:last] = (total[ends] - total[ends - counts]) / np.maximum(counts, 1)
            scores = 1 / (1 + np.exp(-np.clip(SCALE * sums + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*kept, into])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], text)
    return rows.mapInArrow(rate, rows.drop(text).withColumn(into, F.lit(0.0)).schema)
