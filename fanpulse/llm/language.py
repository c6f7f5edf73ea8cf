"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit, over hashed byte triples of the
lower-cased text, predicts that bit; the language whose codeword costs the least logistic loss wins, so a
few wrong bits are corrected. A text whose best codeword isn't clearly nearest is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.hashing import Joined, groups

FEATURES = 1 << 12
UNDETERMINED = "und"
#: Texts that a model learns each language from, and all of them together; with very many languages, each has fewer.
TEXTS_PER_LANGUAGE, MOST_TEXTS = 1_024, 65_536
#: Parts in which a language's texts are chosen, so that a common one isn't ranked by one task.
PARTS = 64


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the counts of hashed byte triples, to unit length."""
    lowered = [t or b"" for t in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()]
    out = np.zeros((len(lowered), FEATURES), np.float32)
    for first, last in groups(lowered):
        joined = Joined(lowered[first:last])
        data = np.concatenate([joined.data, np.zeros(2, np.uint8)]).astype(np.uint32)
        triples = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        hashed = (triples * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        for i, (start, end) in enumerate(zip(joined.starts, joined.ends - 2)):
            if end > start:
                out[first + i] = np.bincount(hashed[start:end], minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language: of many random codes, the one with the most distant rows."""
    bits = max(15, 6 * (languages - 1).bit_length())
    random = np.random.default_rng(seed)
    codes = [random.choice([-1.0, 1.0], (languages, bits)) for _ in range(200 if languages > 1 else 1)]
    return max(codes, key=lambda c: np.min(bits - c @ c.T + 2 * bits * np.eye(languages)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its share of the likelihood over all languages."""
        margins = x @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
        likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / likelihood.sum(axis=1)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns from at most ``TEXTS_PER_LANGUAGE`` whole texts of each language, chosen by hash of ``key``.

    Rows with a null text or language teach nothing; if that is all rows, every text is undetermined. Only the texts'
    features (8 KB each) leave the executors.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    each = min(TEXTS_PER_LANGUAGE, max(1, MOST_TEXTS // max(1, known.select(language).distinct().count())))
    order = Window.partitionBy(language, F.pmod(F.xxhash64(key), F.lit(PARTS))).orderBy(F.xxhash64(key), key)
    chosen = known.select(key, language).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= -(-each // PARTS))
    if each < PARTS:  # even one text of every part would be too many
        order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
        chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= each)
    texts = known.select(key, text).join(F.broadcast(chosen.select(key, F.col(language).alias("_language"))), key)

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(0)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r.tobytes() for r in x], pa.binary())], ["language", "x"])

    rows = texts.select(text, F.col("_language").cast("string")).mapInArrow(represent, "language string, x binary").toArrow()
    languages = sorted(set(rows["language"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1), np.float32), np.zeros(1))
    x = np.stack([np.frombuffer(v, np.float16) for v in rows["x"].to_pylist()]).astype(np.float32)
    codes = codewords(len(languages))
    y = codes[np.searchsorted(languages, rows["language"].to_pylist())].astype(np.float32)
    weights, bias, speed = np.zeros((FEATURES, y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32), 0.0
    for _ in range(150):  # gradient descent with momentum on the logistic loss
        slope = -y / (1 + np.exp(y * (x @ weights + bias))) / len(x)
        speed = 0.9 * speed - 30 * (x.T @ slope + 1e-6 * weights)
        weights = weights + speed
        bias = bias - 2 * slope.sum(axis=0)
    return LanguageModel(languages, codes, weights, bias)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", ambiguous_below: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; columns so named are replaced.

    A null text or one without a letter is ``und`` with score 0, and not ambiguous; so are all texts if the model knows no language. A text is ambiguous
    if its best language has less than ``ambiguous_below`` of the likelihood.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    names = np.array([*model.languages, UNDETERMINED], object)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(kept.index(text))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            for first in range(0, len(texts) if model.languages else 0, 500):
                part = slice(first, first + 500)
                best[part], score[part] = model.predict(features(texts[part]))
            best[~lettered], score[~lettered] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array((best < len(model.languages)) & (score < ambiguous_below))],
                [*kept, "lang_pred", "score", "ambiguous"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema
    return rows.mapInArrow(decide, schema)


def is_held_out(key: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """A fixed part of the keys, a quarter if not set, from which no model learns."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts == part
