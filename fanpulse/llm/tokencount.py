"""Token counts under a SentencePiece BPE vocabulary, without merging words that are one token.

Merges never join a space mark to the letters before it, nor anything to a line feed, when no piece of
the vocabulary holds such a pair. A text then falls into pre-tokens (a run of spaces and the letters
after it, or a line feed and the letters after it) whose tokens add up to the text's. A pre-token that
is a vocabulary piece and encodes alone as that one piece counts as one, as is found out once per
model; only the others are merged, once each for as long as the worker remembers them.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Pre-tokens that a worker remembers besides the vocabulary: the first it meets, so the frequent ones.
REMEMBERED = 400_000
#: Texts that are split before their unknown pre-tokens are merged in one call.
TOGETHER = 100


class PreTokenCounts(dict):
    """Number of tokens by pre-token: the proven single tokens, and others as they are met."""

    def __init__(self, processor):
        super().__init__()
        self.processor = processor
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.separable = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces)
        words = [p for p in pieces if re.fullmatch(f"{SPACE}[^{SPACE}]+", p)]
        ids = processor.encode([w[1:] for w in words], num_threads=1)
        self.single = {" " + w[1:]: 1 for w, i in zip(words, ids) if i == [processor.piece_to_id(w)]}
        self.single[" "] = 1
        self.update(self.single)

    def merged(self, pre_tokens: list[str]) -> dict[str, int]:
        """Counts of pre-tokens by merging. The library puts a space before every text: it stands for the
        first space of a pre-token, and is one token too many before a line feed."""
        texts = [p if p[0] == "\n" else p[1:] for p in pre_tokens]
        return {p: len(ids) - (p[0] == "\n") for p, ids in zip(pre_tokens, self.processor.encode(texts, num_threads=1))}

    def of_texts(self, texts: list[str]) -> list[int]:
        if not self.separable:
            return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]
        counts = []
        for i in range(0, len(texts), TOGETHER):
            split = [PRE_TOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts[i : i + TOGETHER]]
            new = self.merged([p for p in set().union(*split) if p not in self])
            full = len(self) >= len(self.single) + REMEMBERED
            self.update(new)
            counts += [sum(map(self.__getitem__, s)) for s in split]
            if full:
                for p in new:
                    del self[p]
        return counts


@functools.lru_cache(maxsize=2)
def counts_for(model: bytes) -> PreTokenCounts:
    import sentencepiece

    return PreTokenCounts(sentencepiece.SentencePieceProcessor(model_proto=model))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model_path: str | None = None, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text``, with the number of its tokens as ``into`` and its UTF-8 size as ``n_bytes``.

    The counts equal those of the SentencePiece library without begin or end tokens. A null text counts
    as empty (0 tokens); a column that already has one of the two names is replaced; repeated rows stay.
    The model file (under 1 MB) is read where the job starts and travels with the tasks.
    """
    model = Path(model_path or default_model()).read_bytes()
    kept = [c for c in docs.columns if c not in (text, into, "n_bytes")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counts_for(model)
        for batch in batches:
            n = counts.of_texts([t or "" for t in batch.column(len(kept)).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n, pa.int64())], [*kept, into])

    sized = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text)
    kept = [*kept, "n_bytes"]
    schema = sized.drop(text).withColumn(into, F.lit(0).cast("long")).schema
    return sized.mapInArrow(count, schema)
