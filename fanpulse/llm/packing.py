"""Packing of tokenised documents into training sequences by bounded-space best fit.

Every task reads its share of the documents once, in order. It keeps a fixed number of sequences open;
a document goes where it leaves the least space. When none has room, a new sequence is opened, and if
too many are open by then, the fullest is closed. The free spaces are the bits of one integer, so the
best fit is its lowest set bit at or above the length looked for.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Words that a worker remembers: the first it meets, so the frequent ones.
REMEMBERED = 400_000
#: Texts for which splitting at white space first could differ from the library: its special tokens,
#: separators that only Python takes for white space, and the sigma whose lower case depends on its place.
LIBRARY_ONLY = re.compile("[\x1c-\x1fΣ]")
#: Byte-level vocabularies write a byte as itself where it is a visible Latin-1 character; the others
#: get the characters from U+0100 on, in order.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - VISIBLE))}


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by white-space-separated word, filled as words are met."""

    def __init__(self, tokenizer_json: str):
        import regex
        import tokenizers

        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(steps[0]["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> bytes:
        ids = []
        for part in [word] if word.isalpha() and word.isascii() else self.parts(word):
            if not (part.isascii() and part.isprintable()):
                part = part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids += [token.id for token in self.merge(part)]
        ids = array("I", ids).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if "<|" in text or LIBRARY_ONLY.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, unicodedata.normalize("NFC", text).lower().split()))


@functools.lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


class OpenSequences:
    """At most ``limit`` open sequences of ``size`` tokens, found by free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free = 0  # bit f is set while a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            del self.by_free[free]
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def _put(self, sequence: int, free: int) -> None:
        self.by_free.setdefault(free, []).append(sequence)
        self.free |= 1 << free
        self.open += 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for the next ``length`` tokens, and where in it they start."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        if free > length:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self._put(sequence, free - length)
        return sequence, self.size - free


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(docs: DataFrame, tokenizer_path: str | None = None, key: str = "doc_id", text: str = "text",
         size: int = 4096, end_id: int = 1, open_sequences: int = 64) -> DataFrame:
    """One row per placed piece: ``key``, piece, start, length, ids, sequence_id, offset.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone. Only documents
    of more than ``size`` tokens are cut, into pieces of ``size`` and a rest. ``ids`` holds little-endian
    unsigned 32-bit integers. Sequences have no gaps; those of different tasks have different numbers.
    A repeated row is packed as often as it stands there; further columns are left out.
    The tokeniser keeps white-space-separated words apart (lower case, NFC), as word_bpe_49k.json does.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer()).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")
    key_type = docs.schema[key].dataType
    schema = (f"`{key}` {key_type.simpleString()}, piece int, start long, length long, ids binary, "
              "sequence_id long, offset long")
    names = [key, "piece", "start", "length", "ids", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        bins = OpenSequences(size, open_sequences)
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows, placed = [], []
            for i, value in enumerate(batch.column(1)):
                ids = words.of_text(value.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    part = ids[4 * start : 4 * (start + size)]
                    sequence, offset = bins.place(len(part) // 4)
                    rows.append(i)
                    placed.append((piece, start, len(part) // 4, part, first + sequence, offset))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            columns = zip(*placed) if placed else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                names,
            )

    return docs.select(key, text).mapInArrow(place, schema)
