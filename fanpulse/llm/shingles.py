"""Sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fanpulse.llm.hashing import Joined, groups, mix

WORDS = 5


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's five-word shingles.

    Only A to Z are lower-cased, and only ASCII white space parts words. A text of one to four words has its
    whole sequence as its one shingle; a text without words, or null, has none.
    """
    texts = [(t or b"").lower() for t in texts]  # of bytes, lower() changes A to Z alone
    for first, last in groups(texts):
        joined = Joined(texts[first:last])
        starts, ends = joined.words()
        words = joined.range_hashes(starts, ends)
        bounds = np.searchsorted(starts, np.append(joined.starts, len(joined.data)))
        runs = np.zeros(len(words), np.uint64)
        for k in range(WORDS):
            n = max(0, len(words) - k)
            runs[:n] = runs[:n] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
        runs = mix(runs)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= WORDS:
                yield np.unique(runs[start : end - WORDS + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for word in words[start:end]:
                    whole = mix(np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + word)[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)
