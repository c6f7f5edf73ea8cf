"""Toxicity scores from a lexicon that is learned from labelled texts and also matches misspelled terms.

A term is a whole word, or the beginning that a family of words shares. All terms form a trie. Intersected with the
Levenshtein automata of its whole words it becomes one deterministic automaton, through which all words of many
texts are read at once, a character of each at a time; most words leave it after two or three. The words around a
match decide what it is: between quotation marks, or reported, it is a quotation, else abuse. A logistic model weighs
the shares of abuse, of misspelled abuse and of quotations in a text.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.hashing import groups
from fanpulse.session import work_dir

#: Labelled texts that a model learns from at most, chosen by hash of their key.
SAMPLE = 8_000
#: Terms of a lexicon at most, the letters of a word's beginning, and the toxic texts that a term must mark.
MOST_TERMS, STEM_LETTERS, LEAST_TEXTS = 200, range(3, 9), 3
#: A term marks a text if it makes up this share of the words, and a term is as often in toxic as in other texts times e to this power.
MARKING_SHARE, LEAST_LOG_ODDS = 0.004, 2.5
#: Letters of a whole word for each edit by which a misspelling may differ, and edits at most.
LETTERS_PER_EDIT, MOST_EDITS = 5, 2
#: Words before and after a match that decide whether it is quoted.
WINDOW = 6
QUOTATION_MARKS = "\"“”„«»‹›"
#: Words by which a text reports what somebody else said.
REPORTING = frozenset("said says saying called calling wrote writes word words term quote quoted insult insults".split())
FEATURES = 3


@dataclass(frozen=True)
class Term:
    text: str
    whole: bool  # or the beginning of longer words
    weight: float

    @property
    def edits(self) -> int:
        return min(MOST_EDITS, len(self.text) // LETTERS_PER_EDIT) if self.whole else 0


@functools.cache
def word_characters() -> np.ndarray:
    """Whether each code point is a letter or digit."""
    return np.array([chr(i).isalnum() for i in range(0x110000)])


class Automaton:
    """The deterministic form of the terms' trie under edits. State 0 is a dead end, state 1 the start."""

    def __init__(self, terms: list[Term]):
        # The trie: children, the term that ends at each node, and the most edits that any term below allows.
        children: list[dict[str, int]] = [{}]
        ends, allowed = [-1], [0]
        for i, term in enumerate(terms):
            node = 0
            allowed[0] = max(allowed[0], term.edits)
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(-1)
                    allowed.append(0)
                node = children[node][letter]
                allowed[node] = max(allowed[node], term.edits)
            ends[node] = i

        def closed(places: dict[int, int]) -> frozenset:
            """Adds the nodes reached by leaving out letters of terms."""
            todo = list(places.items())
            while todo:
                node, edits = todo.pop()
                for child in children[node].values():
                    if edits + 1 <= allowed[child] and edits + 1 < places.get(child, 99):
                        places[child] = edits + 1
                        todo.append((child, edits + 1))
            return frozenset(places.items())

        def read(places: frozenset, letter: str | None) -> frozenset:
            reached: dict[int, int] = {}
            for node, edits in places:
                steps = [(node, edits + 1)] + [(child, edits + (label != letter)) for label, child in children[node].items()]
                for target, cost in steps:
                    if cost <= allowed[target] and cost < reached.get(target, 99):
                        reached[target] = cost
            return closed(reached)

        letters = sorted({letter for term in terms for letter in term.text})
        self.classes = np.zeros(0x110000, np.uint16)
        self.classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        start = closed({0: 0})
        numbers, todo = {frozenset(): 0, start: 1}, [start]

        def number(places: frozenset) -> int:
            if places not in numbers:
                numbers[places] = len(numbers)
                todo.append(places)
            return numbers[places]

        rows, self.term, self.begins, self.misspelled = [np.zeros(len(letters) + 1, np.int32)], [-1], [False], [False]
        for places in todo:  # grows meanwhile
            found = [(edits, ends[node]) for node, edits in places if ends[node] >= 0 and edits <= terms[ends[node]].edits]
            edits, best = min(found, default=(0, -1))
            self.term.append(best)
            self.misspelled.append(edits > 0)
            self.begins.append(best >= 0 and not terms[best].whole)
            row = np.full(len(letters) + 1, number(read(places, None)), np.int32)
            for letter in sorted({label for node, _ in places for label in children[node]}):
                row[self.classes[ord(letter)]] = number(read(places, letter))
            rows.append(row)
        self.next = np.stack(rows)
        self.term, self.begins, self.misspelled = np.array(self.term), np.array(self.begins), np.array(self.misspelled)

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words match a term, and in what state."""
        words, states, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
        found, in_state = [], []
        while len(words):
            states = self.next[states, self.classes[codes[at]]]
            at = at + 1
            over = at == ends[words]
            matched = (self.term[states] >= 0) & (over | self.begins[states])
            found.append(words[matched])
            in_state.append(states[matched])
            left = (states > 0) & ~over & ~matched
            words, states, at = words[left], states[left], at[left]
        if not found:
            return words, states
        found, in_state = np.concatenate(found), np.concatenate(in_state)
        order = np.argsort(found)
        return found[order], in_state[order]


@dataclass
class ToxicityModel:
    """Terms, spellings that only look like misspelled terms, and the weights of the logistic model, the constant last."""

    terms: list[Term]
    proper: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    @functools.cached_property
    def automaton(self) -> Automaton:
        return Automaton(self.terms)

    def __getstate__(self) -> dict:  # each task builds its automaton
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, str, int, float]]:
        """Every match in the texts: text, spelling, kind (0 abuse, 1 misspelled abuse, 2 quotation), and its share of the words."""
        texts = [(t or "").lower() for t in texts]
        for first, last in groups(texts):
            joined = "\n".join([*texts[first:last], ""])
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            inside = np.concatenate([[False], word_characters()[codes]])
            change = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = change[::2], change[1::2]
            text_ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
            owner = np.searchsorted(text_ends, starts, side="right")
            counts = np.bincount(owner, minlength=last - first)
            for word, state in zip(*(a.tolist() for a in self.automaton.match(codes, starts, ends))):
                text, spelling = owner[word], joined[starts[word] : ends[word]]
                misspelled = self.automaton.misspelled[state]
                if misspelled and spelling in self.proper:
                    continue
                low, high = max(word - WINDOW, 0), min(word + WINDOW, len(starts) - 1)
                before = joined[max(starts[low] - 1, text_ends[text - 1] if text else 0) : starts[word]]
                after = joined[ends[word] : min(ends[high] + 1, text_ends[text])]
                kind = 2 if is_quoted(before, after) else int(misspelled)
                yield first + text, spelling, kind, self.terms[self.automaton.term[state]].weight / counts[text]

    def features(self, texts: list[str | None]) -> np.ndarray:
        """A row per text: the shares of abuse, of the misspelled part of it, and of quotations, on a logarithmic scale.

        So a misspelled term counts like the term, unless the labels say otherwise.
        """
        shares = np.zeros((len(texts), FEATURES))
        for text, _, kind, share in self.matches(texts):
            shares[text, kind] += share
            if kind == 1:
                shares[text, 0] += share
        return np.log1p(200 * shares)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights[:-1] + self.weights[-1], -35, 35)))


def is_quoted(before: str, after: str) -> bool:
    """Two signs of three: a quotation mark before, one after, a reporting word near."""
    marks = sum(any(mark in side for mark in QUOTATION_MARKS) for side in (before, after))
    return marks == 2 or marks == 1 and not REPORTING.isdisjoint((before + " " + after).split())


def stems(text: str) -> list[str]:
    """The terms that could mark a text: beginnings of its words, and whole words with a line feed behind them."""
    joined = "".join(c if c.isalnum() else " " for c in text.lower())
    counts, found = Counter(joined.split()), Counter()
    for word, n in counts.items():
        found[word + "\n"] += n
        for letters in STEM_LETTERS:
            if letters <= len(word):
                found[word[:letters]] += n
    least = max(2, MARKING_SHARE * sum(counts.values()))
    return [stem for stem, n in found.items() if n >= least]


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, other: int) -> list[Term]:
    """The lexicon from (stem, toxic texts, other texts) that each stem marks.

    A stem gives way to a longer one that marks nearly as much, and one that is left stands for all that it begins.
    """
    value = {stem: (t - o, math.log((t + 0.2) / (toxic + 1) / ((o + 1) / (other + 1)))) for stem, t, o in counts}
    value = {stem: v for stem, v in value.items() if v[0] >= LEAST_TEXTS and v[1] >= LEAST_LOG_ODDS}
    replaced = set()
    for stem in value:
        shorter = stem[: min(len(stem) - 1, STEM_LETTERS[-1])]
        if shorter in value and value[stem][0] >= 0.9 * value[shorter][0]:
            replaced.add(shorter)
    kept = value.keys() - replaced
    left = [s for s in kept if not any(s[:n] in kept for n in range(1, len(s)))]
    left.sort(key=lambda s: (-value[s][0], s))
    return [Term(s.rstrip("\n"), s.endswith("\n"), min(1.0, value[s][1] / 5)) for s in left[:MOST_TERMS]]


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a weak pull of all weights but the constant towards zero."""
    x = np.column_stack([x, np.ones(len(x))])
    pull = np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
        w += np.clip(step, -2, 2)
    return w


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from at most ``SAMPLE`` labelled whole texts of ``docs``.

    ``labels`` has ``key`` and a ``label`` of 0 or 1; null labels and null texts teach nothing. Without any labelled
    text, or without a toxic one, the lexicon is empty and all texts have the same score.
    """
    spark = docs.sparkSession
    chosen = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(SAMPLE)
    path = work_dir(spark, "labelled-texts")
    docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select(
        "text", "_label").write.parquet(path)
    texts = spark.read.parquet(path)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, other = Counter(), Counter()
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if y else other).update(stems(t))
            found = list(toxic.keys() | other.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([toxic[s] for s in found], pa.int64()), pa.array([other[s] for s in found], pa.int64())],
                ["stem", "toxic", "other"])

    counts = texts.mapInArrow(marks, "stem string, toxic long, other long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(f"toxic - other >= {LEAST_TEXTS}").collect()
    sizes = {r["_label"]: r["count"] for r in texts.groupBy("_label").count().collect()}
    toxic = sum(n for y, n in sizes.items() if y)
    model = ToxicityModel(choose_terms([tuple(r) for r in counts], toxic, sizes.get(0, 0)))

    def spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {spelling for _, spelling, kind, _ in model.matches(batch.column(0).to_pylist()) if kind == 1}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["spelling"])

    # What stands in texts that aren't toxic is a word of its own.
    proper = texts.where("_label = 0").select("text").mapInArrow(spellings, "spelling string").distinct().collect()
    model.proper = frozenset(r["spelling"] for r in proper)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(1), *[pa.array(c) for c in x.T]], ["label", *"abc"])

    rows = texts.mapInArrow(measure, "label int, a double, b double, c double").toArrow()
    if len(rows):
        table = np.column_stack([rows[c].to_numpy() for c in ("a", "b", "c", "label")])
        table = table[np.lexsort(table.T)]  # the same sums, however the rows arrive
        model.weights = fit(table[:, :FEATURES], (table[:, -1] != 0).astype(float))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the probability of a toxic text as ``into`` (replaced if there).

    A null, empty or blank text has the score of a text without any term.
    """
    kept = [c for c in docs.columns if c not in (text, into)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(batch.column(len(kept)).to_pylist()))], [*kept, into])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text))
    return rows.mapInArrow(rate, rows.drop(text).withColumn(into, F.lit(0.0)).schema)
