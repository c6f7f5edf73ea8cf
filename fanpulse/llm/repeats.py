"""Removal of every passage that stands anywhere else in the corpus as well.

A passage repeats if a run of a given length in it, ``LENGTH`` bytes if not set, starts at another place too. Runs may also be
counted in words, which then match whatever white space is between them. Every such run (a
suffix of its text, as far as it matters) has a key: the smallest hash of the shorter runs inside it. Equal
runs have equal keys, and neighbouring ones mostly share theirs. Only stretches of text whose key occurs more
than once are sent on, each to the task of its key. That task takes them in batches. A batch becomes an array
of its suffixes in the order of their fingerprints, which is scanned against the arrays kept so far for
suffixes that match; then it joins them, and arrays of similar size are merged, so that there are only
logarithmically many. Keys come in order, so a task holds little more than the arrays of one key.

The stretches of a key that very many texts share are divided among several tasks. Each of these also reports
the fingerprints that it holds, once each, and those reported by several tasks repeat as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.hashing import Joined, Ranges, groups, slices
from fanpulse.session import work_dir

LENGTH = 400
#: Length of the runs whose smallest hash is the key of a longer one, or half of that one's if it is shorter.
INNER = 128
#: Suffixes that come into an index together, and bytes from which on the next key has a new index.
BATCH, INDEX_BYTES = 500_000, 1 << 22
#: Texts that share a key and are still compared by one task.
MOST_TOGETHER = 10_000


class Units:
    """The bytes or words of texts in one sequence: where each text starts and ends in it, and the bytes of its own text that each unit takes."""

    def __init__(self, texts: list[bytes], words: bool):
        joined = Joined(texts)
        if words:
            first, last = joined.words()
            self.ranges = Ranges(joined.range_hashes(first, last))
            self.starts = np.searchsorted(first, joined.starts)
            self.ends = np.append(self.starts[1:], len(first))
        else:
            first = np.arange(len(joined.data))
            last = first + 1
            self.ranges, self.starts, self.ends = joined, joined.starts, joined.ends
        before = joined.starts[np.searchsorted(joined.ends, first)]
        self.first_byte, self.end_byte = first - before, last - before

    def __len__(self) -> int:
        return len(self.first_byte)


def stretches(texts: list[bytes], length: int = LENGTH, words: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text with a run of ``length``: its index, the keys of its stretches of suffixes with one
    key, the bytes where these start and end, and which keys stand at several places in the text."""
    inner = min(INNER, length // 2)
    for first, last in groups(texts):
        units = Units(texts[first:last], words)
        if len(units) < length:
            continue
        at = np.arange(len(units) - inner + 1)
        hashes = least = units.ranges.range_hashes(at, at + inner)
        width = 1
        while width < length - inner + 1:  # the smallest of ever more hashes from each place on
            step = min(width, length - inner + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        for i, (start, end) in enumerate(zip(units.starts, units.ends), first):
            if end - start >= length:
                keys = least[start : end - length + 1]
                cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
                found = keys[cuts[:-1]]
                own = hashes[start : end - inner + 1]
                values, times = np.unique(own[own <= found.max()], return_counts=True)
                yield (i, found.view(np.int64), units.first_byte[start + cuts[:-1]], units.end_byte[start + cuts[1:] + length - 2],
                       np.intersect1d(values[times > 1], found).view(np.int64))


class SuffixIndex:
    """A logarithmic family of suffix arrays; ``repeated`` says of every suffix whether another one equals it."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(1 << 16, bool)
        self.size = 0

    def add(self, fingerprints: np.ndarray) -> None:
        while self.size + len(fingerprints) > len(self.repeated):
            self.repeated = np.concatenate([self.repeated, np.zeros_like(self.repeated)])
        order = np.argsort(fingerprints, kind="stable")
        new, places = fingerprints[order], order + self.size
        self.size += len(new)
        equal = np.flatnonzero(new[1:] == new[:-1])
        self.repeated[places[equal]] = self.repeated[places[equal + 1]] = True
        if not len(new):
            return
        for known, known_places in self.levels:
            at = np.minimum(np.searchsorted(known, new), len(known) - 1)
            match = known[at] == new
            self.repeated[places[match]] = self.repeated[known_places[at[match]]] = True
        self.levels.append((new, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, a_places), (b, b_places) = self.levels.pop(), self.levels.pop()
            both, both_places = np.concatenate([b, a]), np.concatenate([b_places, a_places])
            order = np.argsort(both, kind="stable")
            self.levels.append((both[order], both_places[order]))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches, whose first column is in order, in parts of ``INDEX_BYTES`` or more that end with a key. Each is to be used up before the next."""
    source = slices(batches, 2_000)
    rest = next(source, None)

    def part() -> Iterator[pa.RecordBatch]:
        nonlocal rest
        size, last = 0, None
        while rest is not None:
            batch, keys = rest, rest.column(0).to_numpy()
            if size >= INDEX_BYTES:
                same = int(np.argmax(np.append(keys != last, True)))
                if same < len(batch):
                    rest = batch.slice(same)
                    yield batch.slice(0, same)
                    return
            size, last = size + pc.sum(pc.binary_length(batch.column(3))).as_py(), keys[-1]
            rest = next(source, None)
            yield batch

    while rest is not None:
        yield part()


def repeated_spans(batches: Iterator[pa.RecordBatch], length: int = LENGTH, words: bool = False) -> Iterator[pa.RecordBatch]:
    """The spans (id, start, end) covered by suffixes that another row (key, id, start, bytes, divided) has as well.

    Of rows whose key is divided among tasks, every fingerprint is reported too. If only one suffix here has it,
    its id and start come with it.
    """
    index, ids, starts, divided, lengths, new, begins, stops = SuffixIndex(), [], [], [], [], [], [], []
    for batch in batches:
        texts = batch.column(3).to_pylist()
        ids.append(batch.column(1).to_numpy())
        starts.append(batch.column(2).to_numpy())
        divided.append(batch.column(4).to_numpy(zero_copy_only=False))
        for first, last in groups(texts):
            units = Units(texts[first:last], words)
            counts = units.ends - units.starts - length + 1
            at = np.repeat(units.starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            new.append(units.ranges.range_hashes(at, at + length))
            begins.append(units.first_byte[at].astype(np.int32))
            stops.append(units.end_byte[at + length - 1].astype(np.int32))
            lengths.append(counts)
            if sum(map(len, new)) >= BATCH:
                index.add(np.concatenate(new))
                new = []
    if not lengths:
        return
    index.add(np.concatenate([*new, np.zeros(0, np.uint64)]))
    ids, starts, lengths, begins, stops = (np.concatenate(arrays) for arrays in (ids, starts, lengths, begins, stops))
    first_of_row = np.cumsum(lengths) - lengths
    repeated = index.repeated[: index.size]
    change = np.ones(index.size, bool)
    change[1:] = repeated[1:] != repeated[:-1]
    change[first_of_row] = True
    run = np.flatnonzero(change)
    run_end = np.append(run[1:], index.size)
    run, run_end = run[repeated[run]], run_end[repeated[run]]
    row = np.searchsorted(first_of_row, run, side="right") - 1
    for i in range(0, len(run), 50_000):
        part = slice(i, i + 50_000)
        found = [pa.array(ids[row[part]]), pa.array(starts[row[part]] + begins[run[part]]), pa.array(starts[row[part]] + stops[run_end[part] - 1])]
        yield pa.RecordBatch.from_arrays([*found, pa.nulls(len(found[0]), pa.int64())], ["id", "start", "end", "fingerprint"])
    reported = np.repeat(np.concatenate(divided), lengths)
    if not reported.any():
        return
    known, places = (np.concatenate(arrays) for arrays in zip(*index.levels))
    known, first = np.unique(known[reported[places]], return_index=True)
    places = places[reported[places]][first]
    for i in range(0, len(known), 50_000):
        place = places[i : i + 50_000]
        row = np.searchsorted(first_of_row, place, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row], mask=repeated[place]), pa.array(starts[row] + begins[place]), pa.array(starts[row] + stops[place]),
             pa.array(known[i : i + 50_000].view(np.int64))], ["id", "start", "end", "fingerprint"])


def remove_repeats(docs: DataFrame, text: str = "text", most_together: int = MOST_TOGETHER, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes``, ``removed`` and ``kept_text``.

    ``removed`` lists the maximal spans (start, end) of UTF-8 bytes that repeat, in order, and ``kept_text`` holds the
    other bytes. Passages repeat from ``length`` bytes on, or from so many whole ``words``. All occurrences of a passage go, in
    one text or in several; matches never go over the end of a text. Repeated rows are copies of each other. A null
    text counts as empty, and columns so named are replaced. ``most_together`` changes how the work is divided,
    not what is found.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "removed", "kept_text")]
    # The other columns travel as one, so that their names can't clash with those used here.
    others = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.lit(None).cast("string")
    rows = docs.select(others.alias("others"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("id", F.xxhash64("others", "text"))  # rows are known by a hash of all they hold

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [[]] * len(batch)
            for i, found, _, _, several in stretches(batch.column(3).to_pylist(), length, words):
                keys[i] = np.concatenate([found, several])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(keys, pa.list_(pa.int64()))], ["id", "hash", "n_bytes", "keys"])

    path = work_dir(spark, "text-keys")
    rows.select("id", F.xxhash64("text"), F.octet_length("text").cast("long"), "text").mapInArrow(
        summarise, "id long, hash long, n_bytes long, keys array<long>").write.parquet(path)
    summary = spark.read.parquet(path).where("size(keys) > 0")
    copies = summary.groupBy("hash", "n_bytes").agg(F.count("*").alias("copies"), F.min(F.struct("id", "keys")).alias("one"))
    keys = copies.select("one.id", F.explode("one.keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("places")).where("places > 1")
    parts = F.struct("key", F.ceil(F.col("places") / most_together).alias("parts"))
    wanted = keys.join(shared, "key").groupBy("id").agg(
        F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("places") > most_together, parts)).alias("divided"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, wanted_keys = batch.column(1).to_pylist(), batch.column(2)
            out = []
            for i, found, begins, stops, _ in stretches(texts, length, words):
                parts = {d["key"]: d["parts"] for d in batch.column(3)[i].as_py()}
                for j in np.flatnonzero(np.isin(found, wanted_keys[i].values.to_numpy())):
                    key, row, start = int(found[j]), batch.column(0)[i].as_py(), int(begins[j])
                    divided = key in parts
                    if divided:  # hashes of whole numbers are the same in every process
                        key = hash((key, hash((row, start)) % parts[key]))
                    out.append((key, row, start, texts[i][start : stops[j]], divided))
                if len(out) > 5_000 or i == len(texts) - 1:
                    yield stretch_rows(out)
                    out = []
            yield stretch_rows(out)

    # Rows that repeat one document whole would meet again here: one of them is enough.
    found = rows.select("id", "text").join(wanted.hint("shuffle_hash"), "id").mapInArrow(
        cut, "key long, id long, start long, bytes binary, divided boolean")
    path = work_dir(spark, "passages")
    found.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: (span for part in whole_keys(batches) for span in repeated_spans(part, length, words)),
        "id long, start long, end long, fingerprint long").write.parquet(path)
    spans = spark.read.parquet(path)
    # Every task reports a fingerprint once, so a list has at most as many entries as there are tasks.
    across = spans.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.count("*").alias("tasks"), F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "start", "end"))).alias("single"))
    across = across.where("tasks > 1").select(F.explode("single").alias("s")).select("s.*")
    spans = spans.where("fingerprint is null").drop("fingerprint").unionByName(across)
    all_gone = summary.join(copies.where("copies > 1").select("hash", "n_bytes"), ["hash", "n_bytes"]).select(
        "id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    removed = spans.unionByName(all_gone).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept_texts, merged = [], []
            for whole_text, row_spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                joined, parts, at = [], [], 0
                for span in row_spans or []:
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(span)
                for span in joined:
                    parts.append(whole_text[at : span["start"]])
                    at = span["end"]
                merged.append(joined)
                kept_texts.append(b"".join([*parts, whole_text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept_texts, pa.binary())],
                ["others", "n_bytes", "removed", "kept_text"])

    judged = rows.join(removed.hint("shuffle_hash"), "id", "left").select("others", "text", "spans")
    schema = judged.select("others", F.lit(0).cast("long").alias("n_bytes"), F.col("spans").alias("removed"), F.col("text").alias("kept_text")).schema
    return judged.mapInArrow(drop, schema).select(*[F.col("others")[c].alias(c) for c in kept], "n_bytes", "removed", "kept_text")


def stretch_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), (), (), ())
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "id", "start", "bytes", "divided"])
