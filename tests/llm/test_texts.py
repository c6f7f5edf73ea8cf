"""Token counts, packing, rules, classifiers and duplicates against the libraries and brute force."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanpulse.llm import language, neardup, quality, repeats
from fanpulse.llm.mixing import interleave
from fanpulse.llm.neardup import near_duplicates
from fanpulse.llm.packing import OpenSequences, default_tokenizer, pack
from fanpulse.llm.repeats import LENGTH, remove_repeats
from fanpulse.llm.rules import apply_rules, binomial_tail, measure
from fanpulse.llm.tokencount import count_tokens, default_model


@pytest.fixture()
def docs(spark, sf0001, odd_docs):
    """Stored documents and odd ones together."""
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    return stored.unionByName(odd_docs.select((-1 - F.col("doc_id")).alias("doc_id"), "text"))


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = dict(docs.collect())
    got = {r["doc_id"]: (r["n_tokens"], r["n_bytes"]) for r in count_tokens(docs).collect()}
    assert got == {i: (len(processor.encode(t or "")), len((t or "").encode())) for i, t in texts.items()}


def test_packing_round_trips_and_fills(docs):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer())
    pieces = pack(docs.coalesce(1), size=512).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] * 4 == len(ids[p["doc_id"]]) and p["length"] * 4 == len(p["ids"])
        ids[p["doc_id"]] += p["ids"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in docs.collect():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[i], "<u4").tolist() == want, text
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(len(v) // 4 for v in ids.values())
    assert len(sequences) <= 1.05 * total / 512 + 1
    short = {p["doc_id"] for p in pieces if len(ids[p["doc_id"]]) <= 4 * 512}
    assert all(n == 1 for i, n in Counter(p["doc_id"] for p in pieces).items() if i in short)


def test_places_are_those_of_a_plain_best_fit():
    bins, spaces, ends = OpenSequences(100, 5), [], defaultdict(int)
    for length in np.random.default_rng(9).integers(1, 101, 3000).tolist():
        sequence, offset = bins.place(length)
        assert offset == ends[sequence]
        ends[sequence] += length
        free = min((s for s in spaces if s >= length), default=100)
        assert offset == 100 - free
        if free < 100:
            spaces.remove(free)
        if free > length:
            if len(spaces) == 5:  # the fullest is closed
                spaces.remove(min(spaces))
            spaces.append(free - length)


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(docs):
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in measure(docs).collect()}
    assert got == {i: measured(t) for i, t in docs.collect()}


def test_binomial_tail_is_exact(spark):
    cases = [(3, 1000), (0, 500), (7, 1000), (0, 1)]
    rows = spark.createDataFrame(cases, "k long, n long").select(binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()
    for (k, n), row in zip(cases, rows):
        assert row[0] == pytest.approx(sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_rules_reject_symbols_but_hardly_any_good_text(spark):
    # Made-up texts: good ones are plain, poor ones are full of symbols.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(
            F.hex(F.xxhash64("id", i)), F.when(F.col("id") % 4 == 0, "$$%%").otherwise(""))), " ").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in kept) and len(kept) == 4000


def test_rules_keep_what_a_plain_search_of_cutoffs_keeps(spark):
    # Made-up texts in two languages: some with symbols, repeated lines or repeated words; few labels in one language.
    draw, rows = np.random.default_rng(12), []
    for i in range(3000):
        words = [f"w{x}" for x in draw.integers(0, 10**6, 40)]
        if i % 5 == 0:
            words[: i % 9] = ["$%"] * (i % 9)
        lines = [" ".join(words[k : k + 4]) for k in range(0, 40, 4)]
        if i % 7 == 0:
            lines[: i % 4] = ["again"] * (i % 4)
        if i % 11 == 0:
            lines += lines[-3:]
        rows.append((i, "\n".join(lines), "en" if i % 10 else "fr", int(i % 5 > 0 and i % 7 > 0 or i % 100 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    shares, base = {}, {}
    for i, text, *_ in rows:
        n, chars, symbols, dup_lines, repeated = measured(text)
        shares[i] = symbols / max(chars, 1), repeated / max(n, 1), dup_lines / len(text.split("\n"))
        base[i] = n < 20 or 100 * repeated > 30 * n
    cutoffs = [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5]
    most = {}
    for lang in ("en", "fr"):
        good = [shares[i] for i, _, of, quality in rows if of == lang and quality and not base[i]]
        for rule in range(3):
            for cutoff in reversed(cutoffs):
                k, n, p = sum(s[rule] > cutoff for s in good), len(good), 0.02 / 3
                if k < n * p and sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)) <= 0.05 / (3 * len(cutoffs) * 2):
                    most[lang, rule] = cutoff
    want = {i: not base[i] and all(shares[i][r] <= most.get((lang, r), 1e9) for r in range(3)) for i, _, lang, _ in rows}
    assert 0 < sum(want.values()) < len(rows) and any(lang == "en" for lang, _ in most)
    assert {r["doc_id"]: r["kept"] for r in apply_rules(docs.drop("quality"), docs.select("doc_id", "quality")).collect()} == want


def test_classifiers_learn_what_they_have_not_seen(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where(~language.is_held_out()))
    held = language.identify(docs.where(language.is_held_out()), model)
    assert held.where("lang_pred = lang").count() >= 0.95 * held.where("lang is not null").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    weights = quality.train(docs, labels.where(~language.is_held_out()))
    scored = quality.score(docs, weights).join(labels.where(language.is_held_out()), "doc_id").select("score", "quality").collect()
    assert sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in scored) >= 0.9 * len(scored)


def test_odd_rows_have_defined_results(spark, odd_docs):
    letters = odd_docs.withColumn("text", F.coalesce("text", F.lit("")))
    model = language.train(odd_docs)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd_docs, model).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4 and found[5][0] == "en"
    weights = quality.train(letters, letters.select("doc_id", F.lit(1).alias("quality")))
    scores = {r["doc_id"]: r["score"] for r in quality.score(odd_docs, weights).collect()}
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    empty = odd_docs.limit(0)
    assert count_tokens(empty).count() == pack(empty).count() == remove_repeats(empty).count() == near_duplicates(empty).count() == 0
    assert language.identify(empty, model).count() == interleave(empty, {}).count() == measure(empty).count() == 0


@pytest.mark.parametrize("most_together", [10_000, 1])
def test_repeats_equal_brute_force(spark, docs, most_together):
    # Small partitions would be joined, and a divided passage would meet in one task after all.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    docs = docs.withColumn("text", F.when(F.length("text") < 30_000, F.col("text")).otherwise(F.substring("text", 1, 30_000)))
    texts = {i: (t or "").encode() for i, t in docs.collect()}
    seen = Counter(t[i : i + LENGTH] for t in texts.values() for i in range(len(t) - LENGTH + 1))
    rows = remove_repeats(docs, most_together=most_together).collect()
    spark.conf.set(setting, before)
    for row in rows:
        text, gone = texts[row["doc_id"]], set()
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        assert bytes(row["kept_text"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s["end"] - s["start"] for s in row["removed"]) == len(gone) and row["n_bytes"] == len(text)


@pytest.mark.parametrize("most_together", [10_000, 1])
def test_repeated_runs_of_words_equal_brute_force(spark, monkeypatch, most_together):
    # Made-up texts over few words, some of them with pieces of others; every key has an index of its own.
    monkeypatch.setattr(repeats, "INDEX_BYTES", 1)
    draw = np.random.default_rng(8)
    texts = [list(draw.choice(["a", "bb", "ccc", "dé", "e"], n)) for n in draw.integers(0, 60, 80)]
    for i in range(20):
        texts[i] += texts[i + 20][3:40]
    texts = {i: draw.choice([" ", "\n", " \t "]).join(t) + " " for i, t in enumerate(texts)}
    places = {i: [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", t.encode())] for i, t in texts.items()}
    words = {i: [texts[i].encode()[a:b] for a, b in places[i]] for i in texts}
    seen = Counter(tuple(w[k : k + 9]) for w in words.values() for k in range(len(w) - 8))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], "_id long, text string, _text string, id string")
    for row in remove_repeats(docs, length=9, words=True, most_together=most_together).collect():
        i, gone = row["_id"], set()
        for k in range(len(words[i]) - 8):
            if seen[tuple(words[i][k : k + 9])] > 1:
                gone.update(range(places[i][k][0], places[i][k + 8][1]))
        assert bytes(row["kept_text"]) == bytes(b for k, b in enumerate(texts[i].encode()) if k not in gone)
        assert (row["_text"], row["id"]) == ("x", "y")


def test_near_duplicates_equal_an_exact_join(docs):
    sets = {}
    for i, t in docs.collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_pairs_inside_a_large_family_are_found(spark, monkeypatch):
    # Made-up pages of one template: 78 % alike, and 90 % within each pair.
    monkeypatch.setattr(neardup, "MOST_COMPARED", 4)
    monkeypatch.setattr(neardup, "SHARED", 1)
    pages = []
    for i in range(200):
        words = [f"w{k}" for k in range(400)]
        for k in range(10):
            words[20 + 40 * k] = f"pair{i // 2}" if k < 6 else f"page{i}"
        pages.append((i, " ".join(words)))
    rows = near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(200)}


def test_one_large_family_meets_outsiders_only(spark, monkeypatch):
    # Made-up pages that are all linked, and one that isn't yet, though it is as similar.
    monkeypatch.setattr(neardup, "MOST_COMPARED", 20)
    rows = {}
    for n in (100, 200, 400):
        docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(40)) + (f" page{i}" if i else " another page")) for i in range(n)], "id long, text string")
        linked = spark.createDataFrame([(i, 1) for i in range(2, n)], "node long, component long")
        places = neardup.exact_places(docs, linked, 85).collect()
        rows[n] = len(places)
        met = defaultdict(set)
        for r in places:
            met[r["node"], r["piece"]].add(r["id"])
        assert set(range(1, n)) == set().union(*(m for m in met.values() if 0 in m)) - {0}
    assert rows[200] <= 2.2 * rows[100] and rows[400] <= 2.2 * rows[200]


def test_a_row_without_a_key_leaves_its_copies_linked(spark):
    copies = spark.createDataFrame([(i, "one text that several rows have") for i in (None, 3, 2)], "doc_id long, text string")
    rows = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates(copies).collect()}
    assert rows == {None: (None, True), 3: (2, False), 2: (2, True)}


def test_columns_named_like_those_of_the_mix_are_kept(spark):
    docs = spark.createDataFrame([(i, "a", 7 * i, "x", -1) for i in range(5)], "doc_id long, source string, _number long, _first string, mix_position long")
    rows = interleave(docs, {}).collect()
    assert {(r["doc_id"], r["_number"], r["_first"]) for r in rows} == {(i, 7 * i, "x") for i in range(5)} and all(r["mix_position"] >= 0 for r in rows)


def test_without_a_known_language_all_is_undetermined(spark, odd_docs):
    unknown = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    for docs in (unknown, odd_docs.limit(0)):
        found = language.identify(docs, language.train(docs)).collect()
        assert len(found) == docs.count() and all((r["lang_pred"], r["score"], r["ambiguous"]) == ("und", 0.0, False) for r in found)


def test_very_many_languages_share_the_texts_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_TEXTS", 60)
    # Made-up languages, each with letters of its own.
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.concat(F.lit("l"), F.col("id") % 20).alias("lang"), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(30)), lambda k: F.substring(F.md5(F.concat((F.col("id") % 20).cast("string"), (k % 9).cast("string"))), 1, 6)), " ").alias("text"))
    found = language.identify(docs, language.train(docs))
    assert found.where("lang_pred = lang").count() >= 1190


def test_mix_equals_a_plain_schedule(spark):
    # Made-up sources with 7, 3 and 2 blocks of one document and shares of 3, 1 and 2: two run out before the first.
    left, shares = {"a": 7, "b": 3, "c": 2}, {"a": 3, "b": 1, "c": 2}
    docs = spark.createDataFrame([(i, s) for s, n in left.items() for i in range(n)], "doc_id long, source string")
    got = [r["source"] for r in interleave(docs, shares, block_docs=1).orderBy("mix_position").collect()]
    want = []
    while any(left.values()):  # a cycle: the released block that is due first takes each place
        need = {s: min(shares[s], left[s]) for s in left}
        length, done = sum(need.values()), dict.fromkeys(left, 0)
        for place in range(length):
            released = [(-(-(done[s] + 1) * length // need[s]), s) for s in left if done[s] < need[s] and done[s] * length // need[s] <= place]
            chosen = min(released)[1]
            done[chosen] += 1
            want.append(chosen)
        left = {s: left[s] - need[s] for s in left}
    assert got == want


def test_language_is_the_codeword_of_least_loss():
    draw = np.random.default_rng(4)
    codes = language.codewords(5)
    model = language.LanguageModel(list("abcde"), codes, draw.normal(size=(language.FEATURES, codes.shape[1])), draw.normal(size=codes.shape[1]))
    x = draw.normal(size=(20, language.FEATURES)) / 64
    best, share = model.predict(x)
    for row, found, s in zip(x, best, share):
        losses = [sum(np.log1p(np.exp(-bit * (row @ w + b))) for bit, w, b in zip(code, model.weights.T, model.bias)) for code in codes]
        assert found == int(np.argmin(losses)) and s == pytest.approx(np.exp(-min(losses)) / np.exp(-np.array(losses)).sum())


def test_quality_scores_equal_a_plain_dot_product(spark, odd_docs):
    weights = np.random.default_rng(6).normal(size=quality.SLOTS + 1)
    scores = {r["doc_id"]: r["score"] for r in quality.score(odd_docs, weights).collect()}
    for r in odd_docs.collect():
        slots = quality.n_grams([(r["text"] or "").encode()])[0].tolist()
        margin = quality.SCALE * sum(weights[s] for s in slots) / max(1, len(slots)) + weights[-1]
        assert scores[r["doc_id"]] == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-3)


def test_mix_keeps_every_source_within_a_block(spark):
    # Sources of very different size, one without a name.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").alias("source"))
    rows = interleave(docs, {"big": 3, "mid": 2}, block_docs=10).orderBy("mix_position").collect()
    assert len({r["doc_id"] for r in rows}) == len({r["mix_position"] for r in rows}) == 6000
    blocks = [r["source"] for r in rows[::10]]
    shares = {"big": 3 / 6, "mid": 2 / 6, None: 1 / 6}
    for place in range(1, 360):  # until the first source runs out
        for source, share in shares.items():
            assert abs(blocks[:place].count(source) - share * place) < 1


def test_checksums_match_zlib(docs):
    rows = pack(docs).select("ids", F.crc32("ids").alias("crc")).collect()
    assert all(zlib.crc32(r["ids"]) == r["crc"] for r in rows)
