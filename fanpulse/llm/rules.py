"""Rejection rules whose cutoffs are proven on labelled documents.

Texts are measured by plain counts. A rule rejects a text whose measure exceeds a cutoff. Labelled good
documents show how often each cutoff of a grid would reject a good one. In each stratum a rule gets the
strictest cutoff for which the exact binomial tail proves that at most its part of the allowed share of
good documents is rejected; the confidence is split evenly over all strata, rules and cutoffs tested.
Where the labels prove no cutoff, the rule rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.session import work_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: Measures of a text that rules compare with a cutoff, each a share of the text.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs of anything but ASCII white space. ``n_lines`` counts lines with a word, and
    ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words that lie in a window of
    eight words found more than once in the text. A null text counts as empty; columns so named are replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *made)]
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*kept, F.filter(F.split(whole, SPACES), lambda w: w != "").alias("_words"),
                        F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
                        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    hashed = split.select(
        *kept, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    in_window = ", ".join(f"get(_hashes, i + {k})" for k in range(WINDOW))
    windows = hashed.withColumn("_windows", F.expr(
        f"transform(slice(_hashes, 1, greatest(size(_hashes) - {WINDOW - 1}, 0)), (h, i) -> xxhash64({in_window}))"))
    # Most texts repeat no window: only the others are sorted to find where the equal ones stand.
    in_order = windows.withColumn("_sorted", F.expr("""
        if(size(array_distinct(_windows)) < size(_windows),
           sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))), array())
    """))
    repeated = in_order.withColumn("_at", F.expr("""
        sort_array(filter(transform(_sorted, (w, k) ->
            if(w.h = get(_sorted, k - 1).h or w.h = get(_sorted, k + 1).h, w.i, null)), i -> i is not null))
    """))
    return repeated.select(
        *kept, *made[:-1],
        F.expr(f"""
            aggregate(_at, struct(0L as n, -{WINDOW} as last),
                (a, i) -> struct(a.n + least({WINDOW}, i - a.last) as n, i as last), a -> a.n)
        """).alias(made[-1]))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, carried up from n + 10, where its error is below 1e-12."""
    x = n + 10.0
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return series - sum((F.log(n + float(k)) for k in range(1, 11)), F.lit(0.0))


def binomial_tail(rejected: Column, good: Column, share: float) -> Column:
    """Probability of at most ``rejected`` of ``good`` documents if each is rejected with chance ``share``.

    The terms are added from the largest down, as long as they matter to a double. Exact where
    ``rejected`` is below the expected number; above it, 1 is returned, which proves nothing.
    """
    n, k = good.cast("double"), rejected.cast("double")
    last = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                 + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    steps = F.least(rejected, (40 * F.sqrt(n * share) + 50).cast("long"))
    terms = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - share) / share)).alias("term"),
            (a["sum"] + a["term"] * (k - i) / (n - k + i + 1) * ((1 - share) / share)).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * share, last * terms).otherwise(1.0)


def prove_cutoffs(measured: DataFrame, good: DataFrame, key: str, stratum: str, allowed: float = 0.02,
                  doubt: float = 0.05) -> DataFrame:
    """The strictest proven cutoff per stratum and rule, one column per rule; null where there is none.

    ``good`` holds the keys of documents known to be good. With probability 1 - ``doubt`` over the choice of
    labelled documents, no stratum loses more than ``allowed`` of its good ones to all rules together.
    """
    tests = len(MEASURES) * len(CUTOFFS)
    known = measured.join(good.select(key).distinct(), key, "left_semi")
    counts = known.groupBy(stratum).agg(F.count("*").alias("_good"), F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(c).alias("cutoff"), F.count_if(F.expr(f"{m} > {c}")).alias("rejected"))
        for name, m in MEASURES.items() for c in CUTOFFS]).alias("_tests"))
    strata = counts.agg(F.count("*").alias("_strata"), F.collect_list(F.struct(F.col(stratum).alias("_stratum"), "_good", "_tests")).alias("_rows"))
    each = strata.select("_strata", F.inline("_rows")).select("_strata", "_stratum", "_good", F.inline("_tests"))
    proven = each.where(binomial_tail(F.col("rejected"), F.col("_good"), allowed / len(MEASURES)) <= F.lit(doubt / tests) / F.col("_strata"))
    return proven.groupBy("_stratum").agg(*[
        F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"_max_{name}") for name in MEASURES])


def apply_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
                label: str = "quality", least_words: int = 20, most_repeated_percent: int = 30) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    Texts of under ``least_words`` words, or with over ``most_repeated_percent`` % repeated words, fail without
    further proof. The cutoffs for the others are learned from documents with ``label`` 1 that pass this
    base. A null stratum is a stratum of its own; repeated rows are judged alike. The measures are written to
    the shared work folder once, since the cutoffs need those of all labelled documents first.
    """
    spark = docs.sparkSession
    measured = measure(docs.select(F.col(key), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"), F.col(text).alias("text")))
    measured = measured.withColumn("base_failed", F.expr(
        f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated_percent} * n_words"))
    path = work_dir(spark, "text-measures")
    measured.write.parquet(path)
    measured = spark.read.parquet(path)
    cutoffs = prove_cutoffs(measured.where("not base_failed"), labels.where(F.col(label) == 1), key, "_stratum")
    within = F.lit(True)
    for name, m in MEASURES.items():
        within = within & F.coalesce(F.expr(m) <= F.col(f"_max_{name}"), F.lit(True))
    judged = measured.join(cutoffs, "_stratum", "left").withColumn("kept", ~F.col("base_failed") & within)
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
