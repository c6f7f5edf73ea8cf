"""Mentions of teams and tracked terms in texts, and hashtag counts.

Whole-word matching of a term list is done as an equi-join, not by pairing every text with every
term: a term can only occur where its first word run (letters, digits, underscore) equals a
complete word run of the text. Each text's distinct word runs are narrowed to the terms' keys in
the row (when the key list is of bounded size), exploded and joined to the terms; only those
candidate pairs are checked with an exact regular expression. The join key is a word, so a large
term list shuffles on words, and a small one is broadcast. A term without any word character (an
emoji, say) has its first character as its key, and is looked for among the other characters of a text.
Empty and blank terms match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.functions import WORD_CHAR, hashtags, whitespace_tokens, word_runs
from fanpulse.functions.text import java_literal, whole_word_pattern
from fanpulse.operators.lookups import small_side

NO_TEAM = "no team mention"


def team_token_counts(texts: DataFrame, aliases: DataFrame, text: str = "text") -> DataFrame:
    """Per team, the number of tokens equal to one of its aliases, lower-cased; other tokens count
    for ``no team mention``. Columns: ``team, count``."""
    alias_keys = aliases.select(F.lower("alias").alias("token"), "team").dropDuplicates()
    tokens = texts.select(F.explode(whitespace_tokens(text, lower=True)).alias("token"))
    named = tokens.join(small_side(alias_keys), "token", "left")
    return named.groupBy(F.coalesce("team", F.lit(NO_TEAM)).alias("team")).agg(F.count(F.lit(1)).alias("count"))


def prepare_terms(terms: DataFrame, term: str = "term", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lower-cased terms with their join key (first word run) and exact whole-word pattern."""
    low = F.lower(F.col(term))
    return terms.select(
        F.col(term).alias("_term"),
        *keep,
        F.coalesce(
            F.nullif(F.regexp_extract(low, WORD_CHAR + "+", 0), F.lit("")), F.regexp_extract(low, r"\S", 0)
        ).alias("_word"),
        whole_word_pattern(low).alias("_pattern"),
    ).where(F.col("_word") != "")


# Up to this many distinct term keys are intersected with each text's word runs in the row
# itself, so that only candidate words are exploded; more keys are joined word by word.
INLINE_MAX_KEYS = 300


def term_keys(prepared: DataFrame, max_keys: int | None = None) -> list[str] | None:
    """The distinct join keys of prepared terms, or None if there are more than ``max_keys``
    (by default ``INLINE_MAX_KEYS``)."""
    max_keys = INLINE_MAX_KEYS if max_keys is None else max_keys
    keys = prepared.select("_word").distinct()
    if keys.limit(max_keys + 1).count() > max_keys:
        return None
    return sorted(r[0] for r in keys.collect())


def find_terms(texts: DataFrame, terms: DataFrame, text: str = "text", term: str = "term",
               keep: tuple[str, ...] = (), term_keep: tuple[str, ...] = ()) -> DataFrame:
    """Candidate (text row, term) pairs where the term occurs as a whole word, ignoring case.

    Returns ``keep`` columns of the text row, ``term``, the ``term_keep`` columns and
    ``occurrences``: non-overlapping matches counted left to right (always at least 1). A row
    that names a term twice still gives one pair. With a bounded set of term keys, each text's
    word runs are first intersected with the keys, so a long text is not copied once per word.
    """
    prepared = prepare_terms(terms, term, term_keep)
    low = F.lower(F.col(text))
    keys = term_keys(prepared)
    candidates = word_runs(low)
    if prepared.where(~F.col("_word").rlike(WORD_CHAR)).limit(1).count():
        candidates = F.array_union(candidates, F.regexp_extract_all(low, F.lit(r"[^\s\p{L}\p{N}_]"), 0))
    if keys is not None:
        candidates = F.array_intersect(candidates, F.array(*[F.lit(k) for k in keys]).cast("array<string>"))
    words = texts.select(*keep, low.alias("_low"), F.explode(candidates).alias("_word"))
    pairs = words.join(small_side(prepared), "_word", "inner")
    counted = pairs.withColumn("occurrences", F.regexp_count("_low", "_pattern"))
    return counted.where(F.col("occurrences") > 0).select(
        *keep, F.col("_term").alias(term), *term_keep, "occurrences"
    )


def team_phrase_counts(texts: DataFrame, aliases: DataFrame, text: str = "text") -> DataFrame:
    """Per team, whole-word occurrences of all its aliases, phrases included, over all texts."""
    found = find_terms(texts, aliases.select("alias", "team"), text=text, term="alias", term_keep=("team",))
    return found.groupBy("team").agg(F.sum("occurrences").alias("count"))


def term_pattern(terms: list[str]) -> str:
    """One Java pattern matching any of ``terms`` (lower-cased) as a whole word."""
    alts = "|".join(java_literal(t.lower()) for t in sorted(set(terms), key=lambda s: (-len(s), s)))
    return r"(?<![\p{L}\p{N}_])(?:" + alts + r")(?![\p{L}\p{N}_])"


def names_any_term(text_col: str, terms: list[str]) -> F.Column:
    """True when the text contains any of ``terms`` as a whole word, ignoring case. Blank terms match nothing, so
    without any other one no text does."""
    terms = [t for t in terms if t.strip()]
    if not terms:
        return F.lit(False)
    return F.lower(F.col(text_col)).rlike(term_pattern(terms))


def hashtag_counts(df: DataFrame, by: tuple[str, ...], text: str = "text") -> DataFrame:
    """Occurrences of each hashtag per ``by`` group (partial counts are combined before the
    shuffle, so a hot hashtag does not pile up in one task)."""
    tags = df.select(*by, F.explode(hashtags(text)).alias("hashtag"))
    return tags.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("count"))
