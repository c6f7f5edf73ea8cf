"""Column functions against plain Python statements of the same rules, on generated values
(separators, Unicode spaces, signs, huge numbers, odd paths)."""

from __future__ import annotations

import calendar
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from fanpulse.sources.archive import page_layout

SEPARATORS = " \t\n\r\f\x0b"
TEXT = st.text(alphabet=st.sampled_from(list("ab#!_É") + list(SEPARATORS) + [" ", " ", "İ"]), max_size=12)
FEW = settings(max_examples=4, deadline=None)


def py_tokens(text: str) -> list[str]:
    t = text.lower()
    stripped = t.rstrip(SEPARATORS)
    if t and not stripped:
        return []
    return re.split("[" + re.escape(SEPARATORS) + "]", stripped)


def py_half_up(num: int, den: int) -> float | None:
    if den <= 0:
        return None
    q = Fraction(abs(num), den) * 100
    units = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (units if num >= 0 else -units) / 100


def py_int(s: str | None, bits: int) -> int | None:
    if s is None:
        return None
    m = re.fullmatch(r"[" + re.escape(SEPARATORS) + r"]*([+-]?[0-9]+)[" + re.escape(SEPARATORS) + r"]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


NUMBERS = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.tuples(st.sampled_from(["", " ", "\t", "+", "-", "--"]), st.integers(0, 2**40), st.sampled_from(["", " ", ".5", "e3", ",1"]))
    .map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
    st.sampled_from(["", "x", "NaN", "retweet_count", " 7 ", " 7"]),
    st.none(),
)


MONTHS = [calendar.month_abbr[m] for m in range(1, 13)] + [calendar.month_name[m] for m in range(1, 13)]
SEGMENT = st.sampled_from(["Comets", "Grey Owls", "x-y", "PerYear", "2020", "20201", "Mar", "march", "MAR", "", "a.json"])
PATHS = st.one_of(
    st.tuples(SEGMENT, st.sampled_from(["2019", "2020", "PerYear", "20"]), st.sampled_from(MONTHS + ["Mars", "mar"]), SEGMENT)
    .map(lambda t: f"{t[0]}-Posts-Data/{t[1]}/{t[2]}/{t[3]}"),
    st.lists(SEGMENT, min_size=1, max_size=5).map("/".join),
)


def py_layout(path: str) -> tuple[str | None, str | None]:
    account = path.split("-Posts-Data", 1)[0] if re.search(r"-Posts-Data(/|$)", path) else None
    m = re.fullmatch(r"(.*)-Posts-Data/([0-9]{4})/([^/]+)/([^/]+)", path)
    if not m or m.group(3) not in MONTHS:
        return account, None
    month = MONTHS.index(m.group(3)) % 12 + 1
    return account, f"{m.group(2)}-{month:02d}"


@FEW
@given(st.lists(PATHS, min_size=1, max_size=60))
def test_page_layout(spark, paths):
    df = page_layout(spark.createDataFrame([(p,) for p in paths], "page_path string"))
    got = [(r["account"], r["period"], r["is_copy"]) for r in df.collect()]
    want = [(*py_layout(p), py_layout(p)[1] is None) for p in paths]
    assert got == want


WORDS = st.sampled_from(["grey", "owls", "Grey Owls", "@Comets", "comets", "cometsFC", "_x", "owls2", "Ö"])
GLUE = st.sampled_from([" ", "", "!", "  ", "\n", "_", "#", "é"])
PHRASES = st.lists(st.tuples(WORDS, GLUE), max_size=8).map(lambda parts: "".join(w + g for w, g in parts))


@FEW
@given(st.lists(PHRASES, min_size=1, max_size=40))
def test_whole_word_matching(spark, texts):
    from fanpulse.operators.mentions import find_terms
    from tests.test_mentions import occurrences

    terms = ["Grey Owls", "owls", "@Comets", "Comets", "cometsfc", "ö"]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = find_terms(spark.createDataFrame(rows, "i long, text string"),
                       spark.createDataFrame([(t,) for t in terms], "term string"), keep=("i",))
    got = sorted((r["i"], r["term"], r["occurrences"]) for r in found.collect())
    want = sorted((i, term, occurrences(t, term)) for i, t in rows for term in terms if occurrences(t, term))
    assert got == want


DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
ARCHIVE_TIMES = st.one_of(
    st.builds(
        lambda d, m, day, h, mi, s, off, y: f"{d} {m} {day:02d} {h:02d}:{mi:02d}:{s:02d} {off} {y}",
        st.sampled_from(DAYS + ["Xyz"]), st.sampled_from([calendar.month_abbr[i] for i in range(1, 13)] + ["Foo"]),
        st.integers(1, 31), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
        st.sampled_from(["+0000", "+0100"]), st.integers(2018, 2021),
    ),
    st.sampled_from(["", "Sun Mar 01 12:00:00 +0000", "2020-03-01T12:00:00Z"]),
)


def py_archive_time(s: str):
    import datetime as dt

    try:
        return dt.datetime.strptime(s, "%a %b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


@FEW
@given(st.lists(ARCHIVE_TIMES, min_size=1, max_size=60))
def test_archive_times_parse_like_strptime(spark, values):
    from fanpulse.functions import archive_time

    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(archive_time("v")).collect()]
    assert got == [py_archive_time(v) for v in values]
