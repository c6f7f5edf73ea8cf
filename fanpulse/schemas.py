"""Explicit schemas for every input layout and for the canonical posts table.

Reading with a declared schema avoids an inference pass over the input, keeps ids above 2^53
exact (they are never read as doubles), and lets the scan read only the fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USER = _struct(("id", _L), ("screen_name", _S))

RETWEETED = _struct(("id", _L), ("retweet_count", _L), ("favorite_count", _L))

ARCHIVE_POST = _struct(
    ("id", _L),
    ("id_str", _S),
    ("created_at", _S),
    ("text", _S),
    ("user", USER),
    ("in_reply_to_screen_name", _S),
    ("retweet_count", _L),
    ("favorite_count", _L),
    ("reply_count", _L),
    ("quote_count", _L),
    ("lang", _S),
    ("is_quote_status", _B),
    ("retweeted_status", RETWEETED),
)

REQUEST_PARAMETERS = _struct(("maxResults", _L), ("fromDate", _S), ("toDate", _S))

# One stored row per downloaded search page.
ARCHIVE_PAGES = _struct(
    ("page_path", _S),
    ("results", T.ArrayType(ARCHIVE_POST, True)),
    ("request_parameters", REQUEST_PARAMETERS),
)

# A raw archive page file: one JSON object; the downloader spelled the second field in camel case.
ARCHIVE_PAGE_FILE = _struct(
    ("results", T.ArrayType(ARCHIVE_POST, True)),
    ("requestParameters", REQUEST_PARAMETERS),
)

# One element of a timeline page (a raw file is a JSON array of these).
TIMELINE_POST = _struct(
    ("id", _L),
    ("created_at", _L),
    ("text", _S),
    ("user", USER),
    ("in_reply_to_screen_name", _S),
    ("retweet_count", _L),
    ("favorite_count", _L),
    ("retweeted_status", _struct(("id", _L))),
)

TIMELINE_POSTS = T.StructType([T.StructField("source_file", _S, True), *TIMELINE_POST.fields])

ENVELOPE_DATA = _struct(("id", _S), ("author_id", _S), ("created_at", _S), ("text", _S))
ENVELOPE_USER = _struct(("id", _S), ("name", _S), ("username", _S))
MATCHING_RULE = _struct(("id", _L), ("tag", _S))

# One line of a landed capture file.
ENVELOPE = _struct(
    ("data", ENVELOPE_DATA),
    ("includes", _struct(("users", T.ArrayType(ENVELOPE_USER, True)))),
    ("matching_rules", T.ArrayType(MATCHING_RULE, True)),
)

STREAM_ENVELOPES = T.StructType(
    [T.StructField("landed_file", _S, True), T.StructField("line", T.IntegerType(), True), *ENVELOPE.fields]
)

STATUSES = _struct(
    ("status_id", _L),
    ("created_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("screen_name", _S),
    ("lang", _S),
    ("text", _S),
)

# Staged counter extract: every value is text until cast.
METRICS_EXTRACT = _struct(
    ("file_path", _S), ("retweet_count", _S), ("favorite_count", _S), ("reply_count", _S)
)
METRICS_CSV = _struct(("retweet_count", _S), ("favorite_count", _S), ("reply_count", _S))

ACCOUNTS = _struct(("account", _S), ("team", _S), ("sport", _S), ("source_layout", _S))
TAG_RULES = _struct(("rule_id", _L), ("op", _S), ("handle", _S), ("tag", _S))
TEAM_ALIASES = _struct(("alias", _S), ("team", _S))
TRACKED_TERMS = _struct(("term", _S), ("kind", _S))

# The canonical posts table.
POSTS = _struct(
    ("id", _L),
    ("source", _S),
    ("account", _S),
    ("author", _S),
    ("reply_to", _S),
    ("created_at", T.TimestampType()),
    ("text", _S),
    ("retweet_count", _L),
    ("favorite_count", _L),
    ("reply_count", _L),
    ("is_retweet", _B),
    ("tags", T.ArrayType(_S, True)),
)

# As it is stored: in partitions by source, and by the load or micro-batch that wrote the rows.
POSTS_TABLE = T.StructType([*POSTS.fields, T.StructField("batch", _S)])

TABLES = {
    "archive_pages": ARCHIVE_PAGES,
    "timeline_posts": TIMELINE_POSTS,
    "stream_envelopes": STREAM_ENVELOPES,
    "statuses": STATUSES,
    "metrics_extract": METRICS_EXTRACT,
    "accounts": ACCOUNTS,
    "tag_rules": TAG_RULES,
    "team_aliases": TEAM_ALIASES,
    "tracked_terms": TRACKED_TERMS,
}
