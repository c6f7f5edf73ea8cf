"""fanpulse: fan-engagement analytics for team accounts on a social network, on Spark.

Raw captures come in three record layouts (archive search pages, timeline exports and a live
rule-matched capture), plus a keyword-filtered status feed and a staged CSV extract of counters.
The package turns them into engagement reports, rankings, tag and mention counts, before/after
comparisons, projections and live streaming counts.

Layout:

- ``functions``: column expressions (time decoding, strict casts, tokens, hashtags, rounding).
- ``sources``: readers for the stored tables and the raw file layouts, all with explicit schemas.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (filters, aggregates, rankings, tagging).
- ``sinks``: writers for extracts, reports and exports.
- ``streaming``: Structured Streaming readers, stateful queries and a replay runner.
- ``plans``: end-to-end jobs taking ``(spark, tables_dir)`` and returning a DataFrame; any of them
  runs from the command line with ``python -m fanpulse <job> <tables_dir> <out_dir>``.
"""

__version__ = "0.1.0"
