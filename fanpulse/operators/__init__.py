"""``DataFrame -> DataFrame`` operators. None of them collects data, prints or creates a session.

- ``posts``: the three record layouts decoded into canonical posts;
- ``filters``, ``labels``: row filters and constant labels;
- ``engagement``, ``trends``: engagement aggregates, before/after, projections;
- ``ranking``: top-k per group, leaderboards, cursor paging;
- ``tagging``, ``mentions``: capture-rule tags, team and term mentions, hashtag counts;
- ``metrics``: strict typing and quarantine of the staged extract;
- ``dedupe``, ``approx``, ``lookups``: copies, sketches, size-checked lookup joins.
"""
