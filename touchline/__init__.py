"""touchline: league and fantasy-football analytics on Spark.

Raw loads of a fantasy-football feed (one nested bootstrap document and one
fixture list per load, for many leagues and editions) are de-duplicated into
staging tables, turned into marts (results, goal totals, standings, gameweek
summaries, team of the week, transfer and injury reports, the player-by-fixture
fact) and served through parameterised leaderboard queries.  Every keyed
operation is scoped by ``(league_id, edition)`` so one job handles any number
of competitions and seasons.

Sub-packages:

* ``functions`` - column expressions and window helpers (season labels,
  surrogate keys, outcomes, title case, first-row-per-key).
* ``sources`` - raw table access, landed-file ingest, sinks and incremental
  reads.
* ``operators`` - staging tables, marts, serving queries, quality checks and
  history.
* ``plans`` - whole jobs over a folder of raw tables, one per named query.
* ``streaming`` - Structured Streaming versions of the ingest and fixture jobs.
"""

SCOPE = ("league_id", "edition")

__all__ = ["SCOPE"]
