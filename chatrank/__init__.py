"""chatrank: community analytics on Spark.

Turns chat activity logs (messages, member counts, ratings, settings and the
raw update feed) into flood-filtered message tables, current dimension
tables, per-region group leaderboards, per-group and global user rankings,
week-over-week digests and maintenance worklists.

Layout:

- ``sources``   typed scans of stored tables and feeds, snapshot and outbox sinks
- ``functions`` column expressions shared by the operators (periods, ranking,
                rounding, text and language helpers)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs that read a table folder and run the operators
- ``streaming`` Structured Streaming forms of the stateful operators
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
