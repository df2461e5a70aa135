"""lakemart: a Spark-native film lake.

Raw credit lines and film records are landed in dated folders, cleaned into
typed trusted datasets, modelled as a star schema with dense surrogate keys,
and served through a reporting view and grouped reports.  Every step is a
plain DataFrame transformation, so Catalyst plans it and it scales with the
cluster.

Layout:

* ``functions``  column expressions (null marker, number parsing, recodes)
* ``operators``  reusable DataFrame operators (keep-first dedup, dense ids,
  key lookups, exact means, top-k, graph traversal, version history)
* ``sources``    readers, writers, catalog registration and dated landing
* ``plans``      the film jobs and reports built from the operators
* ``streaming``  Structured Streaming variants of the ingest jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
