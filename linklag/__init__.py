"""linklag: wiki page, link and category analytics on Spark.

The library loads MediaWiki dump tables (page, pagelinks, category,
categorylinks), finds the pages that lag furthest behind the pages they link
to, reports the most outdated page of the largest categories, audits the
tables for data-quality problems, parses landed SQL dump files, and keeps the
loaded tables current with an incremental refresh, in batch or as a stream.

Every job is a DataFrame plan; see README.md for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
