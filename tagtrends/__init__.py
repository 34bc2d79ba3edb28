"""Regional hashtag trend analytics on Spark.

The package turns a feed of short posts into per-region hashtag rankings
and a map report.  Every job is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so one plan serves all regions and the same
transformations run in batch and in Structured Streaming.

Sub-packages:

* ``functions`` - Column builders: the three hashtag cleaners, keyword
  matching, severity classes.
* ``sources``   - readers for posts, feed messages, relay lines, the region
  list, map files, case reports and stored window counts.
* ``operators`` - filters, region assignment, counting, ranking, case
  totals and example search.
* ``plans``     - end-to-end jobs: regional sub-topics, the regional report,
  batch top ten of a text corpus.
* ``streaming`` - windowed and running counts, de-duplication, snapshots and
  report refresh over Structured Streaming.
* ``sinks``     - JSON, CSV-line, GeoJSON and partitioned-table writers and
  atomic publication.
"""

from tagtrends.config import DEFAULT_RULES, CleanerRules

__all__ = ["DEFAULT_RULES", "CleanerRules"]
