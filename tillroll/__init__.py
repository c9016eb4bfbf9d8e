"""tillroll: retail, catalogue and web-log analytics written on Spark DataFrames.

The package turns raw point-of-sale register logs into a star-schema sales
fact, loads tables through quality gates, maintains partitioned tables,
converts file formats, reports on sales, ratings, tags and web traffic,
processes the same feeds as Structured Streaming jobs, and fits basic
regression, clustering and classification models with MLlib.

Sub-packages:

* ``sources``   - readers and writers at the edges (text, CSV, JSON, Parquet, JDBC, Kafka).
* ``functions`` - column expressions (log field parsing, ids, bands, tokenizers).
* ``operators`` - reusable relational building blocks (joins, ranking, quality checks,
  table rewrites, consecutive ids).
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
