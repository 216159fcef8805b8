"""coinlake: a Spark-native lake of coin prices and search interest.

Landed API responses and CSV rows go in; a typed, de-duplicated and quality-checked
Parquet star schema (price and interest facts, coin and time dimensions) comes out,
together with the reports, collection plans and joins that research users run on it.

Sub-packages:

* ``sources``   - readers and writers: landed tables, CSV files, JSON responses, lake tables
* ``functions`` - column expressions: parsing, casting, calendar parts, epoch math
* ``operators`` - DataFrame -> DataFrame building blocks: model, gates, joins, reports
* ``plans``     - whole jobs that take a data folder and return a result
* ``streaming`` - Structured Streaming ingest and joins that survive restarts
"""

__version__ = "0.1.0"
