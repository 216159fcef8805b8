"""Versions of a lake, each published whole.

Every build writes its tables to a folder of its own. One row in the lake's table ``published`` then makes
the version visible: readers look up the latest row and open all tables from its folder, so they never see
tables of two builds together. A build that stops before that leaves the version before in place.
Earlier versions stay readable. A folder without that table is a lake by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coinlake.sources.lake import FACTS, overwrite_table, table_exists, table_path, write_fact

PUBLISHED = StructType([StructField("version", LongType()), StructField("folder", StringType())])


def published(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All published versions: version, folder."""
    path = table_path(lake_dir, "published")
    if table_exists(spark, path, PUBLISHED):
        return spark.read.schema(PUBLISHED).parquet(path)
    return spark.createDataFrame([], PUBLISHED)


def version_dir(spark: SparkSession, lake_dir: str, version: int | None = None) -> str:
    """The folder of the latest or the given version; the lake's own folder if none was ever published."""
    rows = published(spark, lake_dir)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    found = rows.orderBy(F.desc("version"), F.desc("folder")).first()
    if found:
        return table_path(lake_dir, found["folder"])
    if version is not None:
        raise ValueError(f"version {version} of {lake_dir} was never published")
    return lake_dir


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], lake_dir: str) -> int:
    """Write all tables, then make them visible at once as the next version; returns its number."""
    version = (published(spark, lake_dir).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"version-{version}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        write = write_fact if name in FACTS else overwrite_table
        write(table, table_path(f"{lake_dir.rstrip('/')}/{folder}", name))
    row = spark.createDataFrame([(version, folder)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(table_path(lake_dir, "published"))  # one file, so one step
    return version
