"""Reading and writing lake tables as Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from coinlake import schemas
from coinlake.session import cut_lineage


def table_path(lake_dir: str, table: str) -> str:
    return f"{lake_dir.rstrip('/')}/{table}"


# Facts are stored in one folder for each UTC date. Builds, loads, repairs and streams share a table, and a
# column tells which micro-batch of a stream wrote a row. Rows from builds and loads have batch -1 or none.
DATE, BATCH, LOADED = "recorded_date", "_batch", -1
FACTS = ("coin_metrics", "google_trends")
# A date with more files than this is worth merging.
MOST_FILES = 8


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table with the columns of ``schema`` alone, without those of its folders."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """A table of one lake folder, read with its declared schema."""
    return read_stored(spark, table_path(lake_dir, table), schemas.LAKE_TABLES[table])


def table_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a table has been written to ``path``."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def write_fact(df: DataFrame, path: str, mode: str = "overwrite", batch: int = LOADED) -> None:
    """Replace a whole fact table, or with mode ``append`` add rows to it."""
    rows = df.withColumn(DATE, F.to_date("recorded_at")).withColumn(BATCH, F.lit(batch).cast("int"))
    rows = rows.repartitionByRange(DATE, "coin_id", "recorded_at")
    rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(DATE).parquet(path)


def with_batches(schema: StructType) -> StructType:
    """A fact's columns as stored, with those of its bookkeeping."""
    return StructType([*schema.fields, StructField(BATCH, IntegerType()), StructField(DATE, DateType())])


def on_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Stored rows on the given dates. Only these folders are read; a calendar's worth of dates reaches the driver."""
    wanted = [r[0] for r in dates.distinct().collect()]
    keep = F.col(DATE).isin([d for d in wanted if d is not None])
    return rows.where(keep | F.col(DATE).isNull() if None in wanted else keep)


def merge_small_files(spark: SparkSession, path: str, schema: StructType, most_files: int = MOST_FILES) -> int:
    """Rewrite every date that loads and streams have left in many files; returns the number of such dates.

    Rows stay as they are, with their batches, so a stream can still replay its last batch.
    """
    stored = spark.read.schema(with_batches(schema)).parquet(path)
    files = stored.select(DATE, F.col("_metadata.file_path").alias("file")).distinct().groupBy(DATE).count()
    dates = files.where(F.col("count") > most_files).select(DATE)
    rows = on_dates(stored, dates)
    merged = rows.select(DATE).distinct().count()
    if merged:
        write_date_partitions(cut_lineage(rows, "merged"), path)
    return merged


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def with_recorded_date(df: DataFrame) -> DataFrame:
    """Add the UTC calendar date of ``recorded_at`` as ``recorded_date``."""
    return df.withColumn("recorded_date", F.to_date("recorded_at"))


def write_date_partitions(df: DataFrame, path: str) -> None:
    """Store rows partitioned by ``recorded_date``, replacing only the dates present.

    Dynamic partition overwrite leaves every other date untouched, so a rerun with the
    same input gives the same table. Rows are range-partitioned on (date, instant) first:
    each task then writes few date folders, and a date that holds a large share of the
    rows is still split over several tasks.
    """
    (
        df.repartitionByRange("recorded_date", "recorded_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("recorded_date")
        .parquet(path)
    )


def read_date_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned price table back, with ``recorded_date`` as a date."""
    return spark.read.schema(schemas.COIN_METRICS_BY_DATE).parquet(path)
