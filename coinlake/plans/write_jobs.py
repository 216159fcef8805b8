"""Jobs that write: the lake build, partitioned and exported copies, landed CSV files,
merges and incremental loads.

Each job takes ``(spark, data_dir)``, writes under a fresh folder of the shared folder
named by ``spark.checkpoint.dir`` (unless an output folder is given) and returns what it
wrote, read back from storage where that proves the files.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from coinlake import schemas
from coinlake.operators import charts, documents, incremental, model, quality
from coinlake.operators.collection import UTC
from coinlake.plans.build import build_lake as run_build
from coinlake.session import cut_lineage, job_dir, use_lake_time_zone
from coinlake.sources import csv_files, landed, lake

# The daily freshness run treats files landed from this instant on as new.
FRESHNESS_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, name)


def build_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raise_on_failure: bool = True
) -> DataFrame:
    """Build the lake from landed rows; returns rows and whether each table was written.

    A failed gate writes nothing and raises an error that names the table, rule and count.
    """
    use_lake_time_zone(spark)
    result = run_build(
        landed.coin_meta(spark, data_dir),
        landed.price_rows(spark, data_dir),
        landed.trend_rows(spark, data_dir),
        _out(spark, "lake", out_dir),
        raise_on_failure=raise_on_failure,
    )
    return result.summary


def try_build_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``build_lake`` that reports a failed gate as written = false instead of raising."""
    return build_lake(spark, data_dir, out_dir, raise_on_failure=False)


def _stored(spark: SparkSession, fact: DataFrame, reports: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Store a fact if its gate passes; returns the fact either way."""
    fact = cut_lineage(fact)
    if quality.first_failure(reports(fact).collect()) is None:
        lake.write_fact(fact, path)
    return fact


def coin_metrics_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price fact, written as Parquet unless its gate fails."""
    use_lake_time_zone(spark)
    fact = model.coin_metrics_fact(landed.price_rows(spark, data_dir))
    return _stored(spark, fact, quality.coin_metrics_report, _out(spark, "coin_metrics", out_dir))


def google_trends_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The interest fact, written as Parquet unless its gate fails."""
    use_lake_time_zone(spark)
    fact = model.google_trends_fact(landed.trend_rows(spark, data_dir))
    return _stored(spark, fact, lambda rows: quality.google_trends_report(rows, False), _out(spark, "google_trends", out_dir))


def coins_dim(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the coins dimension as Parquet; returns the table read back."""
    use_lake_time_zone(spark)
    path = _out(spark, "coins", out_dir)
    lake.overwrite_table(model.coins_dim(landed.coin_meta(spark, data_dir)), path)
    return lake.read_stored(spark, path, schemas.COINS)


def time_dim(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the time dimension over the instants of both facts as Parquet; returns it read back."""
    use_lake_time_zone(spark)
    path = _out(spark, "time", out_dir)
    rows = model.time_dim_from_landed(landed.price_rows(spark, data_dir), landed.trend_rows(spark, data_dir))
    lake.overwrite_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


# The collectors' raw-zone layout: one metadata file and two folders of per-series files.
RAW_META_FILE = "coin_meta_data.csv"
RAW_PRICES_DIR = "coin_price_data"
RAW_TRENDS_DIR = "google_trends_data"


def build_lake_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raise_on_failure: bool = True,
    currency: str = model.DEFAULT_CURRENCY,
) -> DataFrame:
    """Build the lake from the collectors' CSV raw zone: ``coin_meta_data.csv``,
    ``coin_price_data/`` and ``google_trends_data/`` under ``data_dir``.

    ``currency`` is that of the price files. Same build, gates and writes as ``build_lake``; the CSV files are read in parallel
    with declared all-string schemas (multi-line free text in the metadata).
    """
    use_lake_time_zone(spark)
    root = data_dir.rstrip("/")
    result = run_build(
        csv_files.read_meta_csv(spark, f"{root}/{RAW_META_FILE}"),
        csv_files.read_prices_csv(spark, f"{root}/{RAW_PRICES_DIR}", currency),
        csv_files.read_trends_csv(spark, f"{root}/{RAW_TRENDS_DIR}"),
        _out(spark, "lake", out_dir),
        raise_on_failure=raise_on_failure,
        currency=currency,
    )
    return result.summary


def date_partitioned_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the price fact partitioned by UTC date; returns the table read back."""
    use_lake_time_zone(spark)
    path = _out(spark, "coin_metrics_by_date", out_dir)
    fact = model.coin_metrics_fact(landed.price_rows(spark, data_dir))
    lake.write_date_partitions(lake.with_recorded_date(fact), path)
    return lake.read_date_partitions(spark, path)


def export_prices_per_coin(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the price fact as header CSV, one folder per coin; returns rows per coin read back.

    Rows are range-partitioned by (coin, instant): each task writes few coin folders and a
    coin with a large share of the rows is split across tasks instead of landing in one.
    """
    use_lake_time_zone(spark)
    path = _out(spark, "coin_price_data", out_dir)
    fact = model.coin_metrics_fact(landed.price_rows(spark, data_dir))
    rows = fact.select(
        F.col("recorded_at").alias("date"),
        F.col("price").alias("price_usd"),
        F.col("market_cap").alias("mcap_usd"),
        F.col("volume").alias("volume_usd"),
        "coin_id",
        F.col("coin_id").alias("coin"),
    ).repartitionByRange("coin", "date")
    csv_files.write_csv(rows, path, partition_by="coin")
    back = csv_files.read_prices_csv(spark, path)
    return back.groupBy("coin_id").agg(F.count(F.lit(1)).alias("rows"))


def land_coin_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the metadata CSV from the latest good document of each watched coin."""
    use_lake_time_zone(spark)
    path = _out(spark, "coin_meta_data", out_dir)
    rows = documents.land_coin_metadata(
        landed.watchlists(spark, data_dir),
        documents.parse_coin_docs(landed.coin_docs(spark, data_dir)),
    )
    csv_files.write_csv(rows.coalesce(1), path)
    typed = StructType(
        [
            StructField(c, schemas.COIN_DOC_BODY[c].dataType if c == "block_time_in_minutes" else StringType())
            for c in schemas.META_COLUMNS
        ]
    )
    return csv_files.read_meta_csv(spark, path, typed)


LANDED_TRENDS = StructType(
    [
        StructField("_c0", IntegerType()),
        StructField("date", TimestampType()),
        StructField("keyword_interest", IntegerType()),
        StructField("keyword", StringType()),
        StructField("coin_id", StringType()),
        StructField("batch", StringType()),
    ]
)


def land_trend_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land interest responses as one header CSV per batch; returns the landed rows."""
    use_lake_time_zone(spark)
    path = _out(spark, "google_trends_data", out_dir)
    rows = documents.land_trend_results(landed.interest_responses(spark, data_dir))
    csv_files.write_csv(rows.repartition("batch"), path, partition_by="batch")
    back = (
        spark.read.schema(LANDED_TRENDS)
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", csv_files.TIMESTAMP_FORMAT)
        .csv(path)
    )
    return back.select("batch", "_c0", "date", "keyword_interest", "keyword", "coin_id")


def upsert_coins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest good documents into the stored coins, read back; a new store starts from the landed rows."""
    use_lake_time_zone(spark)
    path = _out(spark, "coins", out_dir)
    if not lake.table_exists(spark, path, schemas.COINS):
        lake.overwrite_table(model.coins_dim(landed.coin_meta(spark, data_dir)), path)
    stored = spark.read.schema(schemas.COINS).parquet(path)
    docs = documents.parse_coin_docs(landed.coin_docs(spark, data_dir))
    merged = cut_lineage(documents.upsert_coins(stored, docs))
    lake.overwrite_table(merged, path)
    return spark.read.schema(schemas.COINS).parquet(path)


def _split_at_cutoff(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    before = rows.where(F.col("landed_at") < F.lit(cutoff))
    after = rows.where(F.col("landed_at") >= F.lit(cutoff))
    return before, after


def append_newer(spark: SparkSession, store: str, new: DataFrame, series, schema) -> DataFrame:
    """Append to ``store`` the rows of ``new`` later than their series' last stored row.

    The rows to append are staged in the shared folder before the append, so the returned
    DataFrame does not change when the store does; a rerun with the same input appends
    nothing.
    """
    stored = lake.read_stored(spark, store, schema)
    delta = cut_lineage(incremental.rows_to_append(stored, new, series))
    lake.write_fact(delta, store, "append")
    return delta


def incremental_price_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Append the newer prices landed after ``cutoff``; a new store first gets those landed before it."""
    use_lake_time_zone(spark)
    store = _out(spark, "coin_metrics", out_dir)
    before, after = _split_at_cutoff(landed.price_rows(spark, data_dir), cutoff)
    if not lake.table_exists(spark, store, schemas.COIN_METRICS):
        lake.write_fact(model.coin_metrics_fact(before), store)
    return append_newer(
        spark, store, model.coin_metrics_fact(after), incremental.PRICE_SERIES, schemas.COIN_METRICS
    )


def incremental_trend_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Append the newer scores landed after ``cutoff``; a new store first gets those landed before it."""
    use_lake_time_zone(spark)
    store = _out(spark, "google_trends", out_dir)
    before, after = _split_at_cutoff(landed.trend_rows(spark, data_dir), cutoff)
    if not lake.table_exists(spark, store, schemas.GOOGLE_TRENDS):
        lake.write_fact(model.google_trends_fact(before), store)
    return append_newer(
        spark, store, model.google_trends_fact(after), incremental.TREND_SERIES, schemas.GOOGLE_TRENDS
    )


def late_price_rows(spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF) -> DataFrame:
    """Price rows landed after ``cutoff`` that are not newer than what is stored."""
    use_lake_time_zone(spark)
    before, after = _split_at_cutoff(landed.price_rows(spark, data_dir), cutoff)
    # only the latest stored instant per coin matters, which repeated rows do not change
    return incremental.late_rows(model.type_prices(before), model.coin_metrics_fact(after))


def rewrite_late_dates(
    spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Rewrite whole every date partition that late rows touch; returns the rewritten rows.

    A new store first gets the rows landed before ``cutoff``. The repair replaces exactly the
    touched dates with all landed rows of those dates, and leaves the others as they are.
    """
    use_lake_time_zone(spark)
    store = _out(spark, "coin_metrics_by_date", out_dir)
    rows = landed.price_rows(spark, data_dir)
    before, after = _split_at_cutoff(rows, cutoff)
    stored = model.coin_metrics_fact(before)
    if not lake.table_exists(spark, store, schemas.COIN_METRICS):
        lake.write_date_partitions(lake.with_recorded_date(stored), store)
    late = incremental.late_rows(stored, model.coin_metrics_fact(after))
    repaired = cut_lineage(
        incremental.rows_of_dates(model.coin_metrics_fact(rows), incremental.dates_to_repair(late))
    )
    lake.write_date_partitions(repaired, store)
    return repaired


def hourly_price_history(
    spark: SparkSession, data_dir: str, currency: str = "usd", out_dir: str | None = None
) -> DataFrame:
    """Raw hourly price rows from chart responses, landed as header CSV per coin."""
    use_lake_time_zone(spark)
    rows = charts.hourly_price_history(landed.chart_responses(spark, data_dir), currency)
    path = _out(spark, "coin_price_data", out_dir)
    csv_files.write_csv(
        rows.withColumn("coin", F.col("coin_id")).repartition("coin", F.trunc("date", "month")),
        path,
        partition_by="coin",
    )
    return (
        spark.read.schema(rows.schema)
        .option("header", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("timestampFormat", csv_files.TIMESTAMP_FORMAT)
        .csv(path)
    )
