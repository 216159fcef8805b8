"""Structured Streaming over landing folders, exactly once across stops and restarts.

Landed files arrive in a folder; a file-source stream picks them up in arrival order.
Each micro-batch is handled by ``foreachBatch``. A batch adds to a fact the rows that the fact
lacks, so a batch that Spark replays after a crash adds only what the first attempt didn't write:
nothing is lost and nothing repeats. No watermark is used: files landed months late are still merged.

De-duplication state lives in the lake itself, not in executor state stores: a batch
reads only the date partitions its own rows touch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from coinlake import schemas
from coinlake.operators import charts, joins, model
from coinlake.operators.incremental import lacking_rows
from coinlake.session import use_lake_time_zone
from coinlake.sources.lake import BATCH, DATE, LOADED, merge_small_files, on_dates, table_exists, with_batches, write_fact


# Files that a micro-batch takes. A large backlog is caught up with sooner in larger batches, since each reads
# what the store has on its dates.
MOST_FILES_AT_ONCE = 8


class BatchStore:
    """A Parquet table whose rows know the micro-batch that wrote them.

    With ``by_date`` it is a fact table, which builds, loads and repairs share: a batch adds the rows that
    the table lacks. Otherwise a batch has a folder of its own, which a replay replaces.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by_date: bool = True):
        self.spark, self.path, self.schema, self.by_date = spark, path, schema, by_date
        self._stored = with_batches(schema) if by_date else StructType([*schema.fields, StructField(BATCH, IntegerType())])

    def _all(self) -> DataFrame:
        if table_exists(self.spark, self.path, self._stored):
            return self.spark.read.schema(self._stored).parquet(self.path)
        return self.spark.createDataFrame([], self._stored)  # before its first batch

    def until(self, batch_id: int, dates: DataFrame) -> DataFrame:
        """Rows on ``dates`` (a column ``recorded_date``) written by batches up to ``batch_id``, by builds or by loads."""
        rows = on_dates(self._all(), dates)
        return rows.where(F.coalesce(BATCH, F.lit(LOADED)) <= F.lit(batch_id)).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows to a fact, or replace its own folder."""
        out = rows.select(*self.schema.names)
        if self.by_date:
            write_fact(out, self.path, "append", batch_id)
            return
        out = out.withColumn(BATCH, F.lit(batch_id).cast("int"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path)

    def read(self) -> DataFrame:
        """Everything stored, without the bookkeeping columns."""
        return self._all().select(*self.schema.names)

    def of_batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch added."""
        return self._all().where(F.col(BATCH) == F.lit(batch_id)).select(*self.schema.names)


def new_rows(batch: DataFrame, store: BatchStore, batch_id: int) -> DataFrame:
    """Distinct rows of ``batch`` that the store lacks; after a crash, those that the first attempt didn't write."""
    return lacking_rows(batch, store.until(batch_id, batch.select(F.to_date("recorded_at").alias(DATE))))


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files_per_trigger: int = MOST_FILES_AT_ONCE,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of landed rows from the files arriving in ``landing_dir``.

    ``fmt='parquet'`` reads landed tables that already carry ``source_file`` and
    ``landed_at``. ``fmt='csv'`` reads the collectors' header CSV files as strings and
    takes ``source_file`` and ``landed_at`` from each file's path and modification time.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(schema).parquet(landing_dir)
    csv_fields = [f for f in schema.fields if f.name not in ("source_file", "landed_at")]
    rows = (
        reader.schema(StructType(csv_fields))
        .option("header", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .csv(landing_dir)
    )
    return rows.select(
        *[f.name for f in csv_fields],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _start(stream: DataFrame, handle: Callable, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_fact_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    kind: str = "prices",
    available_now: bool = False,
    fmt: str = "parquet",
    merge_every: int = 50,
    max_files_per_trigger: int = MOST_FILES_AT_ONCE,
) -> StreamingQuery:
    """Type and de-duplicate landed price (or trend) rows into the fact table.

    After every ``merge_every`` batches, dates with many small files are merged, so that later batches
    don't have to list and open ever more of them.
    """
    use_lake_time_zone(spark)
    typed, raw, fact_schema = {
        "prices": (model.type_prices, schemas.PRICE_ROWS, schemas.COIN_METRICS),
        "trends": (model.type_trends, schemas.TREND_ROWS, schemas.GOOGLE_TRENDS),
    }[kind]
    store = BatchStore(spark, store_dir, fact_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(new_rows(typed(batch), store, batch_id), batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge_small_files(spark, store_dir, fact_schema)

    stream = read_landing(spark, landing_dir, raw, max_files_per_trigger, fmt)
    return _start(stream, handle, checkpoint_dir, available_now)


def fact_store(spark: SparkSession, store_dir: str, kind: str = "prices") -> DataFrame:
    schema = schemas.COIN_METRICS if kind == "prices" else schemas.GOOGLE_TRENDS
    return BatchStore(spark, store_dir, schema).read()


INGEST_COUNTS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("rows", LongType()),
        StructField("last_landed_at", TimestampType()),
    ]
)


def start_ingest_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int = MOST_FILES_AT_ONCE,
) -> StreamingQuery:
    """Live per-coin count of landed price rows and the latest landing instant.

    A streaming aggregation whose state is one row per coin. Every trigger stores the
    complete, small result as its own ``_batch`` partition (a replayed batch replaces only
    its own partition); readers take the latest batch.
    """
    counts = (
        read_landing(spark, landing_dir, schemas.PRICE_ROWS, max_files_per_trigger)
        .groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed_at"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("int"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(out_dir)
        )

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of the latest trigger."""
    stored = spark.read.schema(
        StructType(INGEST_COUNTS.fields + [StructField(BATCH, IntegerType())])
    ).parquet(out_dir)
    latest = stored.agg(F.max(BATCH).alias(BATCH))
    return stored.join(latest, BATCH, "left_semi").select(*INGEST_COUNTS.names)


# Landed price and trend rows share one stream; each side's missing fields are NULL.
_TAGGED_FIELDS = ("coin_id", "date", "price_usd", "mcap_usd", "volume_usd", "keyword", "keyword_interest")


def _tagged(stream: DataFrame, kind: str) -> DataFrame:
    return stream.select(
        F.lit(kind).alias("_kind"),
        *[
            (F.col(c) if c in stream.columns else F.lit(None).cast("string")).alias(c)
            for c in _TAGGED_FIELDS
        ],
    )


def start_interest_join_hourly(
    spark: SparkSession,
    price_landing: str,
    trend_landing: str,
    coins: DataFrame,
    work_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int = MOST_FILES_AT_ONCE,
) -> StreamingQuery:
    """Match arriving 'token' scores with arriving prices of the same coin and UTC hour.

    Both streams are merged into one micro-batch stream. For a batch with new prices dP
    and new scores dT (each de-duplicated against earlier batches), the new join rows
    are dP x T_old + P_old x dT + dP x dT, which adds up to the full join over all data.
    Stored prices and scores are read only on the dates the new rows touch.
    """
    use_lake_time_zone(spark)
    prices = BatchStore(spark, f"{work_dir}/prices", schemas.COIN_METRICS)
    trends = BatchStore(spark, f"{work_dir}/token_trends", schemas.GOOGLE_TRENDS)
    output = BatchStore(spark, f"{work_dir}/joined", _JOINED, by_date=False)
    names = coins.select("coin_id", "ticker", "name")

    def join(p: DataFrame, t: DataFrame) -> DataFrame:
        return joins.price_vs_interest_hourly(p, t, names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        p_new = new_rows(
            model.type_prices(batch.where(F.col("_kind") == "prices")), prices, batch_id
        )
        t_new = new_rows(
            joins.token_keyword_trends(model.type_trends(batch.where(F.col("_kind") == "trends"))),
            trends,
            batch_id,
        )
        # store the new rows first and read them back: after a replay they are the same
        prices.write(p_new, batch_id)
        trends.write(t_new, batch_id)
        p_new, t_new = prices.of_batch(batch_id), trends.of_batch(batch_id)
        p_old = prices.until(batch_id - 1, t_new.select(F.to_date("recorded_at").alias(DATE)))
        t_old = trends.until(batch_id - 1, p_new.select(F.to_date("recorded_at").alias(DATE)))
        joined = join(p_new, t_old).unionByName(join(p_old, t_new)).unionByName(join(p_new, t_new))
        output.write(joined, batch_id)

    stream = _tagged(read_landing(spark, price_landing, schemas.PRICE_ROWS, max_files_per_trigger), "prices").unionByName(
        _tagged(read_landing(spark, trend_landing, schemas.TREND_ROWS, max_files_per_trigger), "trends")
    )
    return _start(stream, handle, checkpoint_dir, available_now)


_JOINED = StructType(
    [StructField(c, StringType()) for c in ("coin_id", "ticker", "name", "keyword")]
    + [StructField("recorded_at", TimestampType()), StructField("trend_value", IntegerType())]
    + [StructField("currency", StringType())]
    + [StructField(c, DoubleType()) for c in ("price", "market_cap", "volume")]
)


def joined_store(spark: SparkSession, work_dir: str) -> DataFrame:
    return BatchStore(spark, f"{work_dir}/joined", _JOINED, by_date=False).read()


_HISTORY = StructType(
    [
        StructField("date", TimestampType()),
        StructField("price_usd", DoubleType()),
        StructField("mcap_usd", DoubleType()),
        StructField("volume_usd", DoubleType()),
        StructField("coin_id", StringType()),
    ]
)


def start_price_history(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Raw hourly price rows from market-chart responses as the responses land.

    Each response is handled on its own, so a micro-batch is processed exactly as the
    batch job would process those responses; the batch's rows replace its partition.
    """
    use_lake_time_zone(spark)
    store = BatchStore(spark, store_dir, _HISTORY, by_date=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(charts.hourly_price_history(batch, "usd"), batch_id)

    stream = read_landing(spark, landing_dir, schemas.CHART_RESPONSES, max_files_per_trigger=2)
    return _start(stream, handle, checkpoint_dir, available_now)


def price_history_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return BatchStore(spark, store_dir, _HISTORY, by_date=False).read()
