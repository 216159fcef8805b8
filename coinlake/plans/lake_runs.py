"""Runs that keep a lake going: clean builds and their versions, daily refreshes and repairs, and the whole way
from collected responses to the lake.

As in ``write_jobs``, each job takes ``(spark, data_dir)`` and writes to ``out_dir``, by default a fresh folder
of the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators import charts, incremental, model
from coinlake.operators.collection import UTC
from coinlake.plans import lake_queries, write_jobs
from coinlake.plans.build import publish_clean_lake as publish
from coinlake.plans.write_jobs import FRESHNESS_CUTOFF
from coinlake.session import cut_lineage, job_dir, use_lake_time_zone
from coinlake.sources import csv_files, landed, lake, versions


def publish_clean_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a lake of the landed rows that pass both gates; returns the rejected rows with their reasons."""
    use_lake_time_zone(spark)
    out = out_dir or job_dir(spark, "lake")
    version = publish(landed.coin_meta(spark, data_dir), landed.price_rows(spark, data_dir), landed.trend_rows(spark, data_dir), out)
    return spark.read.schema(schemas.QUARANTINE).parquet(lake.table_path(versions.version_dir(spark, out, version), "quarantine"))


def publish_lake_versions(
    spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Publish the lake of the files landed before ``cutoff``, then that of all; returns what changed in each table."""
    use_lake_time_zone(spark)
    out = out_dir or job_dir(spark, "lake")
    coins, prices, trends = landed.coin_meta(spark, data_dir), landed.price_rows(spark, data_dir), landed.trend_rows(spark, data_dir)
    early = F.col("landed_at") < F.lit(cutoff)
    before = publish(coins, prices.where(early), trends.where(early), out)
    return version_changes(spark, out, before, publish(coins, prices, trends, out))


def version_changes(spark: SparkSession, lake_dir: str, before: int, after: int) -> DataFrame:
    """Rows of each table in two versions, and how many only one of them has.

    Rows have no twins in a table, so one grouping by all columns tells where a row occurs.
    """
    folders = [versions.version_dir(spark, lake_dir, version) for version in (before, after)]
    changes = []
    for name, schema in schemas.LAKE_TABLES.items():
        old, new = (lake.read_table(spark, folder, name) for folder in folders)
        both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        found = both.groupBy(*schema.names).agg(F.min("_new").alias("least"), F.max("_new").alias("most"))
        counts = found.agg(
            F.count_if(F.col("least") == 0).alias("rows_before"),
            F.count_if(F.col("most") == 1).alias("rows_after"),
            F.count_if(F.col("least") == 1).alias("rows_added"),
            F.count_if(F.col("most") == 0).alias("rows_removed"),
        )
        changes.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, changes)


def refresh_lake(spark: SparkSession, data_dir: str, cutoff: datetime = FRESHNESS_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The daily run: append newer prices and scores to a stored lake, and their instants to its time table.

    Files landed from ``cutoff`` on are new; a lake without tables first gets what landed before. The instants
    are stored before the rows that bring them. So a run that stops in between leaves the facts, from which
    the next run again finds the same rows missing, and no instant is ever added twice.
    """
    use_lake_time_zone(spark)
    folder = versions.version_dir(spark, out_dir or job_dir(spark, "lake"))
    facts = {
        "coin_metrics": (landed.price_rows(spark, data_dir), model.coin_metrics_fact, incremental.PRICE_SERIES),
        "google_trends": (landed.trend_rows(spark, data_dir), model.google_trends_fact, incremental.TREND_SERIES),
    }
    early = F.col("landed_at") < F.lit(cutoff)
    for name, (rows, fact, _) in facts.items():
        if not lake.table_exists(spark, lake.table_path(folder, name), schemas.LAKE_TABLES[name]):
            lake.write_fact(fact(rows.where(early)), lake.table_path(folder, name))
    if not lake.table_exists(spark, lake.table_path(folder, "time"), schemas.TIME):
        lake.overwrite_table(model.time_dim(*[lake.read_table(spark, folder, name) for name in facts]), lake.table_path(folder, "time"))

    before = {name: lake.read_table(spark, folder, name).count() for name in (*facts, "time")}
    new = {
        name: cut_lineage(incremental.rows_to_append(lake.read_table(spark, folder, name), fact(rows.where(~early)), series))
        for name, (rows, fact, series) in facts.items()
    }
    instants = model.time_dim(*new.values())
    first, last = instants.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    known = lake.read_table(spark, folder, "time").where(F.col("recorded_at").between(F.lit(first), F.lit(last)))
    instants = cut_lineage(instants.join(known, "recorded_at", "left_anti"))
    instants.write.mode("append").parquet(lake.table_path(folder, "time"))
    for name, rows in new.items():
        lake.write_fact(rows, lake.table_path(folder, name), "append")

    counts = []
    for name, count in before.items():
        stored = lake.read_table(spark, folder, name).agg(F.count("*").alias("rows_after"), F.max("recorded_at").alias("last_recorded_at"))
        added = (F.col("rows_after") - count).alias("rows_added")
        counts.append(stored.select(F.lit(name).alias("table_name"), F.lit(count).cast("long").alias("rows_before"), added, "rows_after", "last_recorded_at"))
    return reduce(DataFrame.unionByName, counts)


def add_to_store(spark: SparkSession, store: str, new: DataFrame) -> dict[str, int]:
    """Add to a stored price fact every row of ``new`` that it lacks; returns rows_new, rows_late and dates_repaired.

    A row is late unless it is later than all of its coin's stored rows. Dates with late rows are rewritten
    whole, others only get files added. A run that was stopped can be repeated: it adds what is still missing.
    """
    names = schemas.COIN_METRICS.names
    new = new.where(F.col("recorded_at").isNotNull()).select(*names)
    if not lake.table_exists(spark, store, schemas.COIN_METRICS):
        lake.write_fact(new.limit(0), store)
    stored = spark.read.schema(lake.with_batches(schemas.COIN_METRICS)).parquet(store)
    dates = spark.createDataFrame(new.select(F.to_date("recorded_at").alias(lake.DATE)).distinct().collect(), f"{lake.DATE} date")
    lacking = incremental.lacking_rows(new, lake.on_dates(stored, dates).select(*names)).withColumn(lake.DATE, F.to_date("recorded_at"))
    # only stored rows from the first arriving date on can make a row late
    first = dates.agg(F.min(lake.DATE)).first()[0]
    recent = stored.where(F.col(lake.DATE) >= F.lit(first)).groupBy(F.col("coin_id").alias("_coin")).agg(F.max("recorded_at").alias("_last"))
    late = F.coalesce(F.col("recorded_at") <= F.col("_last"), F.lit(False))
    lacking = lacking.join(recent, F.col("coin_id").eqNullSafe(F.col("_coin")), "left").withColumn("late", late)
    lacking = cut_lineage(lacking.select(*names, lake.DATE, "late"), "lacking")

    repaired = lacking.where("late").select(lake.DATE).distinct()
    counts = lacking.agg(F.count_if(~F.col("late")), F.count_if("late"), F.count_distinct(F.when(F.col("late"), F.col(lake.DATE)))).first()
    if counts[2]:
        added = lacking.drop("late").withColumn(lake.BATCH, F.lit(lake.LOADED))
        whole = lake.on_dates(stored.unionByName(added), repaired)
        lake.write_date_partitions(cut_lineage(whole, "repaired"), store)
    lake.write_fact(lacking.join(repaired, lake.DATE, "left_anti").select(*names), store, "append")
    return dict(zip(("rows_new", "rows_late", "dates_repaired"), counts, strict=True))


# A store begins with what landed before the first of these instants; each further one ends a run.
RUN_ENDS = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 7, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))


def maintain_price_store(
    spark: SparkSession, data_dir: str, run_ends: Sequence[datetime] = RUN_ENDS, out_dir: str | None = None
) -> DataFrame:
    """Bring a stored price fact up to date run by run, with late rows, and merge its small files.

    Returns one row for each run: run, rows_new, rows_late, dates_repaired, rows_after.
    """
    use_lake_time_zone(spark)
    store = out_dir or job_dir(spark, "coin_metrics")
    prices = landed.price_rows(spark, data_dir)
    landed_at, runs = F.col("landed_at"), []
    if not lake.table_exists(spark, store, schemas.COIN_METRICS):
        add_to_store(spark, store, model.type_prices(prices.where(landed_at < F.lit(run_ends[0]))))
    for run, start in enumerate(run_ends, 1):
        end = run_ends[run] if run < len(run_ends) else None
        rows = prices.where((landed_at >= F.lit(start)) & (landed_at < F.lit(end) if end else F.lit(True)))
        added = add_to_store(spark, store, model.type_prices(rows))
        lake.merge_small_files(spark, store, schemas.COIN_METRICS)
        runs.append((run, *added.values(), lake.read_stored(spark, store, schemas.COIN_METRICS).count()))
    return spark.createDataFrame(runs, "run int, rows_new long, rows_late long, dates_repaired long, rows_after long")


def land_hourly_prices(responses: DataFrame, path: str) -> list[str]:
    """Land hourly samples as price CSV files, one folder for each currency and coin; returns the currencies.

    Measure columns are named after the currency, and ``landed_at`` tells when the response was fetched.
    """
    samples = cut_lineage(charts.hourly_samples(responses), "samples")
    currencies = sorted(row[0] for row in samples.select("currency").distinct().collect())  # a short list of codes
    for currency in currencies:
        date, price, market_cap, volume, coin_id = schemas.price_csv_columns(currency)
        rows = samples.where(F.col("currency") == currency).select(
            F.col("recorded_at").alias(date),
            F.col("price").alias(price),
            F.col("market_cap").alias(market_cap),
            F.col("volume").alias(volume),
            coin_id,
            F.col("fetched_at").alias("landed_at"),
            F.col("coin_id").alias("coin"),
        )
        csv_files.write_csv(rows.repartition("coin", F.trunc(date, "month")), f"{path}/{currency}", partition_by="coin")
    return currencies


def _landed_prices(spark: SparkSession, path: str, currency: str) -> DataFrame:
    rows = csv_files.read_prices_csv(spark, f"{path}/{currency}", currency, "landed_at")
    return rows.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def price_fact_all_currencies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One price fact of all currencies, loaded from the CSV files landed for each."""
    use_lake_time_zone(spark)
    path = out_dir or job_dir(spark, "coin_price_data")
    currencies = land_hourly_prices(landed.chart_responses(spark, data_dir), path)
    facts = [model.type_prices(_landed_prices(spark, path, currency), currency) for currency in currencies]
    return reduce(DataFrame.unionByName, facts, spark.createDataFrame([], schemas.COIN_METRICS)).distinct()


def responses_to_lake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the collected responses as CSV files and publish a clean lake from these; returns each table's rows and time span."""
    use_lake_time_zone(spark)
    root = out_dir or job_dir(spark, "collected")
    raw = f"{root}/input-{uuid.uuid4().hex[:12]}"  # exports never write into an existing folder
    write_jobs.land_coin_metadata(spark, data_dir, f"{raw}/{write_jobs.RAW_META_FILE}")
    write_jobs.land_trend_results(spark, data_dir, f"{raw}/{write_jobs.RAW_TRENDS_DIR}")
    currency = model.DEFAULT_CURRENCY
    responses = landed.chart_responses(spark, data_dir).where(F.lower("currency") == currency)
    if land_hourly_prices(responses, f"{raw}/{write_jobs.RAW_PRICES_DIR}"):
        prices = _landed_prices(spark, f"{raw}/{write_jobs.RAW_PRICES_DIR}", currency)
    else:
        prices = spark.createDataFrame([], schemas.PRICE_ROWS)
    coins = csv_files.read_meta_csv(spark, f"{raw}/{write_jobs.RAW_META_FILE}")
    publish(coins, prices, csv_files.read_trends_csv(spark, f"{raw}/{write_jobs.RAW_TRENDS_DIR}"), f"{root}/lake")

    spans = []
    for name, table in lake_queries.open_lake(spark, f"{root}/lake").items():
        at = F.col("recorded_at") if "recorded_at" in table.columns else F.lit(None).cast("timestamp")
        span = (F.count("*").alias("rows"), F.min(at).alias("first_recorded_at"), F.max(at).alias("last_recorded_at"))
        spans.append(table.agg(*span).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, spans)


def weekly_hours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lake's tables as landed, gates aside, and ask in SQL at which hours each coin is traded and searched."""
    out = out_dir or job_dir(spark, "lake")
    use_lake_time_zone(spark)
    facts = {
        "coin_metrics": cut_lineage(model.coin_metrics_fact(landed.price_rows(spark, data_dir))),
        "google_trends": cut_lineage(model.google_trends_fact(landed.trend_rows(spark, data_dir))),
    }
    tables = {"coins": model.coins_dim(landed.coin_meta(spark, data_dir)), **facts, "time": model.time_dim(*facts.values())}
    versions.publish(spark, tables, out)
    return lake_queries.weekly_hours(spark, out)
