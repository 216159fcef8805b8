"""Jobs that write: results against DuckDB SQL, round trips and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators import incremental, model, quality
from coinlake.plans import build, lake_jobs, write_jobs
from coinlake.sources import csv_files, landed, lake
from coinlake.streaming.ingest import BatchStore
from helpers import assert_same_bag, data_dir, duck_query

CUTOFF = "2024-07-01 00:00:00"
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_lake_reports_counts_and_refuses_bad_input(spark, folder, scratch_dir):
    path = data_dir(folder)
    out = os.path.join(scratch_dir, "lake")
    summary = {r.table_name: r for r in write_jobs.try_build_lake(spark, path, out).collect()}
    expected = {
        "coins": model.COINS_DIM_SQL,
        "coin_metrics": model.COIN_METRICS_FACT_SQL,
        "google_trends": model.GOOGLE_TRENDS_FACT_SQL,
        "time": model.TIME_DIM_SQL,
    }
    for name, sql in expected.items():
        assert summary[name].rows == len(duck_query(sql, path))
    gate = duck_query(quality.CHECK_COIN_METRICS_SQL, path) + duck_query(
        quality.CHECK_GOOGLE_TRENDS_SQL, path
    )
    fatal_failure = any(r[2] > 0 and r[1] != "conflicting_key" for r in gate)
    assert {r.written for r in summary.values()} == {not fatal_failure}
    assert os.path.exists(os.path.join(out, "coin_metrics")) == (not fatal_failure)


def test_build_lake_raises_naming_table_rule_and_count(spark, scratch_dir):
    path = data_dir("sf0.001")
    with pytest.raises(quality.QualityGateError) as err:
        build.build_lake(
            landed.coin_meta(spark, path), landed.price_rows(spark, path),
            landed.trend_rows(spark, path), os.path.join(scratch_dir, "lake"),
        )
    report = duck_query(quality.CHECK_COIN_METRICS_SQL, path)
    table, rule, count, _ = next(r for r in report if r[2] > 0)
    assert (err.value.table, err.value.rule, err.value.violations) == (table, rule, count)
    assert f"table {table}, rule {rule}, {count} violations" in str(err.value)
    assert not os.path.exists(os.path.join(scratch_dir, "lake", "coins"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_date_partitioned_prices(spark, folder, scratch_dir):
    path = data_dir(folder)
    out = os.path.join(scratch_dir, "by_date")
    got = write_jobs.date_partitioned_prices(spark, path, out)
    expected = duck_query(incremental.DATE_PARTITIONED_PRICES_SQL, path)
    assert_same_bag(got.collect(), expected)
    again = write_jobs.date_partitioned_prices(spark, path, out)
    assert_same_bag(again.collect(), expected)


def test_date_partitions_leave_other_dates_untouched(spark, scratch_dir):
    path = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "by_date")
    fact = lake.with_recorded_date(model.coin_metrics_fact(landed.price_rows(spark, path)))
    lake.write_date_partitions(fact, out)
    one_day = fact.where(F.col("recorded_date") == F.lit("2024-03-01").cast("date"))
    lake.write_date_partitions(one_day.limit(1), out)
    back = lake.read_date_partitions(spark, out)
    rest = back.where(F.col("recorded_date") != F.lit("2024-03-01").cast("date"))
    expected_rest = fact.where(F.col("recorded_date") != F.lit("2024-03-01").cast("date"))
    assert_same_bag(rest.collect(), expected_rest.collect())
    assert back.where(F.col("recorded_date") == F.lit("2024-03-01").cast("date")).count() == min(
        1, one_day.count()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_prices_round_trips(spark, folder, scratch_dir):
    path = data_dir(folder)
    out = os.path.join(scratch_dir, "export")
    got = write_jobs.export_prices_per_coin(spark, path, out)
    assert_same_bag(got.collect(), duck_query(incremental.EXPORT_PRICES_PER_COIN_SQL, path))
    back = model.coin_metrics_fact(csv_files.read_prices_csv(spark, out))
    fact = model.coin_metrics_fact(landed.price_rows(spark, path))
    assert_same_bag(back.collect(), fact.collect())
    folders = {d for d in os.listdir(out) if d.startswith("coin=")}
    assert len(folders) == got.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_price_load_then_rerun_appends_nothing(spark, folder, scratch_dir):
    path = data_dir(folder)
    store = os.path.join(scratch_dir, "coin_metrics")
    got = write_jobs.incremental_price_load(spark, path, out_dir=store)
    assert_same_bag(got.collect(), duck_query(incremental.incremental_price_load_sql(CUTOFF), path))
    before = spark.read.schema(schemas.COIN_METRICS).parquet(store).count()
    rows = landed.price_rows(spark, path)
    after = model.coin_metrics_fact(rows.where(F.col("landed_at") >= F.lit(write_jobs.FRESHNESS_CUTOFF)))
    again = write_jobs.append_newer(spark, store, after, incremental.PRICE_SERIES, schemas.COIN_METRICS)
    assert again.count() == 0
    assert spark.read.schema(schemas.COIN_METRICS).parquet(store).count() == before


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_trend_load(spark, folder, scratch_dir):
    path = data_dir(folder)
    got = write_jobs.incremental_trend_load(spark, path, out_dir=os.path.join(scratch_dir, "gt"))
    assert_same_bag(got.collect(), duck_query(incremental.incremental_trend_load_sql(CUTOFF), path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_rows_and_date_repair(spark, folder, scratch_dir):
    path = data_dir(folder)
    late = write_jobs.late_price_rows(spark, path)
    assert_same_bag(late.collect(), duck_query(incremental.late_price_rows_sql(CUTOFF), path))
    store = os.path.join(scratch_dir, "by_date")
    repaired = write_jobs.rewrite_late_dates(spark, path, out_dir=store)
    expected = duck_query(incremental.rewrite_late_dates_sql(CUTOFF), path)
    assert_same_bag(repaired.collect(), expected)
    dates = {r[-1] for r in expected}
    back = lake.read_date_partitions(spark, store).where(F.col("recorded_date").isin(list(dates)))
    assert_same_bag(back.collect(), expected)


def test_gates_raise_unless_only_a_report_is_asked_for(spark):
    path = data_dir("sf0.001")
    report = {r.rule: r for r in lake_jobs.coin_metrics_report(spark, path).collect()}
    failed = [rule for rule in ("duplicate_key", "null_value") if report[rule].violations > 0]
    if failed:
        with pytest.raises(quality.QualityGateError) as err:
            lake_jobs.check_coin_metrics(spark, path)
        assert err.value.rule == failed[0]
    trends = {r.rule: r for r in lake_jobs.google_trends_report(spark, path).collect()}
    fatal = [r for r in ("duplicate_row", "null_value") if trends[r].violations > 0]
    if fatal:
        with pytest.raises(quality.QualityGateError):
            lake_jobs.check_google_trends(spark, path)
    else:
        assert lake_jobs.check_google_trends(spark, path).count() == 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_from_the_csv_raw_zone_equals_build_from_landed_rows(spark, folder, scratch_dir):
    path = data_dir(folder)
    raw = os.path.join(scratch_dir, "input_data")
    csv_files.write_csv(landed.coin_meta(spark, path).coalesce(1), os.path.join(raw, "meta"))
    meta_file = next(f for f in os.listdir(os.path.join(raw, "meta")) if f.endswith(".csv"))
    os.rename(os.path.join(raw, "meta", meta_file), os.path.join(raw, write_jobs.RAW_META_FILE))
    prices = landed.price_rows(spark, path).select(*schemas.PRICE_CSV_COLUMNS)
    csv_files.write_csv(
        prices.withColumn("coin", F.col("coin_id")),
        os.path.join(raw, write_jobs.RAW_PRICES_DIR),
        partition_by="coin",
    )
    trends = landed.trend_rows(spark, path)
    csv_files.write_csv(
        trends.select(*schemas.TREND_CSV_COLUMNS, "source_file"),
        os.path.join(raw, write_jobs.RAW_TRENDS_DIR),
        partition_by="source_file",
    )
    from_csv = {
        r.table_name: (r.rows, r.written)
        for r in write_jobs.build_lake_from_csv(
            spark, raw, os.path.join(scratch_dir, "lake_csv"), raise_on_failure=False
        ).collect()
    }
    from_landed = {
        r.table_name: (r.rows, r.written)
        for r in write_jobs.try_build_lake(spark, path, os.path.join(scratch_dir, "lake")).collect()
    }
    assert from_csv == from_landed


def test_second_incremental_load_appends_nothing_and_loses_nothing(spark, scratch_dir):
    path, store = data_dir("sf0.001"), os.path.join(scratch_dir, "coin_metrics")
    first = write_jobs.incremental_price_load(spark, path, out_dir=store)
    rows = lake.read_stored(spark, store, schemas.COIN_METRICS).count()
    assert first.count() > 0
    assert write_jobs.incremental_price_load(spark, path, out_dir=store).count() == 0
    assert lake.read_stored(spark, store, schemas.COIN_METRICS).count() == rows


def test_stream_store_adds_to_a_loaded_fact(spark, scratch_dir):
    store = os.path.join(scratch_dir, "coin_metrics")
    fact = model.coin_metrics_fact(landed.price_rows(spark, data_dir("sf0.001")))
    lake.write_fact(fact.where("coin_id < 'm'"), store)
    batches = BatchStore(spark, store, schemas.COIN_METRICS)
    batches.write(fact.where("coin_id >= 'm'"), 0)
    assert_same_bag(lake.read_stored(spark, store, schemas.COIN_METRICS).collect(), fact.collect())


def test_repair_keeps_the_other_dates_of_a_store(spark, scratch_dir):
    path, store = data_dir("sf0.001"), os.path.join(scratch_dir, "by_date")
    write_jobs.date_partitioned_prices(spark, path, store)
    before = lake.read_date_partitions(spark, store).count()
    write_jobs.rewrite_late_dates(spark, path, out_dir=store)
    assert lake.read_date_partitions(spark, store).count() == before
