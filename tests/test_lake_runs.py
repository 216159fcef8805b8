"""Clean builds, versions, refreshes, repairs and the way from responses to the lake."""

import pytest
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators import charts, cleaning, incremental, model, quality
from coinlake.plans import lake_queries, lake_runs, write_jobs
from coinlake.sources import landed, lake, versions
from helpers import assert_same_bag, data_dir, duck_query

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_lake_passes_its_gates_and_keeps_every_other_row(spark, folder, scratch_dir):
    path = data_dir(folder)
    rejected = lake_runs.publish_clean_lake(spark, path, scratch_dir)
    assert_same_bag(rejected.collect(), duck_query(cleaning.REJECTED_ROWS_SQL, path))
    tables = lake_queries.open_lake(spark, scratch_dir)
    reports = quality.coin_metrics_report(tables["coin_metrics"]).collect() + quality.google_trends_report(tables["google_trends"]).collect()
    assert quality.first_failure(reports) is None
    for name, sql in (("coin_metrics", model.COIN_METRICS_FACT_SQL), ("google_trends", model.GOOGLE_TRENDS_FACT_SQL)):
        whole = tables[name].unionByName(rejected.where(F.col("table_name") == name).select(*tables[name].columns))
        assert_same_bag(whole.collect(), duck_query(sql, path))
    assert tables["time"].count() == tables["coin_metrics"].select("recorded_at").union(tables["google_trends"].select("recorded_at")).distinct().count()


def test_versions_change_at_once_and_stay_readable(spark, scratch_dir, monkeypatch):
    changes = {r.table_name: r for r in lake_runs.publish_lake_versions(spark, data_dir("odd"), out_dir=scratch_dir).collect()}
    first, second = (versions.version_dir(spark, scratch_dir, v) for v in (1, 2))
    for name, change in changes.items():
        old, new = (lake.read_table(spark, folder, name) for folder in (first, second))
        assert (change.rows_before, change.rows_after) == (old.count(), new.count())
        assert (change.rows_added, change.rows_removed) == (new.exceptAll(old).count(), old.exceptAll(new).count())

    def stop(*_):
        raise InterruptedError

    # a build that stops between two tables leaves readers with the version before
    tables = lake_queries.open_lake(spark, scratch_dir)
    monkeypatch.setattr(versions, "write_fact", stop)
    with pytest.raises(InterruptedError):
        versions.publish(spark, {name: table.limit(1) for name, table in tables.items()}, scratch_dir)
    assert versions.version_dir(spark, scratch_dir) == second
    with pytest.raises(ValueError, match="version 3"):
        versions.version_dir(spark, scratch_dir, 3)


@pytest.mark.parametrize("stopped", [False, True])
def test_refresh_keeps_facts_and_time_together(spark, scratch_dir, monkeypatch, stopped):
    path = data_dir("odd")
    if stopped:  # the first run ends after it has appended prices, before it appends scores
        write, done = lake.write_fact, []

        def write_once(rows, to, mode="overwrite", batch=-1):
            if mode == "append" and done:
                raise InterruptedError
            done.extend([to] if mode == "append" else [])
            write(rows, to, mode, batch)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(lake, "write_fact", write_once)
            lake_runs.refresh_lake(spark, path, out_dir=scratch_dir)
    report = {r.table_name: r for r in lake_runs.refresh_lake(spark, path, out_dir=scratch_dir).collect()}
    cutoff = "2024-07-01 00:00:00"
    added = duck_query(incremental.incremental_price_load_sql(cutoff), path), duck_query(incremental.incremental_trend_load_sql(cutoff), path)
    assert report["google_trends"].rows_added == len(added[1])
    assert report["coin_metrics"].rows_added == (0 if stopped else len(added[0]))
    facts = [lake.read_table(spark, scratch_dir, name) for name in ("coin_metrics", "google_trends")]
    assert_same_bag(lake.read_table(spark, scratch_dir, "time").collect(), model.time_dim(*facts).collect())
    again = lake_runs.refresh_lake(spark, path, out_dir=scratch_dir).collect()
    assert {r.rows_added for r in again} == {0}
    assert {r.table_name: (r.rows_after, r.last_recorded_at) for r in again} == {n: (r.rows_after, r.last_recorded_at) for n, r in report.items()}


def test_loads_repairs_and_merges_share_one_store(spark, scratch_dir):
    path, store = data_dir("odd"), f"{scratch_dir}/coin_metrics"
    write_jobs.incremental_price_load(spark, path, out_dir=store)
    write_jobs.rewrite_late_dates(spark, path, out_dir=store)
    write_jobs.incremental_price_load(spark, path, out_dir=store)
    expected = [row for row in duck_query(model.COIN_METRICS_FACT_SQL, path) if row[1] is not None]
    lake_runs.add_to_store(spark, store, model.type_prices(landed.price_rows(spark, path)))
    stored = lake.read_stored(spark, store, schemas.COIN_METRICS).where("recorded_at is not null")
    assert_same_bag(stored.collect(), expected)
    assert lake.merge_small_files(spark, store, schemas.COIN_METRICS, most_files=1) > 0
    assert lake.merge_small_files(spark, store, schemas.COIN_METRICS, most_files=1) == 0
    assert_same_bag(lake.read_stored(spark, store, schemas.COIN_METRICS).where("recorded_at is not null").collect(), expected)


def test_price_store_runs(spark, scratch_dir):
    path, store = data_dir("odd"), f"{scratch_dir}/coin_metrics"
    runs = lake_runs.maintain_price_store(spark, path, out_dir=store).collect()
    fact = [row for row in duck_query(model.COIN_METRICS_FACT_SQL, path) if row[1] is not None]
    assert_same_bag(lake.read_stored(spark, store, schemas.COIN_METRICS).collect(), fact)
    ends = ["2024-01-01", "2024-07-01", "2025-01-01", "2100-01-01"]
    for run, before, until in zip(runs, ends, ends[1:], strict=False):
        typed = model.TYPED_PRICES_SQL
        stored, after = (f"SELECT DISTINCT * FROM ({typed} WHERE landed_at < TIMESTAMPTZ '{end} 00:00:00+00') WHERE recorded_at IS NOT NULL" for end in (before, until))
        added = f"(({after}) EXCEPT ({stored})) a LEFT JOIN (SELECT coin_id, max(recorded_at) AS last FROM ({stored}) GROUP BY ALL) s USING (coin_id)"
        late = "coalesce(recorded_at <= last, false)"
        counts = f"SELECT count(*) FILTER (NOT {late}), count(*) FILTER ({late}), count(DISTINCT recorded_at::DATE) FILTER ({late}), (SELECT count(*) FROM ({after}))"
        assert tuple(run)[1:] == duck_query(f"{counts} FROM {added}", path)[0]
    again = lake_runs.maintain_price_store(spark, path, out_dir=store).collect()
    assert {(r.rows_new, r.rows_late) for r in again} == {(0, 0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_currency_keeps_its_values(spark, folder):
    path = data_dir(folder)
    found = lake_runs.price_fact_all_currencies(spark, path)
    parts = [
        f"SELECT DISTINCT coin_id, date, '{c}', price_{c}, mcap_{c}, volume_{c} FROM ({charts.hourly_price_history_sql(c)})" for c in ("usd", "eur")
    ]
    assert_same_bag(found.collect(), duck_query(" UNION ALL ".join(f"({part})" for part in parts), path))


def test_two_lakes_answer_sql_in_one_session(spark, scratch_dir):
    for folder in FOLDERS:
        found = lake_runs.weekly_hours(spark, data_dir(folder), f"{scratch_dir}/{folder}")
        sql = model.with_facts_sql("").replace("time_dim AS", "time AS") + ", " + lake_queries.WEEKLY_HOURS_SQL.strip().removeprefix("WITH")
        assert_same_bag(found.collect(), duck_query(sql, data_dir(folder)))
    counts = [lake_queries.ask(spark, f"{scratch_dir}/{folder}", "SELECT count(*) FROM coin_metrics") for folder in FOLDERS]
    assert [c.first()[0] for c in counts] == [len(duck_query(model.COIN_METRICS_FACT_SQL, data_dir(folder))) for folder in FOLDERS]
    assert not spark.catalog.tableExists("coin_metrics")
