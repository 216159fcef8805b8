"""The history walk on a hand-built chain, the price model on held-out days, profiles
against exact counts, and CSV round trips of free text. Response bodies are made up."""

import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators import model, walk
from coinlake.plans import lake_jobs, report_jobs
from coinlake.sources import csv_files, landed
from helpers import assert_same_bag, data_dir, duck_query

UTC = timezone.utc
END = datetime(2025, 1, 1, tzinfo=UTC)


def hourly_body(start, hours):
    ms = int(start.timestamp() * 1000)
    pts = ",".join(f"[{ms + h * 3_600_000},{1 + h}]" for h in range(hours))
    return f'{{"prices":[{pts}],"market_caps":[],"total_volumes":[]}}'


def response(rid, coin, attempt, start, body, status=200, fetched=None):
    return (rid, coin, "usd", start, start + timedelta(days=80), attempt,
            fetched or start + timedelta(days=81), status, body)


def test_walk_follows_next_requests(spark):
    s0 = datetime(2024, 1, 1, tzinfo=UTC)
    s1 = s0 + timedelta(hours=2, minutes=1)      # one minute after the last sample of r1
    s2 = s1 + timedelta(hours=1, minutes=1)      # one minute after the last sample of r2
    rows = [
        response(1, "alpha", "initial", s0, hourly_body(s0, 3)),
        response(2, "alpha", "initial", s1, hourly_body(s1, 2)),
        response(3, "alpha", "initial", s2, hourly_body(s2, 2)),
        # a failed retry of the second request, ignored by the walk
        response(4, "alpha", "initial", s1, '{"status":{"error_code":429}}', status=429),
        # another coin whose follow-up has not landed
        response(5, "beta", "initial", s0, hourly_body(s0, 2)),
        # an empty answer to a widened request: the collector stops
        response(6, "gamma", "widen", s0, '{"prices":[],"market_caps":[],"total_volumes":[]}'),
    ]
    df = spark.createDataFrame(rows, schemas.CHART_RESPONSES)
    got = {r.response_id: r for r in walk.collection_walk(df, END).collect()}
    assert set(got) == {1, 2, 3, 5, 6}
    assert [(got[i].chain, got[i].step) for i in (1, 2, 3)] == [(1, 0), (1, 1), (1, 2)]
    assert [got[i].walk_state for i in (1, 2, 3)] == ["next", "next", "waiting"]
    assert got[1].next_response_id == 2 and got[2].next_response_id == 3
    assert (got[5].chain, got[5].step, got[5].walk_state) == (5, 0, "waiting")
    assert (got[6].walk_state, got[6].next_attempt) == ("done", None)


def test_walk_stops_on_responses_whose_follow_ups_loop(spark):
    # made-up responses whose samples run before their own requests, so they point at each other
    s1 = datetime(2024, 3, 1, tzinfo=UTC)
    s2 = datetime(2024, 2, 1, tzinfo=UTC)
    first = s2 - timedelta(hours=1, minutes=1)
    second = s1 - timedelta(hours=1, minutes=1)
    rows = [
        response(1, "alpha", "initial", s1, hourly_body(first, 2)),
        response(2, "alpha", "initial", s2, hourly_body(second, 2)),
        response(3, "beta", "initial", s1, hourly_body(s1, 2)),
    ]
    df = spark.createDataFrame(rows, schemas.CHART_RESPONSES)
    got = {r.response_id: r for r in walk.collection_walk(df, END).collect()}
    assert got[1].next_response_id == 2 and got[2].next_response_id == 1
    assert [(got[i].walk_state, got[i].chain, got[i].step) for i in (1, 2)] == [
        ("cycle", None, None), ("cycle", None, None)
    ]
    assert (got[3].walk_state, got[3].chain, got[3].step) == ("waiting", 3, 0)


def _brute_force_chain_steps(rows, currency):
    """Follow next requests one by one in Python, for a small list of walk rows."""
    def request(r, attempt, start):
        return r.coin_id, currency[r.response_id], attempt, start and start.replace(microsecond=0)

    by_request = {request(r, r.attempt, r.request_start): r.response_id for r in rows}
    succ = {r.response_id: by_request.get(request(r, r.next_attempt, r.next_start)) for r in rows}
    preds = {}
    for rid in sorted(succ, key=lambda i: next(r for r in rows if r.response_id == i).request_start):
        if succ[rid] is not None:
            preds.setdefault(succ[rid], rid)
    steps = {}
    for rid in succ:
        n, cur = 0, rid
        while cur in preds:
            cur, n = preds[cur], n + 1
        steps[rid] = (cur, n)
    return steps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_matches_brute_force_on_landed_responses(spark, folder):
    rows = report_jobs.collection_walk(spark, data_dir(folder)).collect()
    responses = landed.chart_responses(spark, data_dir(folder)).select("response_id", "currency").collect()
    currency = {r.response_id: (r.currency or "").lower() for r in responses}
    assert {r.response_id: (r.chain, r.step) for r in rows} == _brute_force_chain_steps(rows, currency)


def test_walk_matches_whole_seconds_and_keeps_currencies_apart(spark):
    s0 = datetime(2024, 1, 1, tzinfo=UTC)
    sampled = s0 + timedelta(milliseconds=250)  # samples carry milliseconds, requests don't
    s1 = s0 + timedelta(hours=2, minutes=1)
    rows = [response(1, "alpha", "initial", s0, hourly_body(sampled, 3)), response(2, "alpha", "initial", s1, hourly_body(s1, 2))]
    rows += [(r[0] + 2, r[1], "eur", *r[3:]) for r in rows]
    got = {r.response_id: r for r in walk.collection_walk(spark.createDataFrame(rows, schemas.CHART_RESPONSES), END).collect()}
    assert {i: got[i].next_response_id for i in (1, 3)} == {1: 2, 3: 4}


def test_price_model_predicts_later_days(spark):
    got = report_jobs.price_model_training(spark, data_dir("sf0.01")).collect()
    errors = [(abs(math.log(r.predicted_price / r.next_mean_price)), abs(math.log(r.mean_price / r.next_mean_price))) for r in got]
    assert sum(e for e, _ in errors) <= 1.10 * sum(same for _, same in errors)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lake_summary(spark, folder):
    path = data_dir(folder)
    got = {r.table_name: r for r in report_jobs.lake_summary(spark, path).collect()}
    assert got["time"].schema == (
        "struct<recorded_at:timestamp,hour:int,day:int,week:int,month:int,year:int,weekday:int>"
    )
    assert got["raw_meta"].columns == 10 and got["raw_prices"].columns == 5
    assert got["raw_trends"].schema.startswith("struct<_c0:string,date:string")
    counts = {
        "raw_meta": "SELECT count(*) FROM coin_meta",
        "raw_prices": "SELECT count(*) FROM price_rows",
        "raw_trends": "SELECT count(*) FROM trend_rows",
        "coins": f"SELECT count(*) FROM ({model.COINS_DIM_SQL})",
        "coin_metrics": f"SELECT count(*) FROM ({model.COIN_METRICS_FACT_SQL})",
        "google_trends": f"SELECT count(*) FROM ({model.GOOGLE_TRENDS_FACT_SQL})",
        "time": f"SELECT count(*) FROM ({model.TIME_DIM_SQL})",
    }
    for name, sql in counts.items():
        assert got[name].rows == duck_query(sql, path)[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = report_jobs.approx_lake_profile(spark, path).collect()
    facts = {
        "coin_metrics": lake_jobs.coin_metrics_fact(spark, path),
        "google_trends": lake_jobs.google_trends_fact(spark, path),
    }
    assert len(got) == 10
    for r in got:
        df = facts[r.table_name]
        exact = df.where(F.col(r.column_name).isNotNull()).select(r.column_name).distinct().count()
        assert r.rows == df.count()
        assert r.nulls == df.where(F.col(r.column_name).isNull()).count()
        assert abs(r.distinct_approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, folder):
    path = data_dir(folder)
    got = {r.coin_id: r for r in report_jobs.approx_price_quantiles(spark, path).collect()}
    prices = {}
    for r in lake_jobs.coin_metrics_fact(spark, path).where("price IS NOT NULL AND NOT isnan(price)").collect():
        prices.setdefault(r.coin_id, []).append(r.price)
    assert set(got) == set(prices)
    for coin, values in prices.items():
        values.sort()
        n, row = len(values), got[coin]
        assert row.prices == n
        assert row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_keywords(spark, folder):
    path = data_dir(folder)
    exact = {
        r[0]: (r[1], r[2])
        for r in duck_query(
            f"SELECT CAST(recorded_at AS DATE), count(DISTINCT keyword), count(*) FROM ({model.GOOGLE_TRENDS_FACT_SQL}) "
            "WHERE keyword IS NOT NULL AND recorded_at IS NOT NULL AND trend_value IS NOT NULL GROUP BY 1",
            path,
        )
    }
    got = {r.day: r for r in report_jobs.approx_daily_keywords(spark, path).collect()}
    assert set(got) == set(exact)
    for day, (k, n) in exact.items():
        assert got[day].rows == n and abs(got[day].keywords_approx - k) <= 0.05 * k


def test_meta_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    # made-up metadata rows: quotes, commas, both line-break styles, spaces, empty strings
    rows = [
        ("a", "nan", "Alpha  ", "1", "", None, "x", None, 'Fast, "cheap"\nand\r\non lines', ""),
        ("b", None, " Béta", None, None, "2020-01-01", None, "https://example.org/", "plain", None),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_META)
    path = os.path.join(scratch_dir, "meta")
    csv_files.write_csv(df.coalesce(1), path)
    assert_same_bag(csv_files.read_meta_csv(spark, path).collect(), rows)


def test_raw_csv_layout_reads_as_the_landed_tables(spark, scratch_dir):
    path = data_dir("odd")
    prices = landed.price_rows(spark, path).select(*schemas.PRICE_CSV_COLUMNS)
    out = os.path.join(scratch_dir, "prices")
    csv_files.write_csv(prices.withColumn("coin", F.col("coin_id")), out, partition_by="coin")
    assert_same_bag(csv_files.read_prices_csv(spark, out).collect(), prices.collect())


def test_trend_csv_with_blank_index_header(spark, scratch_dir):
    # made-up trend file in the collector's layout: the row index column has no name
    text = (
        ",date,keyword_interest,keyword,coin_id\n"
        "0,2022-01-02 00:00:00,40,alp token,alpha\n"
        "1,2022-01-02 01:00:00,55.0,alp token,alpha\n"
        "2,2022-01-02 02:00:00,,alp token,alpha\n"
    )
    folder = os.path.join(scratch_dir, "google_trends_data")
    os.makedirs(folder)
    with open(os.path.join(folder, "alpha-alptoken-2022-1-2.csv"), "w") as f:
        f.write(text)
    rows = csv_files.read_trends_csv(spark, folder)
    assert rows.columns == ["_c0", "date", "keyword_interest", "keyword", "coin_id"]
    typed = model.google_trends_fact(rows).orderBy("recorded_at").collect()
    assert [r.trend_value for r in typed] == [40, 55, None]
