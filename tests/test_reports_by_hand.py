"""Reports on a few made-up rows, against results worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel

from coinlake import schemas
from coinlake.operators import charts, model, modeling, reports
from coinlake.plans import lake_queries
from coinlake.sources import lake


def at(day, hour=0):
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def prices(spark):
    samples = [("alpha", at(1), 10.0), ("alpha", at(1, 6), 12.0), ("alpha", at(1, 18), 11.0), ("alpha", at(2), 20.0), ("alpha", at(3, 1), 30.0)]
    samples += [("beta", at(1), 5.0), ("beta", at(1), 6.0)]
    return spark.createDataFrame([(c, t, "usd", p, None, None) for c, t, p in samples], schemas.COIN_METRICS)


@pytest.fixture(scope="module")
def trends(spark):
    scores = [(at(1, 2), "a token", 50), (at(1, 3), "a token", 70), (at(2), "a token", 80), (at(3), "a token", 100), (at(1), "a coin", 10)]
    return spark.createDataFrame([("alpha", *score) for score in scores], schemas.GOOGLE_TRENDS)


@pytest.fixture(scope="module")
def coins(spark):
    rows = [(coin, "a", coin.title(), None, None, None, None) for coin in ("alpha", "gamma")]
    return spark.createDataFrame(rows, schemas.COINS)


def rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_daily_bars(prices):
    got = rows(reports.daily_price_bars(prices), "coin_id", "day", "open", "high", "low", "close", "samples")
    assert got == [
        ("alpha", date(2024, 1, 1), 10.0, 12.0, 10.0, 11.0, 3),
        ("alpha", date(2024, 1, 2), 20.0, 20.0, 20.0, 20.0, 1),
        ("alpha", date(2024, 1, 3), 30.0, 30.0, 30.0, 30.0, 1),
        ("beta", date(2024, 1, 1), 5.0, 6.0, 5.0, 5.0, 2),
    ]


def test_latest_prices_keep_conflicts_and_drop_repeats(prices):
    got = rows(reports.latest_prices(prices.union(prices)), "coin_id", "recorded_at", "price")
    assert got == [("alpha", at(3, 1), 30.0), ("beta", at(1), 5.0), ("beta", at(1), 6.0)]


def test_duplicate_keys_count_distinct_rows_and_values(spark):
    samples = [("alpha", at(1), p, m) for p, m in [(None, 1.0), (None, 2.0), (0.0, 1.0), (-0.0, 1.0), (float("nan"), 1.0), (float("nan"), 1.0)]]
    samples += [("beta", None, 5.0, 1.0), ("beta", None, 5.0, 2.0), ("beta", None, 6.0, 2.0), ("gamma", at(1), 5.0, 1.0), ("gamma", at(1), 5.0, 1.0)]
    prices = spark.createDataFrame([(c, t, "usd", p, m, None) for c, t, p, m in samples], schemas.COIN_METRICS)
    assert rows(reports.duplicate_price_keys(prices), "coin_id", "rows", "distinct_prices") == [("alpha", 4, 2), ("beta", 3, 2)]
    scores = [("alpha", at(1), "a token", s) for s in (None, 7, 7, 3)] + [("beta", at(1), None, s) for s in (4, 4)]
    trends = spark.createDataFrame(scores, schemas.GOOGLE_TRENDS)
    assert rows(reports.duplicate_trend_keys(trends), "coin_id", "rows", "min_value", "max_value") == [("alpha", 3, 3, 7)]


def test_gaps_and_coverage(prices, trends):
    assert rows(reports.price_gaps(prices, 10), "gap_start", "gap_hours") == [(at(1, 6), 12.0), (at(2), 25.0)]
    got = rows(reports.coin_coverage_report(prices), "coin_id", "rows", "instants", "days_covered", "max_gap_hours")
    assert got == [("alpha", 5, 5, 3, 25.0), ("beta", 2, 1, 1, None)]
    assert rows(reports.trend_gaps(trends), "gap_start", "missing_hours") == [(at(1, 3), 20), (at(2), 23)]


def test_interest_and_its_correlation(prices, trends):
    got = rows(reports.daily_interest(trends), "keyword", "day", "mean_value", "hours")
    assert got[:2] == [("a coin", date(2024, 1, 1), 10.0, 1), ("a token", date(2024, 1, 1), 60.0, 2)]
    ((coin, days, correlation),) = rows(reports.interest_price_correlation(prices, trends), "coin_id", "days", "correlation")
    assert (coin, days) == ("alpha", 3)
    assert correlation == pytest.approx(380 / (800 * 180.6667) ** 0.5, abs=1e-4)  # means 60, 80, 100 and 11, 20, 30


def test_coins_that_do_not_match(prices, trends, coins):
    assert rows(reports.orphan_fact_coins(prices, trends, coins), "coin_id", "price_rows", "trend_rows") == [("beta", 2, 0)]
    assert rows(reports.shared_tickers(coins), "ticker", "coins", "coin_ids") == [("a", 2, ["alpha", "gamma"])]


def test_running_total(spark):
    landed = [("a", at(1))] * 2 + [("b", at(1, 5))] + [("c", at(3))] * 3
    got = rows(reports.running_ingest_total(spark.createDataFrame(landed, "source_file string, landed_at timestamp")), "source_file", "running_total")
    assert got == [("a", 2), ("b", 3), ("c", 6)]


def test_prices_keep_their_currency(spark):
    eur = spark.createDataFrame([("2024-01-01", "1", "2", "3", "alpha")], list(schemas.price_csv_columns("EUR")))
    assert rows(model.type_prices(eur, "EUR"), "currency", "price", "volume") == [("eur", 1.0, 3.0)]
    with pytest.raises(Exception, match="price_usd"):
        model.type_prices(eur, "usd").collect()


def test_samples_need_no_shuffle(spark):
    responses = spark.createDataFrame([], schemas.CHART_RESPONSES)
    assert "Exchange" not in charts.chart_samples(responses)._jdf.queryExecution().toString()


def test_price_model_uses_interest_and_can_be_loaded(spark, scratch_dir):
    days = "explode(sequence(date'2024-01-01', date'2024-06-30')) as day"
    score = "int(pmod(xxhash64(day), 101))"
    trends = spark.range(1).selectExpr(days).selectExpr("'alpha' as coin_id", "timestamp(day) as recorded_at", "'a token' as keyword", f"{score} as trend_value")
    # made-up prices: the day after a high score is dearer, and the day after a low one cheaper
    price = "exp(sum((trend_value - 50) / 500) over (order by recorded_at rows between unbounded preceding and 1 preceding))"
    prices = trends.selectExpr("coin_id", "recorded_at", "'usd' as currency", f"coalesce({price}, 1.0) as price", "double(null) as market_cap", "double(null) as volume")
    path = f"{scratch_dir}/model"
    got = modeling.price_model_training(prices, trends, path).collect()
    assert len(got) > 20
    errors = [(abs(r.predicted_price - r.next_mean_price), abs(r.mean_price - r.next_mean_price)) for r in got]
    assert sum(model for model, _ in errors) < 0.5 * sum(same for _, same in errors)
    assert PipelineModel.load(path).transform(modeling.daily_features(prices, trends)).where("prediction is not null").count() > len(got)


def test_lake_tables_as_sql_views(spark, scratch_dir, prices, trends, coins):
    lake.write_fact(prices, f"{scratch_dir}/coin_metrics")
    lake.write_fact(trends, f"{scratch_dir}/google_trends")
    lake.overwrite_table(coins, f"{scratch_dir}/coins")
    lake.overwrite_table(model.time_dim(prices, trends), f"{scratch_dir}/time")
    lake_queries.register_views(spark, scratch_dir)
    got = spark.sql("select coin_id, max(price) from coin_metrics join time using (recorded_at) group by coin_id")
    assert rows(got, "*") == [("alpha", 30.0), ("beta", 6.0)]
