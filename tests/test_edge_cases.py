"""Edge cases of the lake on small landed rows built here (all values made up)."""

from datetime import datetime, timezone

import pytest

from coinlake import schemas
from coinlake.operators import collection, model, quality

UTC = timezone.utc
LANDED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def prices(spark, rows):
    """rows: (date, price, mcap, volume, coin_id) as landed text."""
    return spark.createDataFrame(
        [(*r, "coin_price_data/x.csv", LANDED_AT) for r in rows], schemas.PRICE_ROWS
    )


def trends(spark, rows):
    """rows: (date, score, keyword, coin_id) as landed text."""
    return spark.createDataFrame(
        [(str(i), *r, "google_trends_data/x.csv", LANDED_AT) for i, r in enumerate(rows)],
        schemas.TREND_ROWS,
    )


def meta(spark, rows):
    """rows: (id, symbol, name)."""
    return spark.createDataFrame(
        [(i, s, n, None, None, None, None, None, None, None) for i, s, n in rows], schemas.RAW_META
    )


def report(df):
    return {r.rule: r for r in df.collect()}


def test_duplicate_rule_wins_over_null_rule(spark):
    facts = model.coin_metrics_fact(prices(spark, [
        ("2022-01-02 00:03:21.123", "1.5", "10", "1", "alpha"),
        ("2022-01-02 00:03:21.123", "1.6", "10", "1", "alpha"),
        ("2022-01-02 01:00:00", "1.7", "", "1", "alpha"),
    ]))
    rows = quality.coin_metrics_report(facts).collect()
    assert {r.rule: r.violations for r in rows} == {"duplicate_key": 1, "null_value": 1}
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(rows)
    assert (err.value.table, err.value.rule, err.value.violations) == ("coin_metrics", "duplicate_key", 1)


def test_spellings_of_one_value_collapse_before_the_gate(spark):
    facts = model.coin_metrics_fact(prices(spark, [
        ("2022-01-02 00:03:21.123", "1.5", "1500.0", "30.0", "alpha"),
        ("2022-01-02 00:03:21.123", "1.50", "1.5e3", "30", "alpha"),
    ]))
    assert facts.count() == 1
    assert all(r.passed for r in quality.check_coin_metrics(facts).collect())


def test_nan_price_large_score_and_empty_tables_pass(spark):
    p = model.coin_metrics_fact(prices(spark, [("2022-01-02", "NaN", "1", "NaN", "alpha")]))
    t = model.google_trends_fact(trends(spark, [("2022-01-02 00:00:00", "150", "a token", "alpha")]))
    assert all(r.passed for r in quality.check_coin_metrics(p).collect())
    assert all(r.passed for r in quality.check_google_trends(t).collect())
    empty_p = model.coin_metrics_fact(prices(spark, []))
    empty_t = model.google_trends_fact(trends(spark, []))
    assert [r.violations for r in quality.check_coin_metrics(empty_p).collect()] == [0, 0]
    assert [r.violations for r in quality.check_google_trends(empty_t).collect()] == [0, 0, 0]


def test_conflicting_scores_are_fatal_only_when_strict(spark):
    t = model.google_trends_fact(trends(spark, [
        ("2022-01-02 00:00:00", "40", "a token", "alpha"),
        ("2022-01-02 00:00:00", "55.0", "a token", "alpha"),
    ]))
    lenient = quality.google_trends_report(t).collect()
    assert report(quality.check_google_trends(t))["conflicting_key"].violations == 1
    quality.enforce(lenient)
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(quality.google_trends_report(t, strict=True).collect())
    assert err.value.rule == "conflicting_key"


def test_no_windows_when_start_is_not_before_end(spark):
    w = spark.createDataFrame([("core", 0, "alpha")], schemas.WATCHLISTS)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    assert collection.backfill_windows(w, start, start).count() == 0
    assert collection.backfill_windows(w, start, datetime(2023, 1, 1, tzinfo=UTC)).count() == 0
    windows = collection.backfill_windows(w, start, datetime(2024, 4, 1, tzinfo=UTC)).collect()
    assert [(r.window_index, r.window_start.date().isoformat(), r.window_end.date().isoformat()) for r in windows] == [
        (0, "2024-01-01", "2024-03-21"),
        (1, "2024-03-21", "2024-04-01"),
    ]


def test_null_ticker_gives_no_keywords(spark):
    c = model.coins_dim(meta(spark, [("alpha", None, "Alpha"), ("beta", "NA", "Beta")]))
    got = sorted((r.coin_id, r.keyword) for r in collection.expand_keywords(c).collect())
    assert got == [("beta", "NA coin"), ("beta", "NA token")]
