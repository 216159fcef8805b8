"""Landed responses: alignment, frequency, usability, next request, documents, interest.

All response bodies below are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

import pytest

from coinlake import schemas
from coinlake.operators import charts

UTC = timezone.utc
T0 = datetime(2024, 1, 1, tzinfo=UTC)
MS0 = int(T0.timestamp() * 1000)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
END = datetime(2025, 1, 1, tzinfo=UTC)


def chart(response_id, body, status=200, attempt="initial", currency="usd", coin="alpha"):
    return (response_id, coin, currency, T0, T0 + timedelta(days=80), attempt, T0, status, body)


def pairs(*items):
    return "[" + ",".join(f"[{t},{'null' if v is None else v}]" for t, v in items) + "]"


def body(prices, caps="[]", vols="[]"):
    return f'{{"prices":{prices},"market_caps":{caps},"total_volumes":{vols}}}'


@pytest.fixture()
def responses(spark):
    rows = [
        # repeated instant in volumes, a market cap missing, a 5-minute gap: hourly
        chart(1, body(pairs((MS0, 1.0), (MS0 + 300_000, 1.1)),
                      pairs((MS0, 10.0)),
                      pairs((MS0, 5.0), (MS0, 6.0), (MS0 + 300_000, 7.0)))),
        # one day apart: daily
        chart(2, body(pairs((MS0, 2.0), (MS0 + DAY_MS, 2.5))), attempt="widen"),
        # one sample only
        chart(3, body(pairs((MS0, 3.0)), pairs((MS0, 30.0)), pairs((MS0, 3.5)))),
        # all arrays empty
        chart(4, body("[]")),
        # rate limited
        chart(5, '{"status":{"error_code":429}}', status=429),
        # an HTML page with status 200
        chart(6, "<html>busy</html>"),
        # a gap of 23:59:59 is still hourly; a JSON null price stays NULL
        chart(7, body(pairs((MS0, None), (MS0 + DAY_MS - 1000, 7.5)))),
        # a gap of exactly one day after a narrow request: daily, then advance
        chart(8, body(pairs((MS0, 8.0), (MS0 + DAY_MS, 8.5))), attempt="narrow"),
        # empty answer to a widened request: stop
        chart(9, body("[]"), attempt="widen"),
        # another currency
        chart(10, body(pairs((MS0, 9.0), (MS0 + HOUR_MS, 9.1))), currency="eur"),
        # upper-case currency is the same currency
        chart(11, body(pairs((MS0, 11.0), (MS0 + HOUR_MS, 11.1))), currency="USD"),
        # prices empty while other series are not
        chart(12, body("[]", pairs((MS0, 1.0)), pairs((MS0, 1.0)))),
    ]
    return spark.createDataFrame(rows, schemas.CHART_RESPONSES)


def ts(ms):
    return datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def test_alignment_pairs_occurrences_on_time(responses):
    got = {
        (r.recorded_at, r.occurrence): (r.price, r.market_cap, r.volume)
        for r in charts.align_chart_series(responses).where("response_id = 1").collect()
    }
    assert got == {
        (ts(MS0), 1): (1.0, 10.0, 5.0),
        (ts(MS0), 2): (None, None, 6.0),
        (ts(MS0 + 300_000), 1): (1.1, None, 7.0),
    }


def test_samples_keep_positions_and_nulls(responses):
    got = charts.chart_samples(responses).where("response_id = 7").orderBy("position").collect()
    assert [(r.series, r.position, r.value) for r in got] == [("prices", 0, None), ("prices", 1, 7.5)]


def test_frequency_by_first_gap(responses):
    got = {r.response_id: (r.frequency, r.first_gap_seconds) for r in charts.response_frequency(responses).collect()}
    assert got[1] == ("hourly", 0.0)
    assert got[2] == ("daily", 86400.0)
    assert got[3] == (None, None)
    assert got[7] == ("hourly", 86399.0)
    assert got[8] == ("daily", 86400.0)
    assert 4 not in got and 5 not in got and 6 not in got and 12 not in got


def test_ranges(responses):
    got = {r.response_id: (r.start_date, r.end_date, r.samples) for r in charts.response_ranges(responses).collect()}
    assert got[1] == (ts(MS0), ts(MS0 + 300_000), 3)
    assert got[3] == (ts(MS0), ts(MS0), 1)


def test_usable_reasons(responses):
    got = {r.response_id: (r.usable, r.reason) for r in charts.usable_chart_responses(responses).collect()}
    assert got[1] == (True, None)
    assert got[4] == (False, "empty")
    assert got[5] == (False, "http_error")
    assert got[6] == (False, "unparsable")
    assert got[12] == (False, "empty")


def test_hourly_history_keeps_hourly_usd_responses_only(responses):
    got = charts.hourly_price_history(responses, "usd").collect()
    assert sorted((r.price_usd or 0.0) for r in got) == [0.0, 0.0, 1.0, 1.1, 7.5, 11.0, 11.1]


def test_next_windows_rules(responses):
    got = {
        r.response_id: (r.frequency, r.next_attempt, r.next_start, r.next_end)
        for r in charts.next_windows(responses, END).collect()
    }
    def naive(d):
        return d.replace(tzinfo=None)

    assert got[4] == (None, "widen", naive(T0), naive(END))
    assert got[9] == (None, None, None, None)
    assert got[2] == ("daily", "narrow", ts(MS0), ts(MS0) + timedelta(days=90))
    follow = ts(MS0 + DAY_MS) + timedelta(minutes=1)
    assert got[8] == ("daily", "initial", follow, follow + timedelta(days=80))
    one = ts(MS0) + timedelta(minutes=1)
    assert got[3] == (None, "initial", one, one + timedelta(days=80))
    assert 5 not in got and 6 not in got


def test_next_window_stops_at_the_end(spark):
    late = int(datetime(2024, 12, 31, 23, 59, 30, tzinfo=UTC).timestamp() * 1000)
    df = spark.createDataFrame([chart(1, body(pairs((late - HOUR_MS, 1.0), (late, 1.0))))], schemas.CHART_RESPONSES)
    row = charts.next_windows(df, END).collect()[0]
    assert (row.frequency, row.next_attempt, row.next_start) == ("hourly", None, None)


def interest(response_id, keyword, body, start=T0, fetched=T0, coin="alpha"):
    return (response_id, coin, keyword, start, start + timedelta(days=7), fetched, body)


@pytest.fixture()
def interest_rows(spark):
    kw = "ab token"
    rows = [
        interest(1, kw, f'[{{"date":{MS0},"{kw}":40,"isPartial":false}},'
                        f'{{"date":{MS0 + HOUR_MS},"AB TOKEN":41}},'
                        f'{{"date":{MS0 + 2 * HOUR_MS},"{kw}":55.0,"isPartial":true}},'
                        f'{{"date":{MS0 + 3 * HOUR_MS},"{kw}":null}}]'),
        interest(2, kw, "[]"),
        interest(3, kw, "not json"),
        interest(4, kw, f'[{{"date":{MS0},"ab  token":3}}]'),
        interest(5, kw, f'{{"date":{MS0},"{kw}":3}}'),
        # the same batch fetched again later with other values: replaces response 1
        interest(6, kw, f'[{{"date":{MS0},"{kw}":70}}]', fetched=T0 + timedelta(days=1)),
        # fetched even later but empty: lands nothing and replaces nothing
        interest(7, kw, "[]", fetched=T0 + timedelta(days=2)),
    ]
    return spark.createDataFrame(rows, schemas.INTEREST_RESPONSES)


def doc(doc_id, body, status=200, fetched=T0, coin="alpha"):
    return (doc_id, coin, fetched, status, body)
