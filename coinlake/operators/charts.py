"""Market-chart responses: series samples, alignment on time, frequency and next request.

A chart body holds three arrays of ``[epoch_ms, value]`` pairs: prices, market caps and
total volumes. Alignment is on time, not position: occurrence k of an instant in one
series pairs with occurrence k of that instant in the others, and a series lacking it
gives NULL (a full outer alignment that never merges repeated instants).

Responses are shuffled once by ``response_id`` before their bodies are exploded; every
later window and aggregation is keyed by the response, so Spark reuses that partitioning
and the exploded samples never cross the network.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from coinlake import schemas
from coinlake.functions import from_epoch_ms
from coinlake.operators.collection import UTC, WINDOW_DAYS
from coinlake.operators.series import seconds_between

SERIES = ("prices", "market_caps", "total_volumes")
HOURLY_LIMIT_SECONDS = 86_400.0
NARROW_DAYS = 90


def with_chart(responses: DataFrame) -> DataFrame:
    """Responses clustered by ``response_id``, with the parsed body as ``chart``."""
    return responses.repartition("response_id").withColumn(
        "chart", F.from_json("body", schemas.CHART_BODY)
    )


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def _ok(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("http_status") == 200)


def parse_charts(responses: DataFrame) -> DataFrame:
    """HTTP 200 responses, clustered by response, with the parsed body."""
    return with_chart(_ok(responses))


def _with_prices(charts: DataFrame) -> DataFrame:
    """Parsed responses whose prices array has at least one element."""
    return charts.where(F.coalesce(F.size("chart.prices"), F.lit(0)) > 0)


def chart_samples(responses: DataFrame) -> DataFrame:
    """One row per element of each series array of every HTTP 200 response.

    Each response is handled where it is read, without a shuffle.
    """
    return _samples(_ok(responses).withColumn("chart", F.from_json("body", schemas.CHART_BODY)))


def _samples(charts: DataFrame) -> DataFrame:
    stacked = charts.select(
        "response_id",
        "coin_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("series"), F.col(f"chart.{s}").alias("pairs"))
                    for s in SERIES
                ]
            )
        ),
    )
    return stacked.select(
        "response_id", "coin_id", "series", F.posexplode("pairs").alias("position", "pair")
    ).select(
        "response_id",
        "coin_id",
        "series",
        F.col("position").cast(IntegerType()).alias("position"),
        from_epoch_ms(F.get("pair", 0)).alias("ts"),
        F.get("pair", 1).alias("value"),
    )


def align_chart_series(responses: DataFrame) -> DataFrame:
    """Full outer alignment of the three series on (instant, occurrence)."""
    return _aligned(parse_charts(responses))


def _aligned(charts: DataFrame) -> DataFrame:
    samples = _samples(charts)
    occurrence = Window.partitionBy("response_id", "series", "ts").orderBy("position")
    numbered = samples.withColumn("occurrence", F.row_number().over(occurrence).cast(IntegerType()))
    return numbered.groupBy("response_id", "coin_id", F.col("ts").alias("recorded_at"), "occurrence").agg(
        *[
            F.max(F.when(F.col("series") == s, F.col("value"))).alias(name)
            for s, name in zip(SERIES, ("price", "market_cap", "volume"))
        ]
    )


def usable_chart_responses(responses: DataFrame) -> DataFrame:
    """Each response with usable = true, or false and the first reason that applies.

    Only the prices array is consulted.
    """
    count = F.size(F.from_json("body", schemas.CHART_BODY).getField("prices"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(count.isNull() | (count < 0), F.lit("unparsable"))
        .when(count == 0, F.lit("empty"))
    )
    return responses.select(
        "response_id", "coin_id", reason.isNull().alias("usable"), reason.alias("reason")
    )


def response_summary(aligned: DataFrame) -> DataFrame:
    """Per response: first and last instant, sample count and first-gap class.

    The first gap is between the two earliest aligned rows (by instant, then occurrence):
    under one day is 'hourly', one day or more 'daily', a single row no class. One window
    and one aggregation, both on the response partitioning the rows already have.
    """
    rank = Window.partitionBy("response_id").orderBy("recorded_at", "occurrence")
    summary = (
        aligned.withColumn("_n", F.row_number().over(rank))
        .groupBy("response_id", "coin_id")
        .agg(
            F.min("recorded_at").alias("start_date"),
            F.max("recorded_at").alias("end_date"),
            F.count(F.lit(1)).alias("samples"),
            F.min(F.when(F.col("_n") == 1, F.col("recorded_at"))).alias("_t1"),
            F.min(F.when(F.col("_n") == 2, F.col("recorded_at"))).alias("_t2"),
        )
    )
    gap = seconds_between("_t1", "_t2")
    return summary.select(
        "response_id",
        "coin_id",
        "start_date",
        "end_date",
        "samples",
        _frequency(gap).alias("frequency"),
        gap.alias("first_gap_seconds"),
    )


def _frequency(gap_seconds: Column) -> Column:
    return (
        F.when(gap_seconds.isNull(), F.lit(None).cast("string"))
        .when(gap_seconds < HOURLY_LIMIT_SECONDS, F.lit("hourly"))
        .otherwise(F.lit("daily"))
    )


def with_frequency(aligned: DataFrame) -> DataFrame:
    """Aligned rows, each with its response's first-gap class (a window, no join)."""
    whole = (
        Window.partitionBy("response_id")
        .orderBy("recorded_at", "occurrence")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    gap = seconds_between(
        F.first("recorded_at").over(whole), F.nth_value("recorded_at", 2).over(whole)
    )
    return aligned.withColumn("frequency", _frequency(gap))


def response_ranges(responses: DataFrame) -> DataFrame:
    """First and last sample instant and sample count of each response with prices."""
    summary = response_summary(_aligned(_with_prices(parse_charts(responses))))
    return summary.select("response_id", "coin_id", "start_date", "end_date", "samples")


def response_frequency(responses: DataFrame) -> DataFrame:
    """'hourly' or 'daily' by the first gap only, for each response with prices."""
    summary = response_summary(_aligned(_with_prices(parse_charts(responses))))
    return summary.select("response_id", "coin_id", "frequency", "first_gap_seconds")


def hourly_price_history(responses: DataFrame, currency: str = "usd") -> DataFrame:
    """Raw hourly price rows as the price collector lands them.

    Only responses in ``currency`` (any case) that are usable and classed hourly
    contribute; overlapping responses are not de-duplicated here (the fact does that).
    """
    chosen = responses.where(F.lower("currency") == currency.lower())
    aligned = with_frequency(_aligned(_with_prices(parse_charts(chosen))))
    c = currency.lower()
    return aligned.where(F.col("frequency") == "hourly").select(
        F.col("recorded_at").alias("date"),
        F.col("price").alias(f"price_{c}"),
        F.col("market_cap").alias(f"mcap_{c}"),
        F.col("volume").alias(f"volume_{c}"),
        "coin_id",
    )


def hourly_samples(responses: DataFrame) -> DataFrame:
    """Aligned rows of all usable hourly responses, with their currency in lower case and ``fetched_at``."""
    aligned = with_frequency(_aligned(_with_prices(parse_charts(responses)))).where(F.col("frequency") == "hourly")
    envelopes = responses.select("response_id", F.lower("currency").alias("currency"), "fetched_at")
    return aligned.join(envelopes, "response_id")


def next_windows(responses: DataFrame, end: datetime | None = None) -> DataFrame:
    """The follow-up request for each parsed HTTP 200 response.

    Empty prices: 'initial' widens to the overall end; a second empty answer stops.
    Daily after 'initial' or 'widen': 'narrow' to 90 days from the first sample.
    Otherwise (daily after 'narrow', hourly, one sample): 'initial' from one minute
    after the last sample for 80 days, while that start is before the end.
    """
    end = end or datetime.now(UTC)
    parsed = parse_charts(responses.where(is_json_object(F.col("body"))))
    summary = response_summary(_aligned(_with_prices(parsed)))
    rows = parsed.select("response_id", "coin_id", "attempt", "request_start").join(
        summary.select("response_id", "start_date", "end_date", "frequency"), "response_id", "left"
    )
    empty = F.col("end_date").isNull()
    follow_start = F.timestamp_add("MINUTE", F.lit(1), "end_date")
    advance = follow_start < F.lit(end)
    narrow = (F.col("frequency") == "daily") & F.col("attempt").isin("initial", "widen")
    next_attempt = (
        F.when(empty, F.when(F.col("attempt") == "initial", F.lit("widen")))
        .when(narrow, F.lit("narrow"))
        .when(advance, F.lit("initial"))
    )
    next_start = (
        F.when(empty, F.when(F.col("attempt") == "initial", F.col("request_start")))
        .when(narrow, F.col("start_date"))
        .when(advance, follow_start)
    )
    next_end = (
        F.when(empty, F.when(F.col("attempt") == "initial", F.lit(end)))
        .when(narrow, F.timestamp_add("DAY", F.lit(NARROW_DAYS), "start_date"))
        .when(advance, F.timestamp_add("DAY", F.lit(WINDOW_DAYS), follow_start))
    )
    return rows.select(
        "response_id",
        "coin_id",
        "frequency",
        next_attempt.alias("next_attempt"),
        next_start.alias("next_start"),
        next_end.alias("next_end"),
    )


def _chart_sql(currency: str | None = None) -> str:
    """DuckDB CTEs over chart_responses: parsed responses, samples, aligned rows, summary."""
    only = f"AND lower(currency) = '{currency.lower()}'" if currency else ""
    series = " UNION ALL ".join(
        f"SELECT response_id, coin_id, '{s}' AS series, "
        f"TRY_CAST(json_extract(j, '$.{s}') AS DOUBLE[][]) AS arr FROM r"
        for s in SERIES
    )
    return f"""
WITH r AS (SELECT response_id, coin_id, attempt, timezone('UTC', request_start) AS request_start,
                  TRY_CAST(body AS JSON) AS j
           FROM chart_responses
           WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' {only}),
s AS (SELECT * FROM ({series}) WHERE arr IS NOT NULL),
samples AS (SELECT response_id, coin_id, series, CAST(i - 1 AS INTEGER) AS position,
                   epoch_ms(CAST(arr[i][1] AS BIGINT)) AS ts, arr[i][2] AS value
            FROM s, generate_series(1, len(arr)) t(i)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY response_id, series, ts ORDER BY position)
                       AS occurrence FROM samples),
aligned AS (SELECT response_id, coin_id, ts AS recorded_at, CAST(occurrence AS INTEGER) AS occurrence,
                   max(value) FILTER (WHERE series = 'prices') AS price,
                   max(value) FILTER (WHERE series = 'market_caps') AS market_cap,
                   max(value) FILTER (WHERE series = 'total_volumes') AS volume
            FROM numbered GROUP BY response_id, coin_id, ts, occurrence),
with_prices AS (SELECT * FROM aligned WHERE response_id IN
                (SELECT response_id FROM r WHERE json_array_length(j, '$.prices') > 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY recorded_at, occurrence) AS n
           FROM with_prices),
summary AS (SELECT response_id, coin_id, min(recorded_at) AS start_date, max(recorded_at) AS end_date,
                   count(*) AS samples,
                   (epoch_us(min(recorded_at) FILTER (WHERE n = 2))
                    - epoch_us(min(recorded_at) FILTER (WHERE n = 1))) / 1000000.0 AS first_gap_seconds
            FROM ranked GROUP BY response_id, coin_id),
classed AS (SELECT *, CASE WHEN first_gap_seconds IS NULL THEN NULL
                           WHEN first_gap_seconds < 86400 THEN 'hourly' ELSE 'daily' END AS frequency
            FROM summary)
"""


CHART_SAMPLES_SQL = _chart_sql() + "SELECT * FROM samples"

ALIGN_CHART_SERIES_SQL = _chart_sql() + "SELECT * FROM aligned"

RESPONSE_RANGES_SQL = (
    _chart_sql() + "SELECT response_id, coin_id, start_date, end_date, samples FROM classed"
)

RESPONSE_FREQUENCY_SQL = (
    _chart_sql() + "SELECT response_id, coin_id, frequency, first_gap_seconds FROM classed"
)

def hourly_price_history_sql(currency: str) -> str:
    return _chart_sql(currency) + f"""
SELECT a.recorded_at AS date, a.price AS price_{currency}, a.market_cap AS mcap_{currency},
       a.volume AS volume_{currency}, a.coin_id
FROM with_prices a JOIN classed c ON a.response_id = c.response_id
WHERE c.frequency = 'hourly'
"""


HOURLY_PRICE_HISTORY_SQL = hourly_price_history_sql("usd")

USABLE_CHART_RESPONSES_SQL = """
SELECT response_id, coin_id, reason IS NULL AS usable, reason FROM (
  SELECT response_id, coin_id,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT'
                OR json_type(TRY_CAST(body AS JSON), '$.prices') IS DISTINCT FROM 'ARRAY'
                THEN 'unparsable'
              WHEN json_array_length(TRY_CAST(body AS JSON), '$.prices') = 0 THEN 'empty'
         END AS reason
  FROM chart_responses)
"""


def next_windows_sql(end: datetime) -> str:
    e = f"TIMESTAMP '{end.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}'"
    follow = "c.end_date + INTERVAL 1 MINUTE"
    return _chart_sql() + f"""
SELECT r.response_id, r.coin_id, c.frequency,
       CASE WHEN c.end_date IS NULL THEN CASE WHEN r.attempt = 'initial' THEN 'widen' END
            WHEN c.frequency = 'daily' AND r.attempt IN ('initial', 'widen') THEN 'narrow'
            WHEN {follow} < {e} THEN 'initial' END AS next_attempt,
       CASE WHEN c.end_date IS NULL THEN CASE WHEN r.attempt = 'initial' THEN r.request_start END
            WHEN c.frequency = 'daily' AND r.attempt IN ('initial', 'widen') THEN c.start_date
            WHEN {follow} < {e} THEN {follow} END AS next_start,
       CASE WHEN c.end_date IS NULL THEN CASE WHEN r.attempt = 'initial' THEN {e} END
            WHEN c.frequency = 'daily' AND r.attempt IN ('initial', 'widen')
              THEN c.start_date + INTERVAL {NARROW_DAYS} DAY
            WHEN {follow} < {e} THEN {follow} + INTERVAL {WINDOW_DAYS} DAY END AS next_end
FROM r LEFT JOIN classed c ON r.response_id = c.response_id
"""
