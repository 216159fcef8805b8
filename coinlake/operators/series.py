"""Order-dependent work on time series that stays balanced when one series is huge.

A window partitioned by the series alone sends a whole series to one task; one coin may
hold a third of all rows. Here each series is cut into time buckets: neighbours inside a
bucket come from a window over (series, bucket), and neighbours across buckets from a
second window over the per-bucket first and last instants, a table with one row per
series and bucket. No task ever holds more than one bucket of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKET = "_bucket"


def bucket_of(ts: str = "recorded_at", bucket: str = "day") -> Column:
    return F.date_trunc(bucket, ts)


def bucketed_instants(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "recorded_at",
    bucket: str = "day",
    partitioned: bool = False,
) -> DataFrame:
    """Distinct non-NULL instants per series with their row count ``n``.

    Rows are hash-partitioned once on (series, bucket); every later window or aggregation
    keyed by (series, bucket) reuses that partitioning. With ``partitioned`` the input
    already carries ``_bucket`` and is partitioned on (series, ``_bucket``), for example a
    fact de-duplicated on that clustering, and no shuffle is added here.
    """
    keys = list(keys)
    rows = df.where(F.col(ts).isNotNull())
    if partitioned:
        rows = rows.select(*keys, BUCKET, ts)
    else:
        rows = rows.select(*keys, ts).withColumn(BUCKET, bucket_of(ts, bucket)).repartition(*keys, BUCKET)
    return rows.groupBy(*keys, BUCKET, ts).agg(F.count(F.lit(1)).alias("n"))


def bucket_edges(instants: DataFrame, keys: Sequence[str], ts: str = "recorded_at") -> DataFrame:
    """Per (series, bucket): rows, distinct instants, first and last instant."""
    return instants.groupBy(*keys, "_bucket").agg(
        F.sum("n").alias("_rows"),
        F.count(F.lit(1)).alias("_instants"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
    )


def pairs_of(instants: DataFrame, edges: DataFrame, keys: Sequence[str], ts: str = "recorded_at") -> DataFrame:
    """Consecutive pairs inside buckets (window over series x bucket) and across buckets
    (window over the per-bucket edges of each series)."""
    keys = list(keys)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    inside = instants.select(
        *keys, F.col(ts).alias("prev_at"), F.lead(ts).over(in_bucket).alias("next_at")
    ).where(F.col("next_at").isNotNull())
    across_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    across = edges.select(
        *keys,
        F.col("_last").alias("prev_at"),
        F.lead("_first").over(across_buckets).alias("next_at"),
    ).where(F.col("next_at").isNotNull())
    return inside.unionByName(across)


def consecutive_instants(
    df: DataFrame, keys: Sequence[str], ts: str = "recorded_at", bucket: str = "day"
) -> DataFrame:
    """Each pair of consecutive distinct non-NULL instants per series.

    Returns ``keys..., prev_at, next_at``. NULL keys form their own series.
    """
    instants = bucketed_instants(df, keys, ts, bucket)
    return pairs_of(instants, bucket_edges(instants, keys, ts), keys, ts)


def hours_between(earlier: Column | str, later: Column | str) -> Column:
    """Exact difference in hours (microsecond precision) as a double."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return (F.unix_micros(l_) - F.unix_micros(e)) / F.lit(3_600_000_000.0)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return (F.unix_micros(l_) - F.unix_micros(e)) / F.lit(1_000_000.0)
