"""Walking each coin's price history through the landed market-chart responses.

Every answered request points to the request the collector makes next (see
``charts.next_windows``). Linking each response to the landed response of that next
request gives chains; the walk numbers the steps of every chain from its first request.

Chains are ranked by pointer jumping: each round, every response replaces its
ancestor pointer by its ancestor's ancestor and adds up the distances, so a chain of
length L is ranked in about log2(L) rounds of one self-join each. Each round's table
is staged as Parquet in the shared folder, which keeps the lineage short.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.charts import is_json_object, next_windows
from coinlake.session import cut_lineage


def _requests(responses: DataFrame) -> DataFrame:
    """One answered request per (coin, currency, attempt, start): its latest parsed HTTP 200 response."""
    good = responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    latest = Window.partitionBy("coin_id", F.lower("currency"), "attempt", "request_start").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc()
    )
    return (
        good.select("response_id", "coin_id", F.lower("currency").alias("currency"), "attempt", "request_start", "request_end", "fetched_at")
        .withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .drop("_n", "fetched_at")
    )


def collection_walk(responses: DataFrame, end: datetime | None = None) -> DataFrame:
    """Every answered request with its chain, step and what the collector does next.

    walk_state is 'next' when the follow-up request has landed, 'waiting' when it has
    not landed yet, and 'done' when the collector makes no further request (the end is
    reached, or a repeated empty answer stops it). Responses whose follow-ups lead back to
    themselves (samples before their own request) get 'cycle' and no chain or step.
    """
    requests = _requests(responses)
    follow = next_windows(responses, end)
    steps = requests.join(follow.drop("coin_id", "currency"), "response_id")
    targets = requests.select(
        F.col("response_id").alias("succ"),
        F.col("coin_id").alias("_c"),
        F.col("currency").alias("_m"),
        F.col("attempt").alias("_a"),
        F.date_trunc("second", "request_start").alias("_s"),
    )
    linked = steps.join(
        targets,
        (F.col("coin_id") == F.col("_c"))
        & (F.col("next_attempt") == F.col("_a"))
        & F.col("currency").eqNullSafe(F.col("_m"))
        & (F.date_trunc("second", "next_start") == F.col("_s")),  # requests are sent in whole seconds
        "left",
    ).drop("_c", "_m", "_a", "_s", "currency")
    linked = cut_lineage(linked)

    # one predecessor per response; a request reached from two others keeps the earlier
    first_pred = Window.partitionBy("succ").orderBy("request_start", "attempt", "response_id")
    preds = (
        linked.where(F.col("succ").isNotNull())
        .withColumn("_n", F.row_number().over(first_pred))
        .where(F.col("_n") == 1)
        .select(F.col("succ").alias("response_id"), F.col("response_id").alias("pred"))
    )
    state = cut_lineage(
        linked.select("response_id")
        .join(preds, "response_id", "left")
        .select(
            "response_id",
            F.col("pred").alias("anc"),
            F.when(F.col("pred").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        )
    )
    # chains of at most n responses are ranked within ceil(log2 n) rounds; a response
    # still moving after that lies on a cycle (responses whose samples run backwards)
    rounds_needed = math.ceil(math.log2(max(linked.count(), 1))) + 1
    for _ in range(rounds_needed):
        up = state.select(
            F.col("response_id").alias("_id"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist")
        )
        joined = state.join(up, F.col("anc") == F.col("_id"), "left")
        jump = F.col("_anc").isNotNull()
        state = cut_lineage(
            joined.select(
                "response_id",
                F.when(jump, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
                F.when(jump, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
                jump.alias("_moved"),
            )
        )
        moved = state.where("_moved").limit(1).count() > 0
        state = state.drop("_moved")
        if not moved:
            break

    roots = state.select(F.col("response_id").alias("_root"), F.col("anc").alias("_root_anc"))
    on_cycle = F.col("anc").isNotNull() & F.col("_root_anc").isNotNull()
    ranked = state.join(roots, F.col("anc") == F.col("_root"), "left").select(
        "response_id",
        F.when(~on_cycle, F.coalesce("anc", "response_id")).alias("chain"),
        F.when(~on_cycle, F.col("dist")).cast("int").alias("step"),
        on_cycle.alias("_cycle"),
    )
    walk_state = (
        F.when(F.col("_cycle"), F.lit("cycle"))
        .when(F.col("succ").isNotNull(), F.lit("next"))
        .when(F.col("next_attempt").isNotNull(), F.lit("waiting"))
        .otherwise(F.lit("done"))
    )
    return linked.join(ranked, "response_id").select(
        "coin_id",
        "chain",
        "step",
        "response_id",
        "attempt",
        "request_start",
        "request_end",
        "frequency",
        "next_attempt",
        "next_start",
        "next_end",
        F.col("succ").alias("next_response_id"),
        walk_state.alias("walk_state"),
    )
