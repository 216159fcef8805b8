"""The batch store behind the streams: replays change nothing, repeats are dropped.

The price rows below are made up for the test.
"""

import os
from datetime import datetime

from coinlake import schemas
from coinlake.operators.incremental import lacking_rows
from coinlake.streaming.ingest import BatchStore, new_rows
from helpers import assert_same_bag


def rows(spark, items):
    return spark.createDataFrame(
        [(c, t, "usd", p, 1.0, 1.0) for c, t, p in items], schemas.COIN_METRICS
    )


def store_batch(store, batch, batch_id):
    store.write(new_rows(batch, store, batch_id), batch_id)


def test_lacking_rows_are_found_by_one_shuffle(spark, capsys):
    stored = rows(spark, [("alpha", datetime(2024, 1, 1), None), ("alpha", datetime(2024, 1, 2), float("nan"))])
    added = rows(spark, [("beta", datetime(2024, 1, 1), None), ("alpha", datetime(2024, 1, 1), 0.0)])
    lacking = lacking_rows(stored.union(added).union(added), stored)
    assert_same_bag(lacking.collect(), added.collect())
    lacking.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_replayed_batch_writes_the_same_rows(spark, scratch_dir):
    store = BatchStore(spark, os.path.join(scratch_dir, "store"), schemas.COIN_METRICS)
    a = (("alpha", datetime(2024, 1, 1, 1), 1.0), ("alpha", datetime(2024, 1, 1, 2), 2.0))
    b = (("alpha", datetime(2024, 1, 1, 2), 2.0), ("beta", datetime(2024, 1, 2, 0), 3.0))
    store_batch(store, rows(spark, a + a), 0)
    store_batch(store, rows(spark, a), 0)
    assert_same_bag(store.read().collect(), rows(spark, a).collect())
    store_batch(store, rows(spark, b), 1)
    store_batch(store, rows(spark, b), 1)
    expected = rows(spark, a + (b[1],)).collect()
    assert_same_bag(store.read().collect(), expected)
    assert_same_bag(store.of_batch(1).collect(), rows(spark, (b[1],)).collect())


def test_late_rows_for_old_dates_are_still_de_duplicated(spark, scratch_dir):
    store = BatchStore(spark, os.path.join(scratch_dir, "store"), schemas.COIN_METRICS)
    early = (("alpha", datetime(2024, 1, 1, 1), 1.0),)
    store_batch(store, rows(spark, early), 0)
    store_batch(store, rows(spark, (("beta", datetime(2024, 6, 1), 5.0),)), 1)
    late = early + (("alpha", datetime(2024, 1, 1, 3), 1.5), (None, None, None))
    store_batch(store, rows(spark, late), 2)
    assert store.read().count() == 4
    assert_same_bag(store.of_batch(2).collect(), rows(spark, late[1:]).collect())


def test_price_stream_over_landed_csv_files(spark, scratch_dir):
    from pyspark.sql import functions as F

    from coinlake.operators import model
    from coinlake.sources import csv_files, landed
    from coinlake.streaming import ingest
    from helpers import data_dir

    rows = landed.price_rows(spark, data_dir("odd"))
    landing = os.path.join(scratch_dir, "coin_price_data")
    csv_files.write_csv(
        rows.select(*schemas.PRICE_CSV_COLUMNS).withColumn("coin", F.col("coin_id")),
        landing,
        partition_by="coin",
    )
    query = ingest.start_fact_ingest(
        spark, landing, os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ckpt"),
        "prices", available_now=True, fmt="csv",
    )
    query.awaitTermination()
    got = ingest.fact_store(spark, os.path.join(scratch_dir, "store"), "prices")
    assert_same_bag(got.collect(), model.coin_metrics_fact(rows).collect())
