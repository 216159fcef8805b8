"""Mix sources to target weights: each document is repeated a Poisson number of times.

The mean number of repeats of a source is its share in the mixture over its share in the documents,
times the wanted size of the mixture. A document's number of repeats is read off the Poisson
distribution at a chance value hashed from the document, so a rerun gives the same mixture. The
repeated rows are then shuffled over all partitions. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.session import cut_lineage

MOST_AT_ONCE = 50.0  # larger means are split into several draws, whose probabilities can't underflow
STEPS = 150  # the chance of more than 150 at a mean of 50 is below 1e-25


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    repeats: float = 1.0,
    evenness: float = 0.5,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Rows of ``docs``, each repeated as often as its source's weight asks, in random order.

    ``weights`` has ``source`` and ``weight``; a source that it lacks, or whose weight is null, zero or
    negative, is left out. Without it a source weighs its number of documents to the power
    ``1 - evenness``: 0 keeps the given mixture, and 1 makes all sources equal. ``repeats`` is the expected
    number of rows returned over the number given. A null source counts as a source. Rows that
    are equal in id and text are repeated equally often. All columns are kept, whatever their names.
    """
    spark = docs.sparkSession
    names, fields = docs.columns, docs.schema
    numbered = [f"c{k}" for k in range(len(names))]  # no column of the documents can then clash with a computed one
    source_col, id_col, text_col = (numbered[names.index(name)] for name in (source_col, id_col, text_col))
    docs = docs.toDF(*numbered)
    sources = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count("*").alias("_rows"))
    if weights is None:
        sources = sources.withColumn("_weight", F.pow("_rows", F.lit(1.0 - evenness)))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").cast("double").alias("_weight"))
        sources = sources.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").where("_weight > 0").drop("_given")
    sources = cut_lineage(sources, "sources")
    total, weight = sources.agg(F.sum("_rows"), F.sum("_weight")).first()
    if not total:
        return spark.createDataFrame([], fields)
    mean = F.col("_weight") / F.lit(weight) * F.lit(total * repeats) / F.col("_rows")
    draws = F.ceil(mean / MOST_AT_ONCE).cast("int")
    sources = sources.select("_source", draws.alias("_draws"), _distribution(mean / draws).alias("_below"))
    sources = cut_lineage(sources, "rates")  # its size is then known, and Spark can choose to broadcast it

    chosen = docs.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    chosen = chosen.withColumn("_key", key)
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, draw: n + _repeats(F.xxhash64("_key", draw), F.col("_below"))
    )
    copies = chosen.withColumn("_count", count).where("_count > 0")
    copies = copies.select(*numbered, "_key", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy"))
    copies = copies.withColumn("_place", F.xxhash64("_key", "_copy", F.lit("place")))
    return copies.repartition("_place").sortWithinPartitions("_place").select(*numbered).toDF(*names)


def _distribution(mean: Column) -> Column:
    """The Poisson distribution's probabilities of at most 0, 1, 2, ... as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("one"), first.alias("sum"), F.array(first).alias("all"))

    def step(state: Column, k: Column) -> Column:
        one = state["one"] * mean / k
        total = state["sum"] + one
        return F.struct(one.alias("one"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state["all"])


def _repeats(hashed: Column, below: Column) -> Column:
    """The number of steps of the distribution that a chance value from 0 to 1 lies above."""
    chance = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / F.lit(2.0**53)
    return F.size(F.filter(below, lambda p: p < chance))
