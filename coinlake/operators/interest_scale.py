"""Search-interest scores of a file on one scale.

A file is stitched from weekly pulls, each scaled so that its own maximum is 100. Two pulls share an hour, and
the two scores of that hour tell how the pulls relate. A pull's factor is thus the product of all such
ratios since the last break, so the whole scan is a running product over one row for each pull.
Finding the pulls needs every row's predecessor; rows are looked at in stretches of a file, and only one row
for each stretch is carried to the next, so a very long file isn't one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators import model
from coinlake.session import cut_lineage

FILE = ("source_file", "coin_id", "keyword")
STRETCH = 10_000  # row numbers of a file looked at together


def rescale_interest(trend_rows: DataFrame) -> DataFrame:
    """Each score with its value on the file's scale: source_file, coin_id, keyword, segment, recorded_at, trend_value, interest.

    Rows are taken in order of their row number ``_c0``; those without a time or number are left out, and
    repeated ones count once. A row not later than the one before starts a pull. If both have the same
    hour and positive scores, the pull is scaled to agree there and its first row is dropped. Otherwise a
    new segment begins. Segments are numbered from 1 in each file, and the greatest score of each is 100.
    """
    typed = model.type_trends(trend_rows, "source_file", F.when(F.col("_c0").rlike("^[0-9]+$"), F.col("_c0")).try_cast("decimal(38,0)").alias("n"))
    rows = typed.where(F.col("recorded_at").isNotNull() & F.col("n").isNotNull())
    rows = rows.withColumn("stretch", F.floor(F.col("n") / STRETCH)).repartition(*FILE, "stretch").distinct()
    pulls_of = cut_lineage(_numbered_pulls(rows), "pulls")

    joined = F.col("ratio").isNotNull()
    pulls = pulls_of.groupBy(*FILE, "pull").agg(F.max("ratio").alias("ratio"), F.max("trend_value").alias("greatest"))
    in_file = Window.partitionBy(*FILE).orderBy("pull")
    pulls = pulls.withColumn("segment", F.sum(F.when(joined, 0).otherwise(1)).over(in_file).cast("int"))
    in_segment = Window.partitionBy(*FILE, "segment")
    factor = F.product(F.coalesce("ratio", F.lit(1.0))).over(in_segment.orderBy("pull"))
    top = F.max(F.col("factor") * F.col("greatest")).over(in_segment)
    pulls = pulls.withColumn("factor", factor).withColumn("factor", F.when(top > 0, F.col("factor") * 100 / top).otherwise(F.col("factor")))
    scaled = pulls_of.where(F.col("ratio").isNull()).join(pulls.select(*FILE, "pull", "segment", "factor"), [*FILE, "pull"])
    return scaled.select(*FILE, "segment", "recorded_at", "trend_value", (F.col("trend_value") * F.col("factor")).alias("interest"))


def _numbered_pulls(rows: DataFrame) -> DataFrame:
    """Rows with the number of their pull; the first row of a joined pull has the ``ratio`` to the pull before."""
    order = [F.asc_nulls_first(c) for c in ("n", "recorded_at", "trend_value")]
    here = Window.partitionBy(*FILE, "stretch")
    last = F.max(F.struct("n", "recorded_at", "trend_value")).alias("last")
    stretches = Window.partitionBy(*FILE).orderBy("stretch")
    ends = rows.groupBy(*FILE, "stretch").agg(last).withColumn("before", F.lag("last").over(stretches)).drop("last")
    rows = rows.join(ends, [*FILE, "stretch"])
    before = F.coalesce(F.lag(F.struct("n", "recorded_at", "trend_value")).over(here.orderBy(*order)), F.col("before"))
    rows = rows.withColumn("before", before)
    starts = F.col("before").isNull() | (F.col("recorded_at") <= F.col("before.recorded_at"))
    agree = (F.col("recorded_at") == F.col("before.recorded_at")) & (F.col("trend_value") > 0) & (F.col("before.trend_value") > 0)
    rows = rows.withColumn("starts", starts.cast("int")).withColumn("ratio", F.when(agree, F.col("before.trend_value") / F.col("trend_value")))
    earlier = F.sum("starts_here").over(stretches) - F.col("starts_here")
    counts = rows.groupBy(*FILE, "stretch").agg(F.sum("starts").alias("starts_here")).select(*FILE, "stretch", earlier.alias("earlier"))
    number = F.sum("starts").over(here.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) + F.col("earlier")
    return rows.join(counts, [*FILE, "stretch"]).select(*FILE, number.alias("pull"), "recorded_at", "trend_value", "ratio")
