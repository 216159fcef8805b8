"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` runs in a row the smallest hash is chosen,
the rightmost one if several are equal. A text's fingerprint is the chosen hashes with the positions of
their words. Two texts with ``GRAM + WINDOW - 1`` words in a row in common always share a chosen hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8  # a power of two, since window minima are built by doubling
ROWS_A_BUCKET = 1000
LOW = (1 << 32) - 1


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the chosen runs of the column ``text``, which has no nulls.

    A chosen run is 31 bits of hash, then 32 of the position of its first word, counted down.
    """
    words, least = F.col("_words"), F.col("_least")

    def run(word: Column, at: Column) -> Column:
        parts = [word, *(F.get(words, at + k) for k in range(1, GRAM))]
        return F.shiftrightunsigned(F.xxhash64(*parts), 33) * F.lit(1 << 32) + (F.lit(LOW) - at)

    docs = docs.withColumn("_words", F.split(F.lower(text), r"\s+"))
    docs = docs.withColumn("_least", F.slice(F.transform(words, run), 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(1))))
    width = 1
    while width < WINDOW:
        # a column for each step: nested in one expression, every use of a step would compute it again
        docs = docs.withColumn("_least", F.zip_with(least, F.slice(least, width + 1, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.least(a, b)))
        width *= 2
    windows = F.greatest(F.size(words) - (GRAM - 1) - (WINDOW - 1), F.lit(1))
    return docs.withColumn(name, F.array_distinct(F.slice(least, 1, windows))).drop("_words", "_least")


def hashes(runs: str) -> Column:
    return F.array_distinct(F.transform(runs, lambda x: F.shiftright(x, 32)))


def shown(runs: str) -> Column:
    """A fingerprint as text: each chosen hash in hexadecimal and its word's position."""
    return F.array_join(F.transform(runs, lambda x: F.concat(F.hex(F.shiftright(x, 32)), F.lit("@"), (F.lit(LOW) - x.bitwiseAND(F.lit(LOW))).cast("string"))), " ")


def likeness(a: str, b: str) -> Column:
    """Jaccard likeness of two arrays of distinct hashes."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and an edited text whose last quarter comes from the next document.

    The last ``floor(n_chars / 4)`` characters are replaced by as many from the start of the next document
    in ascending order of id (texts break ties, rows without id come first, and the last document is
    followed by the first). Returns doc_id, n_chars, edited_sha256, both fingerprints, near_edited and
    near_next: the likeness to the edited text and to the next document. A null text is empty; texts of
    under three words are one run. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) * ROWS_A_BUCKET // max(rows, 1)))
    bucket = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("long")
    docs = docs.withColumn("bucket", bucket)

    firsts = docs.groupBy("bucket").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("bucket")  # a row for about a thousand documents
    follows = firsts.select("first_id", "bucket", F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(Window.partitionBy())).alias("before"))
    heads = docs.join(follows, "bucket").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("before").agg(F.min("text").alias("head"))
    heads = with_fingerprint(heads, "head", "head_runs").select(F.col("before").alias("bucket"), "head", hashes("head_runs").alias("head_hashes"))

    docs = with_fingerprint(docs.repartition("bucket"), "text", "runs").withColumn("hashes", hashes("runs"))
    following = Window.partitionBy("bucket").orderBy("doc_id", "text")
    docs = docs.withColumn("next", F.lead(F.struct("text", "hashes")).over(following)).join(heads, "bucket", "left")
    docs = docs.select(
        "doc_id",
        "text",
        "runs",
        "hashes",
        F.length("text").cast("long").alias("n_chars"),
        F.coalesce("next.text", "head").alias("next_text"),
        F.coalesce("next.hashes", "head_hashes").alias("next_hashes"),
    )
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next_text", F.lit(1), cut)))
    docs = with_fingerprint(docs, "edited", "edited_runs").withColumn("edited_hashes", hashes("edited_runs"))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        shown("runs").alias("fingerprint"),
        shown("edited_runs").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
    )
