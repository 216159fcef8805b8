"""Tells how the vocabulary of each source differs from other sources, and which terms are typical of it.

Terms are counted from sorted pointers. Within a slice of texts, every word start becomes a pointer into the
Arrow buffer, and the pointers are sorted by the text behind them, eight bytes at a time: those that still
agree after eight bytes are sorted by the next eight, and so on. Equal terms then stand in one run, with their
documents and sources in order, so that counting needs no table of words. Spark adds up the slices.

Shares are whole numbers of billionths and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.words import slices, text_bytes
from coinlake.session import cut_lineage

SLICE_BYTES = 16 << 20
BUCKET_TERMS = 50_000
MOST_CELLS = 1 << 21  # terms times sources compared at once
LETTERS = np.arange(256, dtype=np.uint8)  # the byte itself where it belongs to a term, A-Z as a-z, else 0
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0
LETTERS[ord("A") : ord("Z") + 1] += 32
SHARE = "1 + (1000000000 * ({count} + 1)) div ({total} + {terms})"


def divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Differences between sources, by language: lang, source, part, item, value, rank.

    A term is a run of ASCII letters and other characters beyond ASCII, with A-Z as a-z. A language keeps the
    terms in at least ``least_docs`` of its documents. The share p of a term in a source is
    1 + floor(10^9 (count + 1) / (all its counts + number of terms)), and its distance from a share q
    is floor((p - q)^2 / q).

    Part ``pair`` has every other source of the language and the sum of distances from its shares over all
    terms; part ``term`` has the ``top`` terms of the source with the greatest distances above the
    language's share. Null texts, languages and sources count as empty ones; a language without terms has
    pairs with value 0. Repeated rows count as documents of their own, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    slices_of = docs.mapInArrow(_count_slices, "lang string, source string, term string, n long, docs long")
    # a slice holds a term at most once for each source; one exchange serves both sums
    counts = slices_of.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    terms = cut_lineage(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    found = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("all_n").alias("all_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = cut_lineage(groups.fillna(0, ["total", "all_total", "terms"]), "groups")
    result = _pairs(terms, groups).unionByName(_typical_terms(terms, groups, top))
    return result.select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _typical_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    rows = terms.select("lang", F.col("term").alias("item"), "all_n", F.inline("sources")).join(groups, ["lang", "source"])
    rows = rows.withColumns(
        {
            "p": F.expr(SHARE.format(count="n", total="total", terms="terms")),
            "q": F.expr(SHARE.format(count="all_n", total="all_total", terms="terms")),
        }
    )
    distance = F.expr("(p - q) * (p - q) div q")
    return _ranked(rows.where("p > q").withColumn("value", distance), "term").where(F.col("rank") <= top)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Distances between all sources of a language, summed over buckets of its terms."""
    buckets = terms.count() // BUCKET_TERMS + 1
    own = terms.select("lang", "sources", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"))
    every = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    sums = own.groupBy("lang", "bucket").cogroup(every.groupBy("lang", "bucket")).applyInArrow(
        _distances, "lang string, source string, item string, value long"
    )
    return _ranked(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _distances(terms: pa.Table, groups: pa.Table) -> pa.Table:
    groups = groups.sort_by("source")
    names = groups.column("source").combine_chunks()
    total, kept = groups.column("total").to_numpy(), groups.column("terms").to_numpy()
    size = len(names)
    sums = np.zeros((size, size), np.int64)
    step = max(1, MOST_CELLS // size)
    for start in range(0, len(terms), step):
        lists = terms.column("sources").slice(start, step).combine_chunks()
        source, n = lists.flatten().flatten()
        counts = np.zeros((len(lists), size), np.int64)
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        counts[row, compute.index_in(source, names).to_numpy()] = n.to_numpy()
        shares = 1 + 1_000_000_000 * (counts + 1) // (total + kept)
        for own in range(size):
            sums[own] += ((shares[:, own : own + 1] - shares) ** 2 // shares).sum(axis=0)
    own, other = np.nonzero(~np.eye(size, dtype=bool))
    lang = groups.column("lang")[0].as_py()
    columns = [pa.array([lang] * len(own), pa.string()), names.take(pa.array(own)), names.take(pa.array(other)), pa.array(sums[own, other])]
    return pa.table(columns, ["lang", "source", "item", "value"])


def _digits(text: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes behind each pointer as one number, zeros after the term's end."""
    whole = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)
    missing = (8 - np.clip(left, 0, 8)).astype(np.uint64) * np.uint64(8)
    return np.where(left > 0, whole >> (missing & np.uint64(63)) << (missing & np.uint64(63)), np.uint64(0))


def sort_pointers(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of pointers by their terms, ties in the given order, and where each run of equal terms begins.

    ``text`` needs seven more bytes after the last term.
    """
    if not len(starts):
        return starts, starts
    digits = _digits(text, starts, lengths)
    order = np.argsort(digits, kind="stable")
    digits = digits[order]
    begins = np.append(True, digits[1:] != digits[:-1])
    open_at, depth = np.arange(len(starts)), 8  # places in order whose run may still differ further on
    while True:
        run = np.cumsum(begins[open_at])
        next_run = run[1:] != run[:-1]
        alone = np.append(next_run, True) & np.append(True, next_run)
        keep = (lengths[order[open_at]] >= depth) & ~alone
        open_at, run = open_at[keep], run[keep]
        if not len(open_at):
            return order, np.flatnonzero(begins)
        own = order[open_at]
        digits = _digits(text, np.minimum(starts[own] + depth, len(text) - 8), lengths[own] - depth)
        sort = np.lexsort((digits, run))
        order[open_at], digits = own[sort], digits[sort]
        begins[open_at[1:]] |= (digits[1:] != digits[:-1]) | (run[1:] != run[:-1])
        depth += 8


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            yield count_terms(part)


def count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term, by language and source."""
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])  # runs then list a group's documents together
    lang, source = docs.column("lang"), docs.column("source")
    data, offsets = text_bytes(docs.column("text"))
    text = np.append(LETTERS[data], np.zeros(8, np.uint8))
    inside = text[:-8] > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]  # texts touch without a space between them
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(~inside | begins), len(data))
    lengths = stops[np.searchsorted(stops, starts, side="right")] - starts
    doc = np.searchsorted(offsets, starts, side="right") - 1
    owners = list(zip(lang.to_pylist(), source.to_pylist(), strict=True))
    group = np.cumsum([a != b for a, b in zip(owners, owners[:1] + owners[:-1], strict=True)])

    order, runs = sort_pointers(text, starts, lengths)
    doc = doc[order]
    new_term = np.zeros(len(order), bool)
    new_term[runs] = True
    new_doc, new_group = new_term.copy(), new_term.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    new_group[1:] |= group[doc[1:]] != group[doc[:-1]]
    rows = np.flatnonzero(new_group)
    first = order[rows]
    n = np.diff(np.append(rows, len(order)))
    in_docs = np.add.reduceat(new_doc, rows, dtype=np.int64) if len(rows) else n
    sizes = lengths[first]
    ends = np.cumsum(sizes)
    letters = text[np.repeat(starts[first] - (ends - sizes), sizes) + np.arange(sizes.sum())]
    terms = pa.Array.from_buffers(
        pa.large_string(), len(rows), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(letters.tobytes())]
    )
    of = pa.array(doc[rows])
    columns = [lang.take(of), source.take(of), terms.cast(pa.string()), pa.array(n), pa.array(in_docs)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
