"""A quality filter by importance resampling: keep the documents most like a target collection.

Two generative models of hashed n-grams (words, runs of punctuation and pairs of them, each once for
a document that has it) are counted:
one on labelled good documents, the target, and one on all documents, the raw collection. A
document's score is the sum of its n-grams' log ratios between the two. Its key is the score over a
temperature plus Gumbel noise, and the rows with the top k keys stay; that is sampling k documents
without replacement in proportion to their importance.

Log ratios are measured from the median, so that ordinary text scores zero at any length, and count
only where they are large and beyond chance. Each n-gram is counted under ``TABLES`` hash functions and
takes the ratio nearest to zero, so a rare word isn't blamed for a telling one in the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import MARKS_APART, mix, seeds, slices, split_words
from coinlake.session import cut_lineage

TABLES, BITS = 2, 19
CHUNK = 4096  # buckets in one row of counts
ROW_BITS = np.uint64((1 << 24) - 1)  # low bits of n-gram hashes, left free for a text's row in its batch
SALTS = seeds(TABLES + 3, salt=9)
LABELLED_ROWS = 100_000  # at most so many labelled rows fit the target model and the cut
LEAST_RATIO = 1.0  # log ratios nearer to the median than this count as none
LEAST_SIGMAS = 4.0  # of a likelihood-ratio test, which is fair to rare n-grams too
LOST = 0.01  # share of good labelled documents below the cut where no label is bad
LOWEST = -20  # scores below this are equally bad when the cut is chosen


def resample(
    docs: DataFrame, labels: DataFrame, temperature: float = 0.1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The kept rows of ``docs`` with all columns and their importance as ``score``.

    ``labels`` has the id, quality (1 good) and toxic (1 bad); a row is good if quality is 1 and toxic
    isn't. The number kept, k, is that of the documents above the score that best tells good labelled
    documents from bad ones; without bad labels, of those above the worst ``LOST`` of the good ones,
    which can cost some more of the unlabelled good ones where labels are few. Bad labels have no other use. Nothing is dropped where none is good. An existing
    column ``score`` is replaced. Null and empty texts score 0, as ordinary text does. Equal texts have
    equal keys and stay or go together. k is met to within one row in 100,000.
    """
    known = labels.select(F.col(id_col).cast("long").alias("_id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int").alias("_good"))
    known = known.where("_id is not null and _good is not null").groupBy("_id").agg(F.min("_good").alias("_good"))
    known = cut_lineage(known.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS), "labels")
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(F.broadcast(known), "_id", "left").select("text", "_good")  # bounded by LABELLED_ROWS

    schema = "chunk int, raw array<long>, target array<long>"
    counts = texts.mapInArrow(_count, schema).repartition("chunk").mapInArrow(_sum, schema)
    weights = log_ratios(counts.toArrow()).astype(np.float32)  # TABLES * 2 ** BITS counts of each kind, however many documents

    schema = "score double, _sample_key double"
    scored = cut_lineage(texts.mapInArrow(_score(weights, temperature, "text", ["_good"]), f"_good int, {schema}"), "scores")
    level = F.greatest(F.floor(F.col("score") * 4) / 4, F.lit(float(LOWEST)))
    levels = scored.groupBy(level.alias("level"), "_good").count().toArrow().to_pylist()
    cut = best_cut(levels)
    kept = scored.agg(F.avg((F.col("score") >= cut).cast("double"))).first()[0]
    if kept is None or kept == 1.0:
        least = float("-inf")  # all stay
    else:
        least = scored.agg(F.percentile_approx("_sample_key", 1.0 - kept, 100_000)).first()[0]
    docs = docs.drop("score")
    names = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(_score(weights, temperature, text_col, docs.columns), f"{names}, {schema}").where(F.col("_sample_key") > least).drop("_sample_key")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram hashes, index of each text's first, hash of each text)."""
    words = split_words(texts, MARKS_APART)
    hashes, first = words.hashes, words.first
    again = np.zeros(len(hashes), bool)
    same = hashes[1:] == hashes[:-1]
    again[3:] = same[2:] & same[1:-1] & same[:-2]
    single = np.where(again, SALTS[-1], hashes)  # from its fourth time in a row, any word is a repetition
    pairs = single * SALTS[-2]
    pairs[1:] += single[:-1]
    sums = np.append(np.uint64(0), np.cumsum(pairs))
    return np.stack([single, mix(pairs)], axis=1).reshape(-1) & ~ROW_BITS, first * 2, mix(sums[first[1:]] - sums[first[:-1]])


def _buckets(features: np.ndarray, table: int) -> np.ndarray:
    return ((features * SALTS[table]) >> np.uint64(64 - BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = counts = np.zeros((2, TABLES, 1 << BITS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            features, first, _ = _features(part.column("text"))
            rows = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(first))
            once = np.unique(features | rows)  # n-grams that a text repeats count once
            rows, features = (once & ROW_BITS).astype(np.int64), once & ~ROW_BITS
            label = part.column("_good").fill_null(-1).to_numpy(zero_copy_only=False)[rows]
            for table in range(TABLES):
                buckets = _buckets(features, table)
                raw[table] += np.bincount(buckets, minlength=1 << BITS)
                target[table] += np.bincount(buckets[label == 1], minlength=1 << BITS)
    yield _chunks(np.arange((TABLES << BITS) // CHUNK), counts.reshape(2, -1, CHUNK))


def _chunks(chunks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(chunks) + 1, dtype=np.int32) * CHUNK
    lists = [pa.ListArray.from_arrays(offsets, kind.reshape(-1)) for kind in counts]
    return pa.RecordBatch.from_arrays([pa.array(chunks.astype(np.int32)), *lists], ["chunk", "raw", "target"])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each chunk, one batch after another."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        counts = np.stack([column.flatten().to_numpy().reshape(-1, CHUNK) for column in batch.columns[1:]], axis=1)
        for chunk, own in zip(batch.column("chunk").to_pylist(), counts, strict=True):
            sums[chunk] = sums.get(chunk, 0) + own
    if sums:
        yield _chunks(np.array(list(sums)), np.stack(list(sums.values()), axis=1))


def log_ratios(counts: pa.Table) -> np.ndarray:
    """Each bucket's log ratio of target to raw frequency, from the median; 0 if small or by chance.

    Chance is judged by the target's count, which must be far from the usual share of the raw count.
    """
    counts = counts.sort_by("chunk")
    raw, target = (counts.column(name).combine_chunks().flatten().to_numpy() for name in ("raw", "target"))
    if not len(raw) or not target.any():
        return np.zeros((TABLES, 1 << BITS))
    ratio = np.log((target + 0.5) / (raw + 0.5))
    order = np.argsort(ratio)
    middle = ratio[order][np.searchsorted(np.cumsum(raw[order]), raw.sum() / 2)]
    share = min(float(np.exp(middle)), 0.999)
    rest = raw - target
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = np.where(target > 0, target * np.log(target / (raw * share)), 0.0)
        outside = np.where(rest > 0, rest * np.log(rest / (raw * (1 - share))), 0.0)
    sure = 2 * (inside + outside) > LEAST_SIGMAS**2
    ratio -= middle
    return np.where(sure & (np.abs(ratio) > LEAST_RATIO), ratio, 0.0).reshape(TABLES, -1)


def _score(weights: np.ndarray, temperature: float, text_col: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                features, first, text_hash = _features(part.column(text_col))
                ratios = weights[0][_buckets(features, 0)]
                telling = np.flatnonzero(ratios)
                for table in range(1, TABLES):
                    other = weights[table][_buckets(features[telling], table)]
                    least = np.where(np.abs(other) < np.abs(ratios[telling]), other, ratios[telling])
                    ratios[telling] = np.where(other * ratios[telling] > 0, least, 0.0)
                sums = np.append(0.0, np.cumsum(ratios[telling]))[np.searchsorted(telling, first)]
                scores = np.round(np.diff(sums), 9)
                chance = ((mix(text_hash + SALTS[-3]) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
                keys = scores / temperature - np.log(-np.log(chance))
                columns = [part.column(name) for name in keep] + [pa.array(scores), pa.array(keys)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "score", "_sample_key"])

    return run


def best_cut(levels: list[dict]) -> float:
    """The score level from which documents are kept: a good one lost counts as three bad ones kept."""
    good = {x["level"]: x["count"] for x in levels if x["_good"] == 1}
    bad = {x["level"]: x["count"] for x in levels if x["_good"] == 0}
    if not good:
        return float("-inf")
    if not bad:
        below = np.cumsum([good[level] for level in sorted(good)])
        return sorted(good)[int(np.searchsorted(below, LOST * below[-1], side="right"))]

    def worth(cut: float) -> float:
        kept = sum(n for level, n in good.items() if level >= cut) / sum(good.values())
        return 3 * kept + sum(n for level, n in bad.items() if level < cut) / sum(bad.values())

    return max(sorted({*good, *bad}), key=worth)
