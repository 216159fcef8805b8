"""Remove repeated passages: sentences covered by a run of sentences that occurred before.

From every sentence on, the shortest run of two or more sentences with at least ``LEAST_WORDS`` words is
hashed, and so is the shortest one that ends with it. Together they cover every longer run, so that a passage
is found however many sentences it has, also when its first one is joined to unfinished text before it. A
sentence of ``LONG_SENTENCE`` words is a run of its own. Runs are joined on their hashes over all documents.
All but the first occurrence lose their sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import Words, mix, seeds, slices, split_words
from coinlake.session import cut_lineage

LEAST_WORDS = 4  # fewer are often initials, abbreviations or list numbers, which end like sentences
LONG_SENTENCE = 25
BASE = int(seeds(1, salt=51)[0])
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".!?"]] = True


def without_repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, text without repeated runs, n_sentences and n_removed.

    The first occurrence is that in the document with the smallest id, and the earliest there; rows
    without id come first. Rows equal in id and text count as one document and give equal results.
    A null text stays null. Other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    schema = "run long, doc_id long, row_key long, start int, stop int"
    runs = docs.mapInArrow(_runs(least_words), schema)
    where = F.struct("doc_id", "row_key", "start")
    firsts = runs.groupBy("run").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first <> last").drop("last")
    firsts = cut_lineage(firsts, "repeats")  # joined on its own, so that Spark can split a run that many documents have
    again = runs.join(firsts, "run").where(where != F.col("first"))
    covered = again.groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("covered"))
    schema = "doc_id long, text string, n_sentences int, n_removed int"
    return docs.join(covered, "row_key", "left").select("doc_id", "text", "covered").mapInArrow(_cut, schema)


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence, and each text's first sentence; both with their end added.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, or at a line break.
    """
    total = len(words.starts)
    breaks = np.append(0, np.cumsum(words.data == 0x0A))
    heads = np.zeros(total + 1, bool)
    heads[words.first] = True
    if total:
        heads[1:total] |= ENDS[words.data[words.ends[:-1] - 1]] | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    firsts = np.flatnonzero(heads)
    return firsts, np.searchsorted(firsts, words.first)


def _runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                firsts, first = sentences(words)
                count = len(firsts) - 1
                if count < 1:
                    continue
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                start = np.arange(count)
                ahead = np.searchsorted(firsts, firsts[:-1] + least_words)  # the sentence after the run from here
                back = np.searchsorted(firsts, firsts[1:] - least_words, side="right") - 1  # where the run to here starts
                ahead, back = np.maximum(ahead, start + 2), np.minimum(back, start - 1)
                long = np.flatnonzero(np.diff(firsts) >= LONG_SENTENCE)
                starts = np.concatenate([start, back, long])
                stops = np.concatenate([ahead, start + 1, long + 1])
                own = text[np.concatenate([start, start, long])]
                inside = (starts >= first[own]) & (stops <= first[own + 1])
                pairs = np.unique(starts[inside] * (count + 1) + stops[inside])
                starts, stops = pairs // (count + 1), pairs % (count + 1)
                # sums of hashes times powers; a run's own sum is moved to power 0 by the inverse power
                powers = np.cumprod(np.full(len(words.hashes) + 1, BASE, np.uint64))
                inverse = np.cumprod(np.full(len(words.hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64))
                sums = np.append(np.uint64(0), np.cumsum(words.hashes * powers[:-1]))
                a, b = firsts[starts], firsts[stops]
                hashes = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
                rows = pa.array(text[starts])
                base = first[text[starts]]
                columns = [pa.array(hashes.view(np.int64)), part.column("doc_id").take(rows), part.column("row_key").take(rows)]
                columns += [pa.array((starts - base).astype(np.int32)), pa.array((stops - base).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "row_key", "start", "stop"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            firsts, first = sentences(words)
            texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int32)
            for row, covered in enumerate(part.column("covered").to_pylist()):
                if covered:
                    gone = np.zeros(first[row + 1] - first[row] + 1, np.int32)
                    np.add.at(gone, [x["start"] for x in covered], 1)
                    np.add.at(gone, [x["stop"] for x in covered], -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    removed[row] = gone.sum()
                    begins = words.starts[firsts[first[row] : first[row + 1]]]
                    bounds = np.append(begins, words.offsets[row + 1])
                    kept = [words.data[bounds[k] : bounds[k + 1]].tobytes() for k in np.flatnonzero(~gone)]
                    texts[row] = b"".join(kept).decode().rstrip()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(first).astype(np.int32)), pa.array(removed)],
                ["doc_id", "text", "n_sentences", "n_removed"],
            )
