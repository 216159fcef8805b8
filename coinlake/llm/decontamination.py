"""Benchmark items inside documents, found by SimHash windows of about the items' sizes.

Every document is cut into overlapping windows a little shorter than the benchmark items, so that
any copy of an item holds at least two whole windows. A window's 64-bit SimHash takes the majority of
the bits of its word pairs, read off running sums. The items have the same fingerprints at all
places where a window can fall. Four 16-bit blocks index them: when two fingerprints differ in at
most ``RADIUS`` bits, one block differs in at most a quarter of them, so looking up each block finds
every fingerprint within the radius. What it finds is compared exactly: the weighted Jaccard likeness
of 5-word shingles, each weighing as often as it occurs, between the item and the nearest passage
of its size.

The work is one pass over the documents without a shuffle. Benchmarks are handled in blocks of
``ITEMS_AT_ONCE`` items, one pass for each, since each task holds the block's index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import PLACE_VALUE, SHINGLE_WORDS, Words, mix, seeds, shingles, slices, split_words

RADIUS = 11  # bits of 64; one changed word of twenty turns about seven
MOST_WORDS = 120  # longer items are searched for in pieces of this size, since sums have 7 bits
ITEMS_AT_ONCE = 10_000
PAIR = seeds(2, salt=5)
ONES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: doc_id, item_id, similarity and word (of the first passage found; words count from 0) and
    n_words. An item of under five words is found where its whole sequence of words stands; leave
    such items out if that says too little to tell a leak from chance. Null and blank texts match nothing. Repeated documents and items are reported each time. Other
    columns of either table are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, similarity double, word long, n_words long"
    found = [docs.mapInArrow(_reporter(items, percent), schema) for items in _item_blocks(benchmark, item_col, text_col)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, percent: int = 75, text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item is found."""
    for items in _item_blocks(benchmark, item_col, text_col):
        docs = docs.mapInArrow(_keeper(items, percent, text_col), docs.schema)
    return docs


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[pa.Table]:
    """The benchmark as the stated query set, ``ITEMS_AT_ONCE`` items or so at a time."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    blocks = items.count() // ITEMS_AT_ONCE + 1
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()


def _reporter(items: pa.Table, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, percent)
        for batch in batches:
            for part in slices(batch, "text"):
                if found := index.search(part.column("text")):
                    rows, item_ids, likeness, starts, sizes = zip(*found, strict=True)
                    ids = part.column("doc_id").take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(item_ids, pa.int64()), pa.array(likeness, pa.float64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                        ["doc_id", "item_id", "similarity", "word", "n_words"],
                    )

    return run


def _keeper(items: pa.Table, percent: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, percent)
        for batch in batches:
            for part in slices(batch, text_col):
                keep = np.ones(part.num_rows, bool)
                keep[[row for row, *_ in index.search(part.column(text_col))]] = False
                yield part.filter(pa.array(keep))

    return run


def pair_sums(words: Words) -> np.ndarray:
    """Running sums of the bits of all word pairs: eight rows, each with eight bytes for eight bits."""
    pairs = mix(words.hashes[:-1] * PAIR[0] + words.hashes[1:] * PAIR[1])
    sums = np.zeros((8, len(pairs) + 1), np.uint64)
    for k in range(8):
        np.cumsum((pairs >> np.uint64(k)) & ONES, out=sums[k, 1:])
    return sums


def simhashes(sums: np.ndarray, starts: slice | np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` words that begin at ``starts``."""
    prints = None
    for k in range(8):
        counts = sums[k, size - 1 :][starts] - sums[k, : sums.shape[1] - size + 1][starts]
        counts += ONES * np.uint64(128 - size // 2)  # a byte's top bit is now set for a majority
        counts &= TOPS
        counts >>= np.uint64(k)
        prints = counts if prints is None else np.bitwise_or(prints, counts, out=prints)
    return prints


WITHIN = np.array([sum(1 << bit for bit in bits) for count in range(RADIUS // 4 + 1) for bits in combinations(range(16), count)])


class SizeClass:
    """Items for windows of one size: their fingerprints, and an index of these by block."""

    def __init__(self, window: int) -> None:
        self.window, self.step = window, step_of(window)
        self.prints: list[np.ndarray] = []
        self.items: list[tuple[int, int, np.ndarray]] = []

    def add(self, prints: np.ndarray, item_id: int, size: int, shingled: np.ndarray) -> None:
        self.prints.append(prints)
        self.items.append((item_id, size, shingled))

    def close(self) -> None:
        self.item_of = np.repeat(np.arange(len(self.items)), [len(p) for p in self.prints])
        self.offset_of = np.concatenate([np.arange(len(p)) for p in self.prints])
        self.all = np.concatenate(self.prints)
        self.index = []
        for block in range(4):
            near = ((self.all >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ WITHIN
            order = np.argsort(near, axis=None, kind="stable")
            heads = np.searchsorted(near.reshape(-1)[order], np.arange((1 << 16) + 1))
            self.index.append((heads, order // len(WITHIN)))

    def near(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``prints`` and in ``all`` of fingerprints within the radius, by block."""
        for block, (heads, of) in enumerate(self.index):
            values = prints.view(np.uint16)[block::4]
            counts = (heads[1:] - heads[:-1])[values]
            hit = np.flatnonzero(counts)
            counts = counts[hit]
            asked = np.repeat(hit, counts)
            found = of[np.arange(len(asked)) + np.repeat(heads[values[hit]] - (np.cumsum(counts) - counts), counts)]
            close = np.bitwise_count(prints[asked] ^ self.all[found]) <= RADIUS
            yield asked[close], found[close]


def step_of(window: int) -> int:
    return max(1, window // 8)


def whole_runs(words: Words, size: int) -> np.ndarray:
    """Hashes of ``size`` words from each word on, equal to that of a text with just these words."""
    runs = np.full(max(0, len(words.hashes) - size + 1), size, np.uint64)
    for k in range(size):
        runs += words.hashes[k : k + len(runs)] * PLACE_VALUE[k]
    return mix(runs)


class ItemIndex:
    """Benchmark items by size class."""

    def __init__(self, items: pa.Table, percent: int) -> None:
        self.percent = percent
        windows = [4]
        while windows[-1] < MOST_WORDS:
            windows.append(windows[-1] * 5 // 4)
        needs = [window + 2 * step_of(window) - 1 for window in windows]
        classes: dict[int, SizeClass] = {}
        self.short: dict[int, dict[int, list[int]]] = {}  # items of under five words, by size and hash
        for item_id, text in zip(items.column("item_id").to_pylist(), items.column("text").to_pylist(), strict=True):
            words = split_words(pc.utf8_lower(pa.array([text], pa.string())))
            if len(words.hashes) < SHINGLE_WORDS:
                for whole in shingles(words)[0].tolist():
                    self.short.setdefault(len(words.hashes), {}).setdefault(whole, []).append(item_id)
                continue
            sums, runs = pair_sums(words), shingles(words)[0]
            for piece in np.array_split(np.arange(len(words.hashes)), -(-len(words.hashes) // MOST_WORDS)):
                start, size = int(piece[0]), len(piece)
                window = windows[int(np.searchsorted(needs, size, side="right")) - 1]
                prints = simhashes(sums, start + np.arange(2 * step_of(window)), window)
                own = np.sort(runs[start : start + size - SHINGLE_WORDS + 1])
                classes.setdefault(window, SizeClass(window)).add(prints, item_id, size, own)
        self.classes = list(classes.values())
        for own in self.classes:
            own.close()

    def search(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """(row, item_id, similarity, first word, words) of the items found in each text."""
        words = split_words(pc.utf8_lower(texts))  # also letters beyond A-Z
        total = len(words.hashes)
        found_in = {(row, item_id): (1.0, at, size) for row, item_id, at, size in self._short_items(words)}
        if total < SHINGLE_WORDS:
            return [(*key, *found) for key, found in sorted(found_in.items(), key=lambda x: x[0][0])]
        sums, runs, tried = pair_sums(words), self._runs(words), set()
        for own in self.classes:
            if total < own.window:
                continue
            prints = simhashes(sums, slice(None, None, own.step), own.window)
            for asked, found in own.near(prints):
                starts = asked * own.step
                rows = np.searchsorted(words.first, starts, side="right") - 1
                inside = starts + own.window <= words.first[rows + 1]
                for start, row, k in zip(starts[inside].tolist(), rows[inside].tolist(), found[inside].tolist(), strict=True):
                    item = int(own.item_of[k])
                    start -= int(own.offset_of[k])
                    item_id, size, shingled = own.items[item]
                    if (row, item_id) in found_in or (own.window, start, item) in tried:
                        continue
                    tried.add((own.window, start, item))
                    low, high = int(words.first[row]), int(words.first[row + 1])
                    likeness, at = self._best(runs, start, own.step, size, shingled, low, high)
                    if likeness * 100 >= self.percent:
                        found_in[row, item_id] = (likeness, at - low, size)
        return [(row, item_id, *found) for (row, item_id), found in sorted(found_in.items(), key=lambda x: x[0][0])]

    def _short_items(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(row, item_id, first word, words) of each text's first place with all words of an item of under five."""
        for size, items in self.short.items():
            runs = whole_runs(words, size)
            known = np.sort(np.array(list(items), np.uint64))
            found, place = np.isin(runs, known), np.searchsorted(known, runs)
            starts = np.flatnonzero(found)
            rows = np.searchsorted(words.first, starts, side="right") - 1
            inside = starts + size <= words.first[rows + 1]
            starts, rows = starts[inside], rows[inside]
            _, firsts = np.unique(rows * len(known) + place[starts], return_index=True)
            for start, row in zip(starts[firsts].tolist(), rows[firsts].tolist(), strict=True):
                for item_id in items[int(runs[start])]:
                    yield row, item_id, start - int(words.first[row]), size

    @staticmethod
    def _runs(words: Words) -> np.ndarray:
        """The shingle that begins at each word, as if all texts were one; callers stay inside a text."""
        return shingles(Words(words.hashes, np.array([0, len(words.hashes)]), words.starts, words.ends, words.data, words.offsets))[0]

    def _best(self, runs: np.ndarray, start: int, step: int, size: int, own: np.ndarray, low: int, high: int) -> tuple[float, int]:
        """The likeness of the item with the passage of its size near ``start`` that shares most with it."""
        size = min(size, high - low)
        count = size - SHINGLE_WORDS + 1
        last = max(low, min(high - size, start + step))
        first = max(low, min(last, start - step))
        shared = np.isin(runs[first : last + count], own)
        if (100 + self.percent) * shared.sum() < self.percent * (len(own) + count):
            return 0.0, start
        sums = np.append(0, np.cumsum(shared))
        at = first + int(np.argmax(sums[count:] - sums[:-count]))
        values, place = np.unique(np.concatenate([runs[at : at + count], own]), return_inverse=True)
        here = np.bincount(place[:count], minlength=len(values))
        item = np.bincount(place[count:], minlength=len(values))
        return float(np.minimum(here, item).sum() / np.maximum(here, item).sum()), at
