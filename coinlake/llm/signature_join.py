"""Classes of near duplicates: documents linked by the Jaccard likeness of their word shingles.

Two documents link when their sets of distinct 5-word shingles have at least ``percent`` in a
hundred of their union in common; a class holds all documents that links connect.

1. Equal sets become one row, so exact copies cost nothing further, however many there are.
2. Sets that could link are brought together: each set gets ``BANDS`` keys, each made from the
   smallest of its shingles in two random orders. Two sets of likeness s have no key in common with
   the chance (1 - s * s) ** 32, which is 3e-12 at 0.75 and less above.
3. The sets of one key form a signature tree, whose nodes hold the OR of their sets' bitmaps
   and their range of sizes. Walking the tree against itself drops pairs of nodes whose largest
   possible overlap is too small, and pairs that are connected already; what is left is compared
   exactly. Only links that connect something new are written, at most one for each set.

A key with too many sets for one task is split into parts that share one set, so that large groups
of near copies still connect in one round. What then isn't connected meets every part of its key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.components import connected_components
from coinlake.llm.words import SHINGLE_WORDS, key_runs, mix, seeds, shingle_sets, slices, split_words
from coinlake.session import cut_lineage

BANDS, ROWS = 32, 2
FIRST_BANDS = 4  # enough to connect most copies; the others then only test what is still apart
PART_LOAD = 2_000_000  # shingles, and a thousand for each set, that one task holds
LEAF, FANOUT = 16, 8


def near_duplicate_classes(
    docs: DataFrame, percent: int = 75, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id.

    component_id is the smallest id among the documents that links lead to, itself included.
    Null, empty and blank texts have no shingles and link with nothing. Repeated rows are
    copies of each other. A row without id gets its class's smallest id, or null if it has none.
    Other columns are left out, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows, sets = _classes(docs.withColumn("row_key", _row_key("doc_id", "text")), percent, shingle_words)
    least = sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    sets = sets.join(least, "component").select("set_id", "component_id")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(sets, "set_id", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))


def one_of_each_class(
    docs: DataFrame, percent: int = 75, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all columns, that have the smallest id of their class.

    Texts without words are no copies of each other; of rows equal in id and text, one stays.
    """
    keyed = docs.withColumn("_row_key", _row_key(F.col(id_col).cast("long"), F.col(text_col).cast("string")))
    texts = keyed.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col("_row_key").alias("row_key"))
    rows, sets = _classes(texts, percent, shingle_words)
    kept = rows.join(sets.select("set_id", "component"), "set_id").groupBy("component")
    kept = kept.agg(F.min(F.struct("doc_id", "row_key")).alias("kept")).select("kept.row_key")
    kept = kept.union(rows.where("set_id is null").select("row_key")).distinct()
    kept = kept.withColumnRenamed("row_key", "_row_key")
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def _row_key(doc_id: str | Column, text: str | Column) -> Column:
    return F.xxhash64(doc_id, text)


def _classes(docs: DataFrame, percent: int, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their set_id, and sets (set_id, doc_id, component): sets that links connect share a component."""
    rows = cut_lineage(
        docs.mapInArrow(_sketches(shingle_words), "doc_id long, row_key long, n_shingles long, set_id long, bands array<long>"),
        "sketches",
    )
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    sets = cut_lineage(sets, "sets")
    members = _shared_keys(sets)
    found = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "row_key")
    texts = docs.join(found, "row_key").dropDuplicates(["set_id"]).select("set_id", "text")
    shingled = cut_lineage(texts.mapInArrow(_shingled(shingle_words), "set_id long, shingles array<long>"), "shingles")

    classes = connected_components(_links(_parts(members.where(F.col("band") < FIRST_BANDS)), shingled, percent))
    rest = _apart(members, classes).where((F.col("band") >= FIRST_BANDS) | (F.col("load") > PART_LOAD))
    classes = connected_components(_links(_parts(rest), shingled, percent), classes)
    large = _apart(members.where(F.col("load") > PART_LOAD), classes)
    if not large.isEmpty():
        classes = connected_components(_links(_across_parts(large), shingled, percent), classes)
    sets = sets.select("set_id", "doc_id").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rows.drop("bands"), sets.withColumn("component", F.coalesce("component", "set_id"))


def _sketches(shingle_words: int):
    factors = seeds(BANDS * ROWS, salt=6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(split_words(part.column("text")), shingle_words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                set_ids, bands = np.zeros(len(sets), np.uint64), np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    together = np.concatenate(sets)
                    heads = np.append(0, np.cumsum(sizes[full]))[:-1]
                    set_ids[full] = mix(np.add.reduceat(together, heads) + sizes[full].astype(np.uint64))
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(together * factor, heads)
                        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k))
                empty = sizes == 0
                lengths = np.where(empty, 0, BANDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row_key"),
                        pa.array(sizes),
                        pa.array(set_ids.view(np.int64), mask=empty),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), bands.reshape(-1).view(np.int64)),
                    ],
                    ["doc_id", "row_key", "n_shingles", "set_id", "bands"],
                )

    return run


def _shingled(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(split_words(part.column("text")), shingle_words)
                offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))], ["set_id", "shingles"]
                )

    return run


def _shared_keys(sets: DataFrame) -> DataFrame:
    """(key, band, set_id, load, hub) for keys of several sets; of keys with the same sets, one."""
    keys = sets.select("set_id", "n", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(
        F.min("band").alias("band"),
        F.count("*").alias("members"),
        F.min("set_id").alias("hub"),
        F.sum(F.col("n") + 1000).alias("load"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"),
    )
    shared = shared.where("members > 1").groupBy("members", "hub", "load", "who").agg(F.min(F.struct("band", "key")).alias("of"))
    shared = shared.select("of.key", "of.band", "hub", "load")
    return cut_lineage(keys.select("key", "set_id").join(shared, "key"), "keys")


def _apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the keys whose sets aren't all connected, with their classes."""
    known = members.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    known = known.withColumn("component", F.coalesce("component", "set_id"))
    several = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return known.join(several.select("key"), "key", "left_semi")


def _parts(members: DataFrame) -> DataFrame:
    """Split each key's sets into groups for one task each; its hub is in all of them."""
    parts = F.ceil(F.col("load") / PART_LOAD).cast("int")
    own = F.array(F.pmod(F.xxhash64("set_id"), parts).cast("int"))
    part = F.when(F.col("set_id") == F.col("hub"), F.sequence(F.lit(0), parts - 1)).otherwise(own)
    return _grouped(members.withColumn("part", F.explode(part)), "part")


def _across_parts(members: DataFrame) -> DataFrame:
    """Let the sets outside a key's largest class meet all of the key's sets, part by part."""
    parts = F.ceil(F.col("load") / PART_LOAD).cast("int")
    sizes = members.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", "count").alias("largest"))
    members = members.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("set_id"), parts).cast("int"))
    every = F.sequence(F.lit(0), parts - 1)
    asking = members.where("component <> largest").withColumn("ask", F.col("part")).withColumn("part", F.explode(every))
    asked = members.withColumn("ask", F.explode(every))
    return _grouped(asking.unionByName(asked).dropDuplicates(["key", "ask", "part", "set_id"]), "ask", "part")


def _grouped(members: DataFrame, *by: str) -> DataFrame:
    component = F.col("component") if "component" in members.columns else F.col("set_id")
    return members.select(F.xxhash64("key", *by).alias("group"), "set_id", component.alias("component"))


def _links(groups: DataFrame, shingled: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each group, found with one signature tree a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, "group"):
            ids = rows.column("set_id").to_numpy()
            if len(ids) > 1:
                lists = rows.column("shingles").combine_chunks()
                sets = [lists[i].values.to_numpy().view(np.uint64) for i in range(len(ids))]
                links = tree_links(sets, rows.column("component").to_numpy(), percent)
                if links:
                    a, b = np.array(links).T
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    rows = groups.join(shingled, "set_id").repartition("group").sortWithinPartitions("group")
    return cut_lineage(rows.mapInArrow(run, "a long, b long"), "links")


class _Forest:
    """Which members are connected; ``label`` has one value for each class."""

    def __init__(self, labels: np.ndarray) -> None:
        self.label = np.unique(labels, return_inverse=True)[1]

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def tree_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions whose sets link, enough to connect all that links connect.

    ``sets`` are ascending distinct values, none empty; equal ``labels`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([s[0] for s in sets], np.log2(sizes).astype(int)))
    sets, sizes = [sets[i] for i in order], sizes[order]
    forest = _Forest(np.asarray(labels)[order])
    bits = 64 << int(np.ceil(np.log2(max(1, sizes.max() / 16))))
    flags = np.zeros((len(sets), bits), bool)
    for row, values in zip(flags, sets, strict=True):
        row[values & np.uint64(bits - 1)] = True
    maps = np.packbits(flags, axis=1).view(np.uint64)
    del flags
    # a set's shingles outside the other's bitmap can't be shared; ``slack`` counts those that share a bit
    slack = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [(maps, sizes, sizes, slack)]
    spans = [1]
    while len(levels[-1][0]) > 1:
        maps_below, low, high, loose = levels[-1]
        heads = np.arange(0, len(low), LEAF if len(levels) == 1 else FANOUT)
        levels.append(
            (np.bitwise_or.reduceat(maps_below, heads), np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads), np.maximum.reduceat(loose, heads))
        )
        spans.append(spans[-1] * (LEAF if len(levels) == 2 else FANOUT))

    def may_link(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the largest possible overlap of nodes a and b, each with each, is enough."""
        maps, low, high, loose = levels[level]
        common = np.bitwise_count(maps[a][:, None] & maps[b][None]).sum(axis=2, dtype=np.int64)
        most = np.minimum(common + np.minimum(loose[a][:, None], loose[b][None]), np.minimum(high[a][:, None], high[b][None]))
        return (100 + percent) * most >= percent * (low[a][:, None] + low[b][None])

    links = []
    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        level, i, j = pairs.pop()
        ours = forest.label[i * spans[level] : (i + 1) * spans[level]]
        theirs = forest.label[j * spans[level] : (j + 1) * spans[level]]
        if ours[0] == theirs[0] and (ours == ours[0]).all() and (theirs == ours[0]).all():
            continue
        width = LEAF if level == 1 else FANOUT
        count = len(levels[level - 1][0])
        a = np.arange(i * width, min(count, (i + 1) * width))
        b = np.arange(j * width, min(count, (j + 1) * width))
        for x, y in zip(*np.nonzero(may_link(level - 1, a, b)), strict=True):
            x, y = int(a[x]), int(b[y])
            if level > 1:
                if x <= y or i != j:
                    pairs.append((level - 1, x, y))
            elif (x < y or i != j) and forest.label[x] != forest.label[y]:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                    forest.join(x, y)
                    links.append((int(order[x]), int(order[y])))
    return links
