"""Token ids of documents in shards, with a minimal perfect hash index for keyed access.

The store is a folder of two Parquet tables, so it works on any file system that Spark can write:

* ``payload``: one row for a block of documents, with their raw ids one after another as little-endian
  unsigned integers (2 bytes where the vocabulary allows it, else 4). Blocks are in ascending order of id.
* ``index``: one row for a bucket of keys. A minimal perfect hash function gives each of its n keys a
  slot of its own from 0 to n - 1, and the slot holds a fingerprint of the key, the block and the
  document's place in it. The keys themselves aren't stored; an unknown key fails the fingerprint but
  for a chance of 2**-32. A lookup reads one slot, however large the store is.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.byte_pair_ids import PieceEncoder
from coinlake.llm.words import mix, seeds, slices
from coinlake.session import job_dir

BLOCK_BITS = 32  # a block's number is its shard's number and its own within the shard
BUCKET_KEYS = 50_000
GROUP_KEYS = 3  # keys that share a displacement, on average
SALT = seeds(3, salt=31)
_encoders: dict[str, PieceEncoder] = {}  # one for each Python worker, kept from task to task


def write_store(
    docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id`` to each, and write both tables to the new folder ``path``.

    A null or empty text has only its end id. Rows with equal ids stand together in order of
    their texts, and are told apart by their occurrence, from 0; rows without id come first. Other
    columns are ignored. ``tokenizer_file`` is a byte-level BPE file, by default the one with 50k ids in
    the folder that TOKENIZER_DIR names; every executor reads it from its own disk.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "block long, doc_ids array<long>, occurrences array<int>, lengths array<int>, width int, ids binary"
    ordered.mapInArrow(_blocks(tokenizer_file, end_id), schema).write.parquet(f"{path}/payload")

    keys = _documents(spark, path)
    buckets = keys.count() // BUCKET_KEYS + 1
    keys = keys.withColumn("bucket", _bucket(buckets)).withColumn("buckets", F.lit(buckets))
    schema = "bucket int, buckets int, displacements array<int>, fingerprints array<int>, blocks array<long>, places array<int>"
    keys.groupBy("bucket").applyInArrow(_index, schema).write.parquet(f"{path}/index")


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``keys (doc_id, occurrence)`` with the block and place of each, or null where it isn't stored."""
    index = spark.read.parquet(f"{path}/index")
    head = index.select("buckets").first()
    known = keys.withColumn("bucket", _bucket(head[0] if head else 1))
    schema = "doc_id long, occurrence int, block long, place int"
    return known.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up, schema)


def read_ids(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The ids of some documents: doc_id, occurrence, ids array<long>; unknown keys are left out."""
    found = locate(spark, path, keys).where("block is not null")
    wanted = found.groupBy("block").agg(F.collect_list(F.struct("doc_id", "occurrence", "place")).alias("wanted"))
    blocks = spark.read.parquet(f"{path}/payload").select("block", "lengths", "width", "ids").join(wanted, "block")
    return blocks.mapInArrow(_cut, "doc_id long, occurrence int, ids array<long>")


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found by its key: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, and the checksum is that of its ids as
    little-endian unsigned 32-bit integers, both computed from the stored payload.
    """
    payload = spark.read.parquet(f"{path}/payload")
    sizes = payload.select("block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for a block of documents
    starts = sizes.select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    digests = payload.select("block", "lengths", "width", "ids").mapInArrow(
        _digest, "block long, place int, first long, n_tokens long, ids_crc32 long"
    )
    found = locate(spark, path, _documents(spark, path).select("doc_id", "occurrence"))
    return (
        found.join(digests, ["block", "place"])
        .join(starts, "block")
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "occurrence")
    )


def stored_summaries(docs: DataFrame) -> DataFrame:
    """Write the documents to a new store in the shared folder and return its ``summaries``."""
    path = job_dir(docs.sparkSession, "tokens")
    write_store(docs, path)
    return summaries(docs.sparkSession, path)


def _documents(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(f"{path}/payload").select("block", F.posexplode(F.arrays_zip("doc_ids", "occurrences")).alias("place", "of"))
    return rows.select("of.doc_ids", "of.occurrences", "block", "place").toDF("doc_id", "occurrence", "block", "place")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "occurrence"), F.lit(buckets)).cast("int")


def _blocks(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, PieceEncoder(tokenizer_file))
        width = 2 if max(len(encoder.spaced), end_id) <= 1 << 16 else 4
        block = TaskContext.get().partitionId() << BLOCK_BITS
        last, seen = object(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                doc_ids, occurrences = part.column("doc_id").to_pylist(), []
                for doc_id in doc_ids:
                    last, seen = doc_id, seen + 1 if doc_id == last else 0
                    occurrences.append(seen)
                row = (block, doc_ids, occurrences, np.diff(bounds), width, ids.astype(f"<u{width}").tobytes())
                types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary())
                names = ["block", "doc_ids", "occurrences", "lengths", "width", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)
                block += 1

    return run


def _texts_of(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a payload row, and the bounds of each document's."""
    return np.frombuffer(block["ids"], f"<u{block['width']}"), np.append(0, np.cumsum(block["lengths"]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in range(batch.num_rows):
            row = batch.slice(block, 1).to_pylist()[0]
            ids, bounds = _texts_of(row)
            found = [(x["doc_id"], x["occurrence"], ids[bounds[x["place"]] : bounds[x["place"] + 1]]) for x in row["wanted"]]
            types = (pa.int64(), pa.int32(), pa.list_(pa.int64()))
            columns = [pa.array(list(x), t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "occurrence", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in range(batch.num_rows):
            row = batch.slice(block, 1).to_pylist()[0]
            ids, bounds = _texts_of(row)
            ids = ids.astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = (np.full(len(sums), row["block"]), np.arange(len(sums), dtype=np.int32), bounds[:-1], np.diff(bounds), np.array(sums, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["block", "place", "first", "n_tokens", "ids_crc32"])


def key_hashes(doc_ids: pa.Array, occurrences: pa.Array) -> np.ndarray:
    """Distinct keys have distinct hashes but for chance; a null id differs from every number."""
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64)
    times = occurrences.to_numpy(zero_copy_only=False).astype(np.uint64)
    return mix(mix(ids + SALT[0]) + times * SALT[1] + missing * SALT[2])


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """Displacements that send distinct hashes to distinct slots, as many as there are hashes.

    Keys fall into small groups. From the largest to the smallest, each group of several takes the first
    displacement that puts all of its keys into free slots. A single key takes any free slot, noted as
    a negative number.
    """
    count = len(hashes)
    groups = count // GROUP_KEYS + 1
    group = (hashes % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    sizes = np.diff(bounds)
    displacements, free = np.zeros(groups, np.int32), np.ones(count, bool)
    for own in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        keys, start = hashes[order[bounds[own] : bounds[own + 1]]], 1
        while True:
            tries = np.arange(start, start + 64, dtype=np.int64)
            slots = np.sort(_slots(keys[None], tries[:, None], count), axis=1)
            fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if fits.any():
                chosen = int(np.argmax(fits))
                displacements[own], free[slots[chosen]] = tries[chosen], False
                break
            start += 64
    single = np.flatnonzero(sizes == 1)
    displacements[single] = -1 - np.flatnonzero(free)
    return displacements


def _slots(hashes: np.ndarray, displacements: np.ndarray, count: int) -> np.ndarray:
    return (mix(hashes + displacements.astype(np.uint64) * SALT[0]) % np.uint64(count)).astype(np.int64)


def slots_of(hashes: np.ndarray, displacements: np.ndarray, count: int) -> np.ndarray:
    own = displacements[(hashes % np.uint64(len(displacements))).astype(np.int64)]
    return np.where(own < 0, -1 - own.astype(np.int64), _slots(hashes, own, count))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes ^ SALT[2]) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _index(keys: pa.Table) -> pa.Table:
    hashes = key_hashes(keys.column("doc_id").combine_chunks(), keys.column("occurrence").combine_chunks())
    displacements = perfect_hash(hashes)
    order = np.argsort(slots_of(hashes, displacements, len(hashes)))
    columns = {
        "bucket": pa.array([keys.column("bucket")[0].as_py()], pa.int32()),
        "buckets": pa.array([keys.column("buckets")[0].as_py()], pa.int32()),
        "displacements": pa.array([displacements]),
        "fingerprints": pa.array([_fingerprints(hashes)[order]]),
        "blocks": pa.array([keys.column("block").to_numpy()[order]]),
        "places": pa.array([keys.column("place").to_numpy()[order]]),
    }
    return pa.table(columns)


def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    hashes = key_hashes(keys.column("doc_id").combine_chunks(), keys.column("occurrence").combine_chunks()) if len(keys) else np.zeros(0, np.uint64)
    if len(index) and len(keys):
        displacements, prints, blocks, places = (
            index.column(name).combine_chunks().flatten().to_numpy() for name in ("displacements", "fingerprints", "blocks", "places")
        )
        slots = slots_of(hashes, displacements, len(prints))
        unknown = prints[slots] != _fingerprints(hashes)
        blocks, places = pa.array(blocks[slots], mask=unknown), pa.array(places[slots], mask=unknown)
    else:
        blocks, places = pa.nulls(len(hashes), pa.int64()), pa.nulls(len(hashes), pa.int32())
    return pa.table({"doc_id": keys.column("doc_id"), "occurrence": keys.column("occurrence"), "block": blocks, "place": places})
