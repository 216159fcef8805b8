"""Packs the token ids of documents into training sequences of a fixed length, leaving little room unused.

The fullest possible sequences follow from how many pieces there are of each length, a table with one row
for every length up to the capacity, however many documents there are. From it, the longest piece left
opens a sequence, and the subset sums of the lengths left, held as the bits of one number, show the
fullest combination that completes it. The combination is taken as often as its lengths last, and so on
until no piece is left. Tasks then look up the place of each piece by its length and its turn among
pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.byte_pair_ids import PieceEncoder
from coinlake.llm.words import slices
from coinlake.session import cut_lineage, job_dir

TURN_BITS = 40  # a length and a turn share one number
_encoders: dict[str, PieceEncoder] = {}  # one for each Python worker, kept from task to task


def write_sequences(
    docs: DataFrame, path: str, capacity: int = 1024, tokenizer_file: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id``, and write sequences of at most ``capacity`` ids to the new folder ``path``.

    A longer document is cut into pieces of ``capacity`` ids, of which the first may be shorter; all others
    stay whole. A row is a sequence: ``ids`` (little-endian unsigned integers of 2 bytes, or 4 for larger
    vocabularies) and ``pieces``, its parts in order, each with its document, piece number, place there
    (``start``), length and place here (``offset``). A null or empty text has only its end id; repeated rows
    are packed as often as they occur, and an empty table gives no sequences. Other columns are ignored.
    ``tokenizer_file`` is a byte-level BPE file, by default the one with 50k ids in the folder that
    TOKENIZER_DIR names; every executor reads it from its own disk.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "task int, turn long, doc_id long, piece int, start long, length int, ids binary"
    staged = job_dir(docs.sparkSession, "pieces")
    docs.mapInArrow(_pieces(tokenizer_file, end_id, capacity), schema).write.option("compression", "zstd").parquet(staged)
    pieces = docs.sparkSession.read.schema(schema).parquet(staged)

    # each task has numbered its own pieces of a length; count those of the tasks before it
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    # stored, its size is known, and Spark needn't shuffle the pieces to join it while it is small
    tasks = cut_lineage(tasks.select("length", "task", earlier.alias("earlier"), "n"), "turns")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in tasks.groupBy("length").agg(F.sum("n")).collect():  # a row for each length
        counts[length] = count
    turned = pieces.join(tasks.drop("n"), ["length", "task"]).withColumn("turn", F.col("turn") + F.col("earlier"))
    placed = turned.select("doc_id", "piece", "start", "length", "turn", "ids").mapInArrow(
        _places(fullest_sequences(counts)), "sequence_id long, offset int, doc_id long, piece int, start long, length int, ids binary"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    whole = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    pieces_of = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    sequences.select("sequence_id", whole.alias("ids"), pieces_of.alias("pieces")).write.option("compression", "zstd").parquet(path)


def packed_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every piece as stored: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The checksum is that of its ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return spark.read.parquet(path).select("sequence_id", "ids", "pieces").mapInArrow(_digests, schema)


def packed(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Write the sequences to a new folder of the shared folder and return their ``packed_pieces``."""
    path = job_dir(docs.sparkSession, "sequences")
    write_sequences(docs, path, capacity)
    return packed_pieces(docs.sparkSession, path)


def _pieces(tokenizer_file: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, PieceEncoder(tokenizer_file))
        width = 2 if max(len(encoder.spaced), end_id + 1) <= 1 << 16 else 4
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                sizes = np.diff(bounds)
                parts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                head = sizes - (parts - 1) * capacity
                lengths = np.where(piece == 0, head[doc], capacity)
                starts = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                turns = turns_of(lengths) + seen[lengths]
                seen += np.bincount(lengths, minlength=capacity + 1)
                columns = {
                    "task": pa.array(np.full(len(doc), task, np.int32)),
                    "turn": pa.array(turns),
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(starts),
                    "length": pa.array(lengths.astype(np.int32)),
                    "ids": _binaries(ids.astype(f"<u{width}"), lengths),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _binaries(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ids, one binary value for each length."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32) * np.int32(ids.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])


def turns_of(values: np.ndarray) -> np.ndarray:
    """How often each value has occurred before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    turns = np.empty(len(values), np.int64)
    turns[order] = np.arange(len(values)) - np.searchsorted(ranked, ranked)
    return turns


def fullest_combination(counts: Sequence[int], capacity: int) -> dict[int, int]:
    """How many of each length fill a sequence best, with the longest one left among them.

    Bit s of ``sums`` is set if some of the lengths add up to s. Every step adds one length once, twice, four
    times and so on; going back over the steps tells which of them the fullest sum needs. Longer
    pieces are tried first, so short ones are left to fill the gaps of later sequences.
    """
    longest = max(length for length, count in enumerate(counts) if count)
    room = capacity - longest
    limit, sums, steps = (1 << room + 1) - 1, 1, []
    for length in range(min(room, longest), 0, -1):
        left, times = min(int(counts[length]) - (length == longest), room // length), 1
        while left > 0 and not sums >> room:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= sums << length * times & limit
            left, times = left - times, times * 2
    total, used = sums.bit_length() - 1, {longest: 1}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def fullest_sequences(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their turn.

    A row covers the turns of one length from ``first`` on: ``each`` of them go into every sequence, starting
    with ``sequence``, next to each other from ``offset``. Rows are in order of ``key``, length and first turn.
    """
    left, capacity = counts.copy(), len(counts) - 1
    turn, sequence, rows = np.zeros_like(left), 0, []
    while left.any():
        used = fullest_combination(left.tolist(), capacity)
        times, offset = min(int(left[length]) // count for length, count in used.items()), 0
        for length, count in used.items():
            rows.append(((length << TURN_BITS) + int(turn[length]), turn[length], count, sequence, offset))
            turn[length] += times * count
            left[length] -= times * count
            offset += length * count
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "first", "each", "sequence", "offset"), table.T, strict=True))


def _places(plan: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, turns = batch.column("length").to_numpy().astype(np.int64), batch.column("turn").to_numpy()
            row = np.searchsorted(plan["key"], (lengths << TURN_BITS) + turns, side="right") - 1
            turn, each = turns - plan["first"][row], plan["each"][row]
            columns = {
                "sequence_id": pa.array(plan["sequence"][row] + turn // each),
                "offset": pa.array((plan["offset"][row] + turn % each * lengths).astype(np.int32)),
            }
            kept = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids")}
            yield pa.RecordBatch.from_pydict(columns | kept)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column("pieces")
        sequence = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
        part = dict(zip([f.name for f in pieces.type.value_type], pieces.flatten().flatten(), strict=True))
        offsets, lengths = part["offset"].to_numpy(), part["length"].to_numpy()
        stored = batch.column("ids").to_pylist()
        filled = np.bincount(sequence, lengths, len(stored))
        ids = [np.frombuffer(raw, f"<u{len(raw) // int(n)}").astype("<u4") for raw, n in zip(stored, filled, strict=True)]
        sums = [zlib.crc32(ids[s][a : a + n]) for s, a, n in zip(sequence.tolist(), offsets.tolist(), lengths.tolist(), strict=True)]
        columns = {
            "doc_id": part["doc_id"],
            "piece": part["piece"],
            "start": part["start"],
            "length": pa.array(lengths.astype(np.int64)),
            "ids_crc32": pa.array(sums, pa.int64()),
            "sequence_id": batch.column("sequence_id").take(pa.array(sequence)),
            "offset": pa.array(offsets.astype(np.int64)),
        }
        yield pa.RecordBatch.from_pydict(columns)
