"""Language-model scores from a hierarchical Pitman-Yor process, sampled by Gibbs.

Every text is a restaurant of words that fills up as the text is read, so what a text has said, and thereby its
language and subject, raises what it says next. Its new tables ask the restaurant of the previous word, whose
customers are all words that follow it in the training texts. These restaurants share a parent, the corpus's
restaurant, whose customers are their tables. Its new tables ask the spelling model for a word. That model spells a
word byte by byte. Each context of ``LONGEST`` bytes has a restaurant; contexts that end in the same bytes share a
parent, and so on up to one root over the uniform distribution.

The customers after each previous word are seated first and once, given the words' frequencies. Then several chains
seat all others anew by turns, given all other restaurants. The spelling restaurants are
spread over Spark tasks by the last byte of their contexts, and only the root is shared between these; the
corpus's words are seated where they lie, and their tables are the customers of the spelling model. The
probabilities of all samples are averaged. Words in a text are seated as they are read.

So a word that the corpus lacks still gets the probability of its spelling, and known words that of
their frequency and of the word before. Texts are held in blocks. Each block sends the counts of its distinct words
and pairs of neighbours to the tasks that add them up, and gets the sums back in the same order, so no text is sent
along. Both grow with the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import Words, mix, seeds, slices, split_words
from coinlake.session import cut_lineage

BLOCK_BYTES = 16 << 20
BLOCKS_A_PART = 3  # a part adds up about as many runs of words as so many blocks have
STEP = seeds(1, salt=51)[0]
CUT = np.uint64(16)  # bits that keys of runs go without; of a billion different runs, about one in 280,000 shares its key
KEPT = ~np.uint64((1 << 16) - 1)
LAST = ~np.uint64(0)  # the name of the end, after all words
PAIR_STRENGTH = 5.0  # of the restaurants of previous words; their discount is estimated from the rare pairs
STRENGTH = 10.0  # of the restaurant of words; its discount is estimated from the rare words
SPELL_DISCOUNT, SPELL_STRENGTH = 0.5, 5.0
TEXT_DISCOUNT, TEXT_STRENGTH = 0.8, 20.0
CHAINS, BURN_IN, SAMPLES = 4, 3, 5
LONGEST = 4  # bytes of context
ROUNDS = 2  # of seating all spellings, and then all words
TOKENS_AT_ONCE = 1 << 19  # of whole texts, so that numpy's working arrays stay small
TEXT_SWEEPS = 4  # by then the seating in texts is within 1 % of seating one word after another
STOP = 0x20  # ends a word's spelling; words have no spaces


def score_texts(docs: DataFrame, training: str = "true", id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """One row for each document: counts, a smoothed word-frequency score and the model's score.

    ``training`` is a SQL condition on ``docs``; only rows that meet it teach the model. Columns: doc_id,
    training, n_tokens (words and one end), n_known (of these, in the training texts), train_tokens,
    base_score (log10 probability by add-0.1 word frequencies) and score (log10 probability by the model).
    ``10 ** (-score / n_tokens)`` is a text's perplexity. A null text is empty; without training texts
    the model only spells. Equal texts have equal scores. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.expr(training), F.lit(False)).alias("training"), F.col(text_col).cast("string").alias("text")
    )
    schema = "block long, doc_ids array<long>, training array<boolean>, lengths array<int>, codes binary, words binary"
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = cut_lineage(texts.mapInArrow(_blocks, schema), "blocks")  # what a lost executor held is dealt again from the same blocks
    # kept as dealt by block, so that texts aren't shuffled again each time that counts come back to them
    blocks = blocks.repartition(shares, "block").persist(StorageLevel.DISK_ONLY)
    taught = F.expr("aggregate(zip_with(training, lengths, (taught, n) -> if(taught, n, 0)), 0L, (sum, n) -> sum + n)")
    count, total = blocks.agg(F.count("block"), F.sum(taught)).first()
    parts, total = 1 + count // BLOCKS_A_PART, total or 0

    runs = blocks.mapInArrow(_runs(parts), "part int, block long, keys binary, n binary").groupBy("part")
    runs = cut_lineage(runs.applyInArrow(_count_runs, "of_block long, part int, runs binary, once long, twice long"), "runs")
    pair_discount = _discount(*runs.agg(F.sum("once"), F.sum("twice")).first())
    schema = "part int, words binary, n binary, tables binary, customers binary"
    words = blocks.groupBy("block").cogroup(runs.groupBy("of_block")).applyInArrow(_seat_pairs(parts, total, pair_discount, seed), schema)
    words = words.groupBy("part").applyInArrow(_gather, "part int, word string, n long, tables long, customers long")
    words = cut_lineage(words, "words", "zstd")
    distinct, everyone = (int(x or 0) for x in words.agg(F.count_if(F.col("n") > 0), F.sum("customers")).first())
    rare = {row.customers: row["count"] for row in words.where("customers between 1 and 2").groupBy("customers").count().collect()}
    discount = _discount(rare.get(1), rare.get(2))

    tables = [f"t{chain}" for chain in range(CHAINS)]
    seated = words.where("n > 0").select("word", *(F.lit(1).cast("long").alias(t) for t in tables))
    opened, root = [distinct] * CHAINS, np.full((CHAINS, 256), 1 / 256)
    for turn in range(ROUNDS):
        letters = seated.mapInArrow(_spellings, "key long, " + ", ".join(f"{t} long" for t in tables))
        letters = letters.groupBy("key").agg(*(F.sum(t).alias(t) for t in tables)).withColumn("last", F.expr("shiftright(key, 8) & 255"))
        chances = letters.groupBy("last").applyInArrow(_sample(root, seed + turn), "depth int, key long, p double").toArrow()
        chances, root = _seat_root(chances, seed + turn)
        spelling = Spelling(chances)
        if turn < ROUNDS - 1:
            schema = "word string, " + ", ".join(f"{t} long" for t in tables)
            seated = cut_lineage(words.where("n > 0").mapInArrow(_seat_words(spelling, opened, discount, seed + turn), schema), "seated")
            opened = [int(x or 0) for x in seated.agg(*(F.sum(t) for t in tables)).first()]

    known = words.mapInArrow(_rate(spelling, everyone, opened, discount, seed), "of_part int, word string, n long, tables long, score float")
    asked = blocks.select("block", "words").mapInArrow(_asked(parts), "part int, block long, words binary")
    schema = "of_block long, part int, n binary, tables binary, score binary"
    answers = asked.groupBy("part").cogroup(known.groupBy("of_part")).applyInArrow(_answer, schema)
    answers = answers.unionByName(runs.select("of_block", "part", "runs"), allowMissingColumns=True)
    schema = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_sum(total, distinct, pair_discount, seed), schema)
    scores = cut_lineage(scores, "scores", "zstd")
    blocks.unpersist()
    return scores


def _discount(once: int | None, twice: int | None) -> float:
    """A restaurant's discount, estimated from how many dishes have one customer and how many have two."""
    return min(0.95, max(0.1, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as codes of their block's distinct words, frequent ones first; each text ends with the code of the end."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            words = split_words(part.column("text"))
            _, at, codes, uses = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            sizes = np.diff(words.first)
            all_codes = np.full(len(codes) + part.num_rows, len(order), np.int32)
            all_codes[np.arange(len(codes)) + np.repeat(np.arange(part.num_rows), sizes)] = rank[codes]
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            row = (number, part.column("doc_id").to_pylist(), training, sizes + 1, pack(all_codes), pack(_spelled(words, at[order])))
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary())
            names = ["block", "doc_ids", "training", "lengths", "codes", "words"]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)
            number += 1


def _spelled(words: Words, at: np.ndarray) -> np.ndarray:
    """The bytes of some words in lower case, each with a line end."""
    sizes = words.ends[at] - words.starts[at] + 1
    heads = np.cumsum(sizes) - sizes
    place = np.repeat(words.starts[at] - heads, sizes) + np.arange(sizes.sum())
    data = words.data[np.minimum(place, len(words.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    data[(data >= ord("A")) & (data <= ord("Z"))] += 32
    data[heads + sizes - 1] = ord("\n")
    return data


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of their value, since the high bytes are mostly equal."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    count, size = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], size * count, codec="zstd"), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _unpack_all(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [unpack(packed, kind) for packed in column.to_pylist()]


def _deal(names: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where each part's share of the ascending 64-bit names lies."""
    cuts = np.searchsorted((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1).astype(np.uint64))
    return ((part, slice(cuts[part], cuts[part + 1])) for part in np.flatnonzero(np.diff(cuts)).tolist())


class Block:
    """A block's words, by code, and its runs of one and of two words, by ascending key."""

    def __init__(self, row: dict) -> None:
        self.number, self.codes, self.lengths = row["block"], unpack(row["codes"], np.int32), np.array(row["lengths"])
        self.taught = np.repeat(np.array(row["training"], bool), self.lengths)
        self.words, self.names = _named(row["words"])
        self.before = np.append(np.int32(len(self.names) - 1), self.codes[:-1])  # a text begins after an end
        pairs = mix(self.names[self.before] * STEP + self.names[self.codes]) & KEPT
        pairs, self.first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        self.context, self.word = self.before[self.first], self.codes[self.first]  # of each pair
        keys = np.concatenate([self.names & KEPT, pairs])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.pair_keys = keys[self.order], pairs

    def counts(self) -> np.ndarray:
        """How often each run occurs in the block's training texts."""
        sizes = len(self.names), len(self.pair_keys)
        return np.concatenate([np.bincount(x[self.taught], minlength=size) for x, size in zip((self.codes, self.pair), sizes, strict=True)])[self.order]

    def seat(self, runs: pa.Table, total: int, discount: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair's customers and tables in the restaurant of its first word, and whether this block reports them.

        A restaurant starts with as many tables as its number of customers lets expect, and its parent with the
        words' frequencies. All blocks with a pair seat it alike.
        """
        found = np.empty(len(self.order), np.int64)
        found[self.order] = np.concatenate(_unpack_all(runs.sort_by("part").column("runs"), np.int64))
        words, pairs = found[: len(self.names)] >> 1, found[len(self.names) :]
        expected = PAIR_STRENGTH / discount * ((1 + words / PAIR_STRENGTH) ** discount - 1)
        opening = (PAIR_STRENGTH + discount * expected[self.context]) * words[self.word] / max(1, total)
        customers, tables = pairs >> 1, np.minimum(pairs >> 1, 1)
        again = np.flatnonzero(customers > 1)
        again = again[np.argsort(-customers[again], kind="stable")]  # those still to be seated always come first
        tables[again] = seat(customers[again], opening[again], discount, PairChances(self.pair_keys[again], seed))
        return customers, tables, (pairs & 1).astype(bool)


class PairChances:
    """Random numbers for each pair of words, the same in all blocks."""

    def __init__(self, keys: np.ndarray, seed: int) -> None:
        self.state = mix(keys + np.uint64(seed))

    def random(self, count: int) -> np.ndarray:
        self.state = mix(self.state[:count] + STEP)
        return (self.state >> np.uint64(11)) / float(1 << 53)

    def binomial(self, count: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """How many of ``count`` evenly spaced draws hit, each with the given chance."""
        return np.floor(count * chance + self.random(len(count))).astype(np.int64)


def _named(packed: bytes) -> tuple[pa.Array, np.ndarray]:
    """A block's words, the end last, and their 64-bit names."""
    spelled = pa.array([unpack(packed, np.uint8).tobytes().decode()], pa.string())
    return pc.split_pattern(spelled, "\n").flatten(), np.append(split_words(spelled).hashes, LAST)


def _runs(parts: int):
    """Each block's runs of one and two words with their counts, for the parts that add them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            block = Block(row)
            counts = block.counts()
            rows = [(part, pack(np.diff(block.keys[own] >> CUT, prepend=np.uint64(0))), pack(counts[own])) for part, own in _deal(block.keys, parts)]
            part, keys, n = zip(*rows, strict=True)
            columns = [pa.array(part, pa.int32()), pa.array([block.number] * len(rows)), pa.array(keys, pa.binary()), pa.array(n, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "keys", "n"])

    return run


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))


def _count_runs(sent: pa.Table) -> pa.Table:
    """Each run's count in all blocks, doubled, and one more in the first block that has it in a training text."""
    sent = sent.sort_by("block")
    keys = [np.cumsum(x, dtype=np.uint64) for x in _unpack_all(sent.column("keys"), np.uint64)]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    distinct, run = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.concatenate(_unpack_all(sent.column("n"), np.int64))
    totals = np.bincount(run, n).astype(np.int64)
    found, have = 2 * totals[run], np.flatnonzero(n)[::-1]
    first = np.full(len(distinct), -1)
    first[run[have]] = have  # the last one written is the first that has it
    found[first[first >= 0]] += 1
    packed = pa.array([pack(x) for x in np.split(found, cuts)], pa.binary())
    rare = [pa.array([int((totals == k).sum())] + [0] * (len(packed) - 1)) for k in (1, 2)]
    return pa.Table.from_arrays([sent.column("block"), sent.column("part"), packed, *rare], ["of_block", "part", "runs", "once", "twice"])


def _seat_pairs(parts: int, total: int, discount: float, seed: int):
    """For each word its count, its restaurant's tables, and the tables that serve it after other words.

    Each block reports the pairs that it has first. Tables after other words are the customers of the words' restaurant.
    """

    def run(blocks: pa.Table, runs: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0])
        _, tables, own = block.seat(runs, total, discount, seed)
        size = len(block.names)
        sums = [np.bincount(block.codes[block.taught], minlength=size)]
        sums += [np.bincount(x[own], tables[own], minlength=size).astype(np.int64) for x in (block.context, block.word)]
        return _by_part(block.words, block.names, parts, dict(zip(("n", "tables", "customers"), sums, strict=True)))

    return run


def _by_part(words: pa.Array, names: np.ndarray, parts: int, sums: dict[str, np.ndarray]) -> pa.Table:
    order = np.argsort(names)
    words, rows = words.take(pa.array(order)).to_pylist(), []
    for part, own in _deal(names[order], parts):
        spelled = np.frombuffer("\n".join(words[own]).encode(), np.uint8)
        rows.append({"part": part, "words": pack(spelled), **{name: pack(x[order[own]]) for name, x in sums.items()}})
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("words", *sums))]))


def _words_of(sent: pa.Table) -> pa.ChunkedArray:
    spelled = pa.array([x.tobytes().decode() for x in _unpack_all(sent.column("words"), np.uint8)], pa.string())
    return pc.split_pattern(spelled, "\n")


def _gather(sent: pa.Table) -> pa.Table:
    """One row for each word, with the sums over all blocks."""
    names = ["n", "tables", "customers"]
    sums = [np.concatenate(_unpack_all(sent.column(name), np.int64)) for name in names]
    words = pa.table([_words_of(sent).flatten(), *sums], ["word", *names])
    words = words.group_by("word").aggregate([(name, "sum") for name in names])
    part = pa.array(np.full(len(words), sent.column("part")[0].as_py(), np.int32))
    return pa.Table.from_arrays([part, words.column("word"), *(words.column(f"{name}_sum") for name in names)], ["part", "word", *names])


def _asked(parts: int):
    """Each block's words, for the parts that know them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            asked = _by_part(*_named(row["words"]), parts, {})
            asked = asked.add_column(1, "block", pa.array([row["block"]] * len(asked)))
            yield from asked.to_batches()

    return run


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """What is known of each block's words, in the order in which they were asked."""
    words = _words_of(asked)
    place = pc.index_in(words.flatten(), value_set=known.column("word").combine_chunks()).to_numpy()
    cuts = np.cumsum(pc.list_value_length(words).to_numpy())[:-1]
    columns = [np.split(known.column(name).to_numpy()[place], cuts) for name in ("n", "tables", "score")]
    columns = [pa.array([pack(x) for x in column], pa.binary()) for column in columns]
    return pa.Table.from_arrays([asked.column("block"), asked.column("part"), *columns], ["of_block", "part", "n", "tables", "score"])


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of all spellings, each with its stop, and where each word's begin.

    A key holds the ``LONGEST`` bytes before in its higher bytes, stops before the word's first, and the byte.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letters = np.full(len(data) + len(words), STOP, np.int64)
    inside = np.ones(len(letters), bool)
    inside[offsets[1:] + np.arange(len(words))] = False
    letters[inside] = data
    heads = offsets[:-1] + np.arange(len(words))
    place = np.arange(len(letters)) - np.repeat(heads, np.diff(np.append(heads, len(letters))))
    keys = letters.copy()
    for back in range(1, LONGEST + 1):
        before = np.full(len(letters), STOP, np.int64)
        before[back:] = np.where(place[back:] >= back, letters[:-back], STOP)
        keys += before << 8 * back
    return keys, heads


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context in each chain, over the tables of all words."""
    for batch in batches:
        if batch.num_rows:
            letters, heads = _letters(batch.column("word"))
            keys, at = np.unique(letters, return_inverse=True)
            sizes = np.diff(np.append(heads, len(letters)))
            counts = [np.bincount(at, np.repeat(batch.column(k).to_numpy(), sizes)).astype(np.int64) for k in range(1, CHAINS + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *counts)], ["key", *batch.schema.names[1:]])


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish anew and return its number of tables.

    The first customer of a dish opens a table. A later one does so in proportion to ``opening``: what the
    restaurant's strength and other tables give, times the parent's probability of the dish. Customers come one
    by one at first, and later in groups of a ninth of all so far, since the chance then hardly moves within a group.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        size = max(1, seated // 8)
        here, weight = np.minimum(size, customers[left] - seated), opening[left]
        others = seated - discount * tables[left]
        chance = weight / (weight + others)
        if size > 1:  # as it is for the middle one of the group
            chance = weight / (weight + others + (here - 1) / 2 * (1 - discount * chance))
        tables[left] += random.random(len(left)) < chance if size == 1 else random.binomial(here, np.minimum(chance, 1.0))
        seated += size
        left = left[customers[left] > seated]
    return tables


class Level:
    """The restaurants of all contexts of one length, with an entry for each dish served."""

    def __init__(self, keys: np.ndarray, parents: np.ndarray | None) -> None:
        self.keys = keys
        self.contexts, self.row = np.unique(keys >> 8, return_inverse=True)
        self.up = parents  # each entry's place among those of the next shorter contexts; None at the root
        self.tables = np.zeros(len(keys), np.int64)

    def sweep(self, customers: np.ndarray, parent: np.ndarray, random: np.random.Generator) -> None:
        new = SPELL_STRENGTH + SPELL_DISCOUNT * np.bincount(self.row, self.tables)
        self.tables = seat(customers, new[self.row] * parent, SPELL_DISCOUNT, random)
        self.customers = customers

    def predict(self, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each entry's probability, and each restaurant's share for dishes that it hasn't served."""
        everyone = SPELL_STRENGTH + np.bincount(self.row, self.customers)
        new = (SPELL_STRENGTH + SPELL_DISCOUNT * np.bincount(self.row, self.tables)) / everyone
        return (self.customers - SPELL_DISCOUNT * self.tables) / everyone[self.row] + new[self.row] * parent, new


def _sample(root: np.ndarray, seed: int):
    """Sampled averages of all restaurants whose contexts end in one byte, given the root's probabilities.

    At each depth, entries stand by key, and restaurants' new shares by context, as -1 - context. Depth -1 - chain
    has the chain's tables at the last sweep, by dish: the root's customers.
    """

    def run(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("key")
        keys, levels, own = counts.column("key").to_numpy(), [], counts.column("key").to_numpy()
        for depth in range(LONGEST, 0, -1):
            shorter, up = np.unique(own % (1 << 8 * depth), return_inverse=True) if depth > 1 else (None, None)
            levels.append((own, up))
            own = shorter
        sums, rows = [0.0] * LONGEST, []
        for chain in range(CHAINS):
            random = np.random.default_rng([seed, chain, int(keys[0] >> 8) & 255])
            customers, own = counts.column(f"t{chain}").to_numpy(), [Level(*level) for level in levels]
            top = root[chain][own[-1].keys & 255]
            chances = [np.full(len(level.keys), 1 / 256) for level in own]
            for sweep in range(BURN_IN + SAMPLES):
                below = customers
                for k, level in enumerate(own):  # a table is a customer of the parent
                    level.sweep(below, top if level.up is None else chances[k + 1][level.up], random)
                    below = level.tables if level.up is None else np.bincount(level.up, level.tables).astype(np.int64)
                for k in range(LONGEST - 1, -1, -1):
                    chances[k], new = own[k].predict(top if own[k].up is None else chances[k + 1][own[k].up])
                    if sweep >= BURN_IN:
                        sums[k] = sums[k] + np.concatenate([chances[k], new]) / (SAMPLES * CHAINS)
            rows.append((-1 - chain, own[-1].keys & 255, below))
        rows += [(LONGEST - k, np.concatenate([level.keys, -1 - level.contexts]), sums[k]) for k, level in enumerate(own)]
        return _rows(rows)

    return run


def _rows(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    depth = np.repeat([depth for depth, *_ in rows], [len(keys) for _, keys, _ in rows]).astype(np.int32)
    columns = [depth, np.concatenate([keys for _, keys, _ in rows]).astype(np.int64), np.concatenate([p for *_, p in rows]).astype(float)]
    return pa.table(columns, ["depth", "key", "p"])


def _seat_root(found: pa.Table, seed: int) -> tuple[pa.Table, np.ndarray]:
    """Add the root's averages to those of the other restaurants; also each chain's probabilities of all bytes."""
    depth, key, p = (found.column(name).to_numpy() for name in ("depth", "key", "p"))
    root, shares = np.full((CHAINS, 256), 1 / 256), 0.0
    for chain in range(CHAINS if len(key) else 0):
        own = depth == -1 - chain
        customers = np.bincount(key[own], p[own], minlength=256).astype(np.int64)
        level, random = Level(np.arange(256), None), np.random.default_rng([seed, chain, 256])
        for _ in range(BURN_IN):
            level.sweep(customers, np.full(256, 1 / 256), random)
        root[chain], new = level.predict(np.full(256, 1 / 256))
        shares = shares + np.concatenate([root[chain], new]) / CHAINS
    if not len(key):
        return found, root
    return pa.concat_tables([_rows([(0, np.append(np.arange(256), -1), shares)]), found.select(["depth", "key", "p"]).cast(_rows([(0, key[:0], p[:0])]).schema)]), root


class Spelling:
    """log10 probabilities of spellings, by the averaged restaurants."""

    def __init__(self, chances: pa.Table) -> None:
        depth, key, p = (chances.column(name).to_numpy() for name in ("depth", "key", "p"))
        self.levels = []
        for k in range(LONGEST, -1, -1):
            order = np.flatnonzero(depth == k)
            order = order[np.argsort(key[order])]
            self.levels.append((k, key[order], np.log10(p[order])))

    def rate(self, words: pa.Array) -> np.ndarray:
        keys, heads = _letters(words)
        keys, at = np.unique(keys, return_inverse=True)
        logs, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for depth, known, chances in self.levels:
            own = keys[open_] % (1 << 8 * (depth + 1))
            found, place = _find(known, own)
            logs[open_[found]] += chances[place[found]]
            open_, own = open_[~found], own[~found]
            found, place = _find(known, -1 - (own >> 8))  # the context's share of new dishes
            logs[open_[found]] += chances[place[found]]
        logs[open_] += np.log10(1 / 256)
        return np.add.reduceat(logs[at], heads)


def _find(known: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names are among the ascending known ones, and where."""
    if not len(known):
        return np.zeros(len(names), bool), np.zeros(len(names), int)
    place = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return known[place] == names, place


def _draws(words: pa.Array, seed: int) -> np.random.Generator:
    """Random numbers that are the same whenever these words are seated again."""
    return np.random.default_rng([seed, len(words), *(zlib.crc32((words[k].as_py() or "").encode()) for k in (0, len(words) - 1))])


def _seat_words(spelling: Spelling, opened: list[int], discount: float, seed: int):
    """The tables of each word in the corpus's restaurant, in each chain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, n = batch.column("word"), batch.column("customers").to_numpy()
                spelled, random = 10.0 ** spelling.rate(words), _draws(words, seed)
                tables = [seat(n, (STRENGTH + discount * all_tables) * spelled, discount, random) for all_tables in opened]
                yield pa.RecordBatch.from_arrays([words, *map(pa.array, tables)], ["word", *(f"t{k}" for k in range(CHAINS))])

    return run


def _rate(spelling: Spelling, total: int, opened: list[int], discount: float, seed: int):
    """Each word's log10 probability by the restaurant of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, n = batch.column("word"), batch.column("customers").to_numpy()
            spelled, random = 10.0 ** spelling.rate(words), _draws(words, seed)
            chance = np.zeros(len(n))
            for all_tables in opened:
                new = (STRENGTH + discount * all_tables) * spelled
                for _ in range(SAMPLES):
                    chance += (n - discount * seat(n, new, discount, random) + new) / (STRENGTH + total)
            score = np.log10(np.maximum(chance / (SAMPLES * len(opened)), 1e-300))
            columns = [batch.column("part"), words, batch.column("n"), batch.column("tables"), pa.array(score.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(columns, ["of_part", "word", "n", "tables", "score"])

    return run


def in_text(
    codes: np.ndarray, lengths: np.ndarray, parent: np.ndarray, random: np.random.Generator | TextChances, after: np.ndarray | None = None
) -> np.ndarray:
    """log10 probability of each word after the ones before it in its text, which are seated as they come.

    The parent gives the probability of each code, or ``after`` that of each word after the previous one.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    before = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    key = text * len(parent) + codes
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) > 0))
    times = np.empty(len(codes), np.int64)  # how often the text has had the word
    times[order] = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    heads = np.repeat(np.cumsum(lengths) - lengths, lengths)
    firsts = np.repeat(starts, np.diff(np.append(starts, len(codes))))
    asked, opens = parent[codes] if after is None else after, times == 0
    tables = np.minimum(times, 1)  # of the word, before it comes again
    for sweep in range(TEXT_SWEEPS + 1):
        opened = np.cumsum(opens) - opens
        new = (TEXT_STRENGTH + TEXT_DISCOUNT * (opened - opened[heads])) * asked
        seated = np.maximum(times - TEXT_DISCOUNT * tables, 0)
        if sweep < TEXT_SWEEPS:
            opens = random.random(len(codes), np.float32) * (seated + new) < new
            opens |= times == 0
            so_far = np.cumsum(opens[order]) - opens[order]
            tables[order] = so_far - so_far[firsts]
    return np.log10((seated + new) / (TEXT_STRENGTH + before))


class TextChances:
    """Random numbers for each word of several texts, the same for equal texts wherever they stand."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, parent: np.ndarray, seed: int) -> None:
        heads = np.cumsum(lengths) - lengths
        place = (np.arange(len(codes)) - np.repeat(heads, lengths)).astype(np.uint64) * STEP
        whole = np.add.reduceat(mix(mix(parent.view(np.uint64))[codes] + place), heads)
        self.state = np.repeat(mix(whole + np.uint64(seed)), lengths) + place

    def random(self, count: int, dtype: type) -> np.ndarray:
        self.state = mix(self.state + STEP)
        return (self.state >> np.uint64(40)).astype(dtype) / dtype(1 << 24)


def _sum(total: int, distinct: int, discount: float, seed: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row)
        customers, tables, _ = block.seat(answers.filter(pc.is_valid(answers.column("runs"))), total, discount, seed)
        answers, order = answers.filter(pc.is_valid(answers.column("score"))).sort_by("part"), np.argsort(block.names)
        n, opened, score = np.empty(len(order), np.int64), np.empty(len(order), np.int64), np.empty(len(order))
        for values, name, kind in ((n, "n", np.int64), (opened, "tables", np.int64), (score, "score", np.float32)):
            values[order] = np.concatenate(_unpack_all(answers.column(name), kind))
        base, parent = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1))), 10.0**score
        new = (PAIR_STRENGTH + discount * opened[block.context]) * parent[block.word]
        after = (customers - discount * tables + new) / (PAIR_STRENGTH + n[block.context])
        codes, lengths = block.codes, block.lengths
        heads = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, heads) for x in ((n > 0).astype(np.int64)[codes], base[codes])]
        logs, cuts = [], np.flatnonzero(np.diff(heads // TOKENS_AT_ONCE, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(heads)), strict=True):
            own, sizes = slice(heads[a], heads[b - 1] + lengths[b - 1]), lengths[a:b]
            found = in_text(codes[own], sizes, parent, TextChances(codes[own], sizes, parent, seed), after[block.pair[own]])
            logs.append(np.add.reduceat(found, heads[a:b] - heads[a]))
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["training"], pa.bool_()), pa.array(lengths, pa.int64())]
        columns += [pa.array(sums[0]), pa.array(np.full(len(heads), total)), pa.array(sums[1]), pa.array(np.concatenate(logs))]
        names = ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.Table.from_arrays(columns, names)

    return run
