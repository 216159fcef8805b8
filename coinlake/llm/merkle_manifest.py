"""A Merkle tree over a table: one digest stands for all of its rows, and a short proof ties a row to it.

Every row is a leaf. The leaves of each group (a language, say) form a tree in order of their key, and the
roots of these trees form the tree of the whole table. Two neighbours are hashed to their parent; a last
node without neighbour is hashed alone.

A tree is cut into aligned blocks of 4,096 nodes, each a task's work of its own, and the roots of the blocks
are the nodes of the storey above. Nodes never change: a version in which one leaf differs copies only the
nodes between that leaf and the root and shares all others, first within its block, then along the path
that the storeys above gave to the block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.session import cut_lineage

BLOCK_LEVELS = 12  # a block has up to 2**12 nodes
Node = tuple  # a digest, followed by the one or two nodes below it


def leaf_digest(columns: Sequence[str], changes: Mapping[str, Column] | None = None) -> Column:
    """Lowercase SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and its text, a null as ``-``."""
    values = [(changes or {}).get(name, F.col(name)).cast("string") for name in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    group: str = "lang",
    changes: Mapping[str, Column] | None = None,
    changed: Column | None = None,
) -> DataFrame:
    """Each row's place in the tree: key, leaf, subroot, root, proof, version_root.

    ``proof`` holds the neighbours on the way from leaf to root, each after ``<`` or ``>`` for the side on
    which it stands; ``folded`` computes the root from them. ``version_root`` is the root of the version of
    the tree in which this row alone has the values ``changes``, where ``changed`` is true; elsewhere it is
    the root itself. Groups stand in order of their UTF-8 bytes, null first, and so do keys of texts; rows with
    equal keys stand in order of their leaves. Other columns are ignored. An empty table gives no rows.
    """
    leaf = leaf_digest(columns)
    other = F.when(changed, leaf_digest(columns, changes)) if changed is not None else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), other.alias("other"))
    leaves = _placed(leaves, "key", "digest")

    trees = cut_lineage(_with_paths(cut_lineage(_block_roots(leaves), "blocks")), "trees")
    subroots = trees.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = _with_paths(_placed(subroots, "name")).select(F.col("name").alias("tree"), F.col("steps").alias("last_steps"), F.col("root").alias("top"))
    blocks = trees.join(top, "tree").select("tree", "place", F.concat("steps", "last_steps").alias("steps"), F.col("root").alias("subroot"), "top")
    proven = _by_block(leaves).cogroup(blocks.groupBy("tree", "place")).applyInArrow(
        _prove, f"key {dict(leaves.dtypes)['key']}, leaf string, subroot string, root string, proof array<string>, version_root string"
    )
    return proven.withColumnRenamed("key", key)


def folded(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof give; a row belongs to a table if this is the table's root."""
    def parent(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(proof, F.col(leaf), parent)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, from 0 in each tree, and ``size``, the number of the tree's nodes.

    Rows are sorted over all tasks at once, so a tree may be larger than any task; only counts of the rows
    of each tree in each task are added up.
    """
    spark_sorted = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = cut_lineage(spark_sorted.withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    tasks = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    tasks = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(tasks, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The storey above: tree, place, size, digest."""
    return _by_block(nodes.select("tree", "place", "size", "digest")).applyInArrow(_root, "tree string, place long, size long, digest string")


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Adds ``steps``, the neighbours on the way up, and ``root`` to the nodes of a storey."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.withColumns({"steps": F.array().cast("array<string>"), "root": F.col("digest")})
    above = _with_paths(cut_lineage(_block_roots(nodes), "blocks")).select("tree", "place", "steps", "root")
    own = _by_block(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(_climb, "tree string, place long, steps array<string>, root string")
    return nodes.join(own, ["tree", "place"])


def _hashed(*below: Node) -> Node:
    return (sha256("".join(node[0] for node in below).encode()).hexdigest(), *below)


def grow(digests: Sequence[str], levels: int) -> Node:
    """The root of a block of leaves, ``levels`` above them."""
    nodes = [(digest,) for digest in digests]
    for _ in range(levels):
        nodes = [_hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(root: Node, levels: int, place: int, digest: str) -> Node:
    """A version of the tree with another leaf: new nodes from there to the root, all others shared."""
    if not levels:
        return (digest,)
    below = list(root[1:])
    side = place >> (levels - 1) & 1
    below[side] = with_leaf(below[side], levels - 1, place, digest)
    return _hashed(*below)


def steps_to(root: Node, levels: int, place: int) -> list[str]:
    """The neighbours on the way from a leaf up to the root."""
    steps = []
    for level in reversed(range(levels)):
        side = place >> level & 1
        steps.append(("<" if side else ">") + (root[2 - side][0] if len(root) == 3 else ""))
        root = root[1 + side]
    return steps[::-1]


def climb(digest: str, steps: Sequence[str]) -> str:
    """Continue a version upwards from the root of its block."""
    for step in steps:
        digest = sha256((step[1:] + digest if step[0] == "<" else digest + step[1:]).encode()).hexdigest()
    return digest


def _grown(nodes: pa.Table) -> tuple[pa.Table, Node, int]:
    nodes = nodes.sort_by("place")
    levels = min(BLOCK_LEVELS, (nodes.column("size")[0].as_py() - 1).bit_length())
    return nodes, grow(nodes.column("digest").to_pylist(), levels), levels


def _root(nodes: pa.Table) -> pa.Table:
    nodes, root, _ = _grown(nodes)
    first = nodes.slice(0, 1).to_pylist()[0]
    size = -(-first["size"] >> BLOCK_LEVELS)
    return pa.table({"tree": [first["tree"]], "place": [first["place"] >> BLOCK_LEVELS], "size": [size], "digest": [root[0]]})


def _climb(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, root, levels = _grown(nodes)
    rest = above.column("steps")[0].as_py()
    steps = [steps_to(root, levels, place) + rest for place in range(len(nodes))]
    tops = [above.column("root")[0].as_py()] * len(nodes)
    return pa.table([nodes.column("tree"), nodes.column("place"), pa.array(steps, pa.list_(pa.string())), pa.array(tops)], ["tree", "place", "steps", "root"])


def _prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
    leaves, root, levels = _grown(leaves)
    block = block.to_pylist()[0]
    proofs = [steps_to(root, levels, place) + block["steps"] for place in range(len(leaves))]
    versions = [
        block["top"] if other is None else climb(with_leaf(root, levels, place, other)[0], block["steps"])
        for place, other in enumerate(leaves.column("other").to_pylist())
    ]
    columns = {
        "key": leaves.column("key"),
        "leaf": leaves.column("digest"),
        "subroot": pa.array([block["subroot"]] * len(leaves)),
        "root": pa.array([block["top"]] * len(leaves)),
        "proof": pa.array(proofs, pa.list_(pa.string())),
        "version_root": pa.array(versions, pa.string()),
    }
    return pa.table(columns)
