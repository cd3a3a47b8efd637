"""A dataset's manifest: a hash tree over its rows, with a witness for every row.

Each row is a leaf. The leaves of a group (a source, say) stand in order; every
``FAN_OUT`` consecutive nodes become their common hash, level by level, until
one is left, and the groups' roots form one more tree in the same way. Whoever
knows the last root can check a single row with its witness: the nodes that
stood beside it on each level.

Leaves are appended in order. An open run keeps what its leaves have of their
witnesses so far, and each run that closes extends them. A task does this for
one aligned block of leaves; the blocks' roots are then appended like leaves,
so no task sees a whole group and the driver sees none of the nodes.

Null fields hash as such, unlike empty ones. Rows without an order key come
first, and rows with equal ones stand in the order of their hashes, so repeated
rows make no difference to the result. A group that is null comes first. An
empty table has no root and gives no rows. Other columns are not looked at.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.places import with_places
from touchcredit.llm.stored import stored

#: Nodes that share a parent, and levels that one task closes at a time (4,096 leaves).
FAN_OUT, LEVELS = 16, 3

_WITNESS = "array<struct<before: string, after: string>>"


def leaf_hash(fields: list[Column]) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appended:
    """A block of a hash tree to which leaves are appended in order."""

    def __init__(self, levels: int) -> None:
        self.levels = levels
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(self, leaf: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, leaf, range(at, at + 1))

    def root(self, lone: bool) -> str:
        """Close the runs still open. A lone block stops at its first single node, another one at its top level."""
        levels = self.levels
        while lone and levels and FAN_OUT ** (levels - 1) >= len(self.witnesses):
            levels -= 1
        for level in range(levels):
            if self._open[level]:
                self._close(level)
        return self._open[levels][0][0]

    def _add(self, level: int, node: str, leaves: range) -> None:
        self._open[level].append((node, leaves))
        if len(self._open[level]) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        nodes = [node for node, _ in run]
        for i, (_, leaves) in enumerate(run):
            beside = "".join(nodes[:i]), "".join(nodes[i + 1 :])
            for leaf in leaves:
                self.witnesses[leaf].append(beside)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))


def _block(nodes: pa.Table, levels: int) -> tuple[pa.Table, Appended, str]:
    nodes = nodes.sort_by("place")
    block = Appended(levels)
    for node in nodes["node"].to_pylist():
        block.append(node)
    return nodes, block, block.root(lone=nodes["group_rows"][0].as_py() <= FAN_OUT**levels)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT**levels))


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of each block, as a node of its own: group, place, group_rows, node."""

    def close(rows: pa.Table) -> pa.Table:
        rows, _, root = _block(rows, levels)
        blocks = -(-rows["group_rows"][0].as_py() // FAN_OUT**levels)
        return pa.table({"group": rows["group"][:1], "place": rows["block"][:1], "group_rows": [blocks], "node": [root]})

    slim = _blocks(nodes, levels).select("group", "block", "place", "group_rows", "node")
    return stored(slim.groupBy("group", "block").applyInArrow(close, "group string, place long, group_rows long, node string"), "roots")


def _extended(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their witnesses: what their block gives, then what its root has in ``above``."""

    def extend(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, block, _ = _block(rows, levels)
        rest = [(step["before"], step["after"]) for step in upper["witness"][0].as_py()]
        steps = [step for witness in block.witnesses for step in (*witness, *rest)]
        sides = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        ends = [0]
        for witness in block.witnesses:
            ends.append(ends[-1] + len(witness) + len(rest))
        columns = {name: rows[name] for name in ("group", "place", "node", "row")}
        for name in ("subroot", "root"):
            columns[name] = pa.array([upper[name][0].as_py()] * len(rows), pa.string())
        return pa.table(columns | {"witness": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides)})

    row = nodes.schema["row"].dataType.simpleString()
    left, right = _blocks(nodes, levels), above.select("group", F.col("place").alias("block"), "subroot", "root", "witness")
    return left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        extend, f"group string, place long, node string, row {row}, subroot string, root string, witness {_WITNESS}")


def _witnessed(nodes: DataFrame, above_roots, levels: int) -> DataFrame:
    """Witnesses of all nodes. ``above_roots`` gives subroot, root and witness of each group's own root."""
    rising = [nodes]
    while True:
        roots = _roots(rising[-1], levels)
        if (roots.agg(F.max("group_rows")).first()[0] or 0) <= 1:
            break
        rising.append(roots.withColumn("row", F.lit(None).cast("string")))
    above = above_roots(roots)
    for nodes in reversed(rising):
        above = _extended(nodes, above, levels)
    return above


def manifest(rows: DataFrame, fields: list[str], by: str, order: str, received: dict[str, Column] | None = None,
             levels: int = LEVELS) -> DataFrame:
    """Per row: its ``order`` column, leaf, subroot (of its group), root, witness and received_leaf.

    ``fields`` are hashed; ``by`` names the group. ``received`` may give other
    values for some fields, as a copy of the dataset holds them; received_leaf
    is then the copy's hash, which ``folded`` and the witness can check.
    """
    taken = [(received or {}).get(f, F.col(f)) for f in fields]
    leaves = stored(rows.select(
        # Groups sort bytewise with null first, also once null is an empty text.
        F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("group"), F.col(order).alias("key"),
        leaf_hash([F.col(f) for f in fields]).alias("node"), leaf_hash(taken).alias("received")), "leaves")
    leaves = with_places(leaves, "group", ["key", "node"]).withColumn("row", F.struct("key", "received"))

    def lone(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"subroot": F.col("node"), "root": F.col("node"), "witness": F.array().cast(_WITNESS)})

    def joined(roots: DataFrame) -> DataFrame:
        groups = with_places(roots.select(F.lit("").alias("all"), F.col("group").alias("name"), "node"), "all", ["name"])
        top = _witnessed(groups.select(F.col("all").alias("group"), "place", "group_rows", "node", F.col("name").alias("row")), lone, levels)
        return top.select(F.col("row").alias("group"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "witness")

    return _witnessed(leaves, joined, levels).select(F.col("row.key").alias(order), F.col("node").alias("leaf"), "subroot", "root", "witness",
                                             F.col("row.received").alias("received_leaf"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_hash(witness: Column) -> Column:
    """Hash of all nodes of a witness, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
