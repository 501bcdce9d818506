"""A Merkle manifest of a dataset, built as logs of nodes in the order in which they are completed.

Every row is a leaf.  Leaves of one tree (here: one language) are numbered in
order, and each run of ``ARITY`` nodes becomes one node above, until a single
node is left.  The trees' roots are joined in the same way into one root.

Builders are aligned: each takes the ``ARITY ** LEVELS`` leaves from a multiple
of that number on, appends every node to its log as soon as its last leaf is
there (postorder), and hands its top node to the builders of the next stage.
No node needs a pointer: its place in the log follows from its level, its
number and the subtree sizes (``log_position``), and so do the places of its
siblings, which make up the proofs.

A digest is the lower-case hexadecimal SHA-256 of its inputs joined together.
Defined results for odd input: null fields have a mark of their own; a null
tree key is a tree of its own, which comes first; rows with a null or repeated
order key are leaves like any other, nulls first and ties ordered by digest;
an empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramair.operators.joins import lookup_join
from tramair.sources.tables import materialize

ARITY = 8
LEVELS = 4
BLOCK = ARITY ** LEVELS  # leaves of one builder
DIGEST = 64  # characters


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field's length in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(count: int) -> int:
    """Levels above the leaves of a whole tree."""
    height = 0
    while ARITY ** height < count:
        height += 1
    return height


def log_position(level: int, index: int, count: int, height: int) -> int:
    """Place in the log of node ``index`` of a level, in a tree of ``count`` leaves.

    It is the number of nodes completed with or before the node's last leaf, less
    the node itself and those above it.
    """
    start = index * ARITY ** level
    end = min(start + ARITY ** level, count)
    up_to = sum(-(-end // ARITY ** k) for k in range(level + 1))
    return up_to + sum(start // ARITY ** k for k in range(level + 1, height + 1)) - 1


def build_log(leaves: Sequence[str], height: int) -> str:
    """All nodes over ``leaves`` in order of completion, their digests joined; the top node comes last."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if level < height and len(open_runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        complete(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return "".join(log)


def leaf_proofs(log: str, count: int, height: int, above: Sequence[str] = ()) -> list[list[str]]:
    """For every leaf, the siblings before and after its node on each level, followed by ``above``."""
    proofs = [list(above)]
    for level in reversed(range(height)):
        size, below = -(-count // ARITY ** level), []
        for parent, proof in enumerate(proofs):
            places = [log_position(level, i, count, height) for i in range(parent * ARITY, min((parent + 1) * ARITY, size))]
            run = [log[DIGEST * p:DIGEST * (p + 1)] for p in places]
            below += [["".join(run[:i]), "".join(run[i + 1:]), *proof] for i in range(len(run))]
        proofs = below
    return proofs


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``index``, the place of a row in its group from 0, and ``count``, the group's size.

    Rows are sorted in ranges, so that a group of any size spreads over many
    tasks; only the number of rows per range and group is added up.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = materialize(placed.withColumn("__at", F.monotonically_increasing_id()), "numbered_leaves")
    placed = placed.withColumn("__range", F.shiftright("__at", 33))  # the upper bits name the partition
    sizes = placed.groupBy(group, "__range").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({"__before": F.coalesce(F.sum("__size").over(earlier), F.lit(0)),
                               "count": F.sum("__size").over(Window.partitionBy(group))}).drop("__size")
    index = F.col("__at") - F.col("__first") + F.col("__before")
    return lookup_join(placed, sizes, [group, "__range"]).withColumn("index", index).drop("__at", "__range", "__first", "__before")


def _logs(nodes: DataFrame) -> DataFrame:
    """One row per builder: ``tree``, ``block``, the tree's ``count``, the builder's ``leaves`` and ``height``, and its ``log``."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, block, count = (table.column(c)[0].as_py() for c in ("tree", "block", "count"))
        height = min(_height(count), LEVELS)
        log = build_log(table.column("digest").to_pylist(), height)
        return pa.table({"tree": [tree], "block": [block], "count": [count], "leaves": [table.num_rows], "height": [height], "log": [log]})

    blocks = nodes.withColumn("block", F.floor(F.col("index") / BLOCK))
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree long, block long, count long, leaves long, height long, log string")


@dataclass(frozen=True)
class Manifest:
    """``leaves`` numbered within their ``tree``; the logs of all stages, leaves first; and the ``root``.

    The logs of stage ``joined`` and later hold the nodes above the trees' roots.
    """
    leaves: DataFrame
    logs: list[DataFrame]
    joined: int
    root: str | None


def build_manifest(rows: DataFrame, tree_by: str, order: str, leaf: str = "leaf") -> Manifest:
    """Build the trees over ``rows``, whose column ``leaf`` holds their digests.

    ``rows`` are read several times, so pass a written table.  Columns of theirs
    named like those that the manifest or its proofs add are replaced.
    """
    rows = rows.drop(*{"tree", "block", "index", "count", "subroot", "root", "proof"} - {tree_by, order, leaf})
    if rows.isEmpty():
        return Manifest(rows, [], 0, None)
    trees = _numbered(rows.select(tree_by).distinct().withColumn("__all", F.lit(0)), "__all", [tree_by])
    trees = materialize(trees.select(F.col(tree_by).alias("__key"), F.col("index").alias("tree"), F.col("count").alias("trees")), "trees")
    in_tree = lookup_join(rows, trees.drop("trees"), F.col(tree_by).eqNullSafe(F.col("__key"))).drop("__key")
    leaves = _numbered(in_tree, "tree", [order, leaf])
    nodes, logs, joined = leaves.select("tree", "index", "count", F.col(leaf).alias("digest")), [], 0
    while True:
        logs.append(materialize(_logs(nodes), "manifest_log"))
        tops = logs[-1].select("tree", F.col("block").alias("index"), F.ceil(F.col("count") / BLOCK).alias("count"),
                               F.right("log", F.lit(DIGEST)).alias("digest"))
        if tops.where(F.col("count") > 1).isEmpty():
            if joined:
                return Manifest(leaves, logs, joined, tops.first().digest)
            joined = len(logs)
            tops = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                               F.lit(trees.first().trees).alias("count"), "digest")
        nodes = tops


def with_proofs(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf up, the joined digests of the siblings before
    and after the node on each level; either may be empty.
    """
    leaves = manifest.leaves
    if manifest.root is None:
        return leaves.withColumns({"subroot": F.lit(None).cast("string"), "root": F.lit(None).cast("string"),
                                   "proof": F.lit(None).cast("array<string>")})
    above = leaves.sparkSession.createDataFrame([(0, 0, [])], "tree long, block long, above array<string>")

    def expand(batches):
        for batch in batches:
            for r in batch.to_pylist():
                proofs = leaf_proofs(r["log"], r["leaves"], r["height"], r["above"])
                first = r["block"] * BLOCK
                yield pa.RecordBatch.from_pydict({"tree": [r["tree"]] * len(proofs), "block": range(first, first + len(proofs)),
                                                  "above": proofs})

    for stage in reversed(range(1, len(manifest.logs))):
        above = manifest.logs[stage].join(above, ["tree", "block"]).mapInArrow(expand, above.schema)
        if stage == manifest.joined:  # the nodes below are the trees' roots
            above = above.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "above")
    subroots = manifest.logs[manifest.joined - 1].where("block = 0").select("tree", F.right("log", F.lit(DIGEST)).alias("subroot"))
    blocks = manifest.logs[0].join(above, ["tree", "block"]).join(subroots, "tree")

    def prove(table: pa.Table, block: pa.Table) -> pa.Table:
        table, b = table.sort_by("index"), block.to_pylist()[0]
        proofs = leaf_proofs(b["log"], b["leaves"], b["height"], b["above"])
        return (table.drop_columns(["tree", "block", "index", "count"])
                .append_column("subroot", pa.array([b["subroot"]] * len(proofs), pa.string()))
                .append_column("proof", pa.array(proofs, pa.list_(pa.string()))))

    placed = leaves.withColumn("block", F.floor(F.col("index") / BLOCK))
    schema = leaves.drop("tree", "index", "count").schema.add("subroot", "string").add("proof", T.ArrayType(T.StringType()))
    proven = placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)
    return proven.withColumn("root", F.lit(manifest.root))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    levels = F.transform(F.filter(proof, lambda x, i: i % 2 == 0), lambda left, i: F.struct(
        left.alias("left"), F.get(proof, 2 * i + 1).alias("right")))
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
