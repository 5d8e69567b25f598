"""A Merkle manifest of a dataset, with a proof for every record.

A record's leaf is the SHA-256 of its fields.  The leaves of one group, in order,
form a tree: every two neighbours become the hash of both, and a last one left
over becomes its own hash, until one node remains.  The groups' roots form one
more tree, whose root stands for the whole dataset.

Trees grow by streaming appends.  A task appends the leaves of one aligned block
and keeps the open subtrees, each with the partial witnesses of its leaves.  When
a subtree's sibling is complete, both are joined and every witness gains a step.
The roots of all blocks are then appended to the next tree in the same way, and
their witnesses extend those of the leaves below them.  A task never holds more
than a block, and each further pass has 4096 times fewer rows.

A witness step is the text that was hashed with ``*`` in the place of the node's
own digest, so ``*`` alone is a node without a sibling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.common import staged
from hackney.operators.positions import dense_row_ids

RECORD_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12
BLOCK = 1 << BLOCK_LEVELS
OWN = "*"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field's UTF-8 length, ``:`` and value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(witness: Column) -> Column:
    """The digests of a witness, from the leaf's sibling up to the root's child, as one text."""
    return F.replace(F.array_join(witness, ""), F.lit(OWN), F.lit(""))


class OpenSubtrees:
    """The complete subtrees of the nodes appended so far, from left to right.

    Each is ``(height, root, witnesses)`` with one witness per appended node.
    """

    def __init__(self) -> None:
        self._open: list[tuple[int, str, list[list[str]]]] = []

    def append(self, digest: str) -> None:
        self._push((0, digest, [[]]))

    def close(self, least_height: int = 0) -> tuple[str, list[list[str]]]:
        """Join all subtrees into one of at least ``least_height``: its root and witnesses."""
        while len(self._open) > 1 or self._open[0][0] < least_height:
            height, root, witnesses = self._open.pop()
            for witness in witnesses:
                witness.append(OWN)
            self._push((height + 1, _sha256(root), witnesses))
        _, root, witnesses = self._open.pop()
        return root, witnesses

    def _push(self, subtree: tuple[int, str, list[list[str]]]) -> None:
        height, root, witnesses = subtree
        while self._open and self._open[-1][0] == height:
            _, left, earlier = self._open.pop()
            for witness in earlier:
                witness.append(OWN + root)
            for witness in witnesses:
                witness.append(left + OWN)
            height, root, witnesses = height + 1, _sha256(left + root), earlier + witnesses
        self._open.append((height, root, witnesses))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _append_block(nodes: pa.Table) -> pa.Table:
    """Append the nodes of one block of one tree; add their witnesses and the block's root."""
    nodes = nodes.sort_by("position")
    subtrees = OpenSubtrees()
    for digest in nodes["digest"].to_pylist():
        subtrees.append(digest)
    # The blocks of a larger tree must meet at the same height.
    root, witnesses = subtrees.close(BLOCK_LEVELS if nodes["size"][0].as_py() > BLOCK else 0)
    return pa.table({
        "tree": nodes["tree"],
        "position": nodes["position"],
        "size": nodes["size"],
        "witness": pa.array(witnesses, pa.list_(pa.string())),
        "root": pa.array([root] * len(nodes), pa.string()),
    })


def witnesses(nodes: DataFrame) -> DataFrame:
    """Witness and root for every node of any number of trees.

    ``nodes`` has ``tree``, ``size`` (nodes in that tree), ``position`` (from 0,
    without gaps) and ``digest``.  Returns ``tree``, ``position``, ``witness`` and ``root``.
    """
    block = F.floor(F.col("position") / BLOCK)
    rows = staged(
        nodes.select("tree", "size", "position", "digest")
        .groupBy("tree", block)
        .applyInArrow(
            _append_block, "tree long, position long, size long, witness array<string>, root string"
        ),
        "merkle-blocks",
    )
    large = rows.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return rows.select("tree", "position", "witness", "root")
    tops = witnesses(
        large.where(F.col("position") % BLOCK == 0).select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), block.alias("position"),
            F.col("root").alias("digest"),
        )
    ).select("tree", F.col("position").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return (
        rows.withColumn("block", block)
        .join(tops, ["tree", "block"], "left")
        .select(
            "tree", "position",
            F.concat("witness", F.coalesce("above", F.array().cast("array<string>"))).alias("witness"),
            F.coalesce("top", "root").alias("root"),
        )
    )


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    group: str = "lang",
    order: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Leaf, roots and witness of every record.

    Returns ``doc_id`` (the ``order`` column), the ``keep`` columns, ``leaf``, ``subroot``
    (of the record's group), ``root`` (of the dataset) and ``witness``, which leads from
    the leaf to ``root``.

    Groups are ordered by their value, null first, and the records of a group by
    ``order``, null first; records that share it follow by their leaf.  Repeated rows
    are leaves of their own.  Null fields differ from empty ones.  Columns not named
    here are ignored; an empty table gives no rows.
    """
    leaves = staged(
        docs.select(
            F.col(group).alias("_group"), F.col(order).alias("_order"),
            leaf_digest(*[F.col(name) for name in fields]).alias("_leaf"),
            F.struct(*[F.col(name) for name in (order, *keep)]).alias("_kept"),
        ),
        "merkle-leaves",
    )
    numbered = staged(dense_row_ids(leaves, ["_group", "_order", "_leaf"], "_row"), "merkle-rows")
    groups = numbered.groupBy("_group").agg(F.min("_row").alias("_first"), F.count("*").alias("size"))
    trees = staged(dense_row_ids(groups, ["_group"], "tree"), "merkle-trees")
    placed = numbered.join(trees, numbered["_group"].eqNullSafe(trees["_group"])).select(
        "tree", "size", (F.col("_row") - F.col("_first")).alias("position"),
        F.col("_leaf").alias("digest"), "_kept",
    )
    proved = staged(witnesses(placed), "merkle-witnesses")
    subroots = proved.where("position = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"),
        F.col("tree").alias("position"), F.col("root").alias("digest"),
    )
    tops = witnesses(subroots).select(
        F.col("position").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top")
    )
    return (
        placed.join(proved, ["tree", "position"])
        .join(tops, "tree")
        .select(
            "_kept.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
            F.col("top").alias("root"), F.concat("witness", "above").alias("witness"),
        )
    )
