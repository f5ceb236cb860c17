"""Fixity audit of two replicas of a WARC archive using Merkle trees.

Every record is hashed as stored. A leaf hashes, in order, the records that start in one offset range, and a parent
hashes its children. Leaves are bucketed by offset rather than record number, so corruption that destroys a record
boundary does not affect other branches. The audit compares the roots of each file and descends only where hashes
differ, so intact files and ranges are never compared record by record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from undertone.llm.warc import scan_warc
from undertone.sources.scratch import materialize

LEAF_BYTES = 256 << 10
FANOUT = 64

# Number of levels below the root. With the defaults, the root of a 1 GiB file has 64 children.
LEVELS = 2

NODE_KEYS = ["file", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file. The tables can be saved to audit an archive against an earlier snapshot."""

    extents: DataFrame
    # ``(file, node, parent, digest)`` from the leaves up; the last level holds the roots.
    levels: list[DataFrame]


def build_forest(
    extents: DataFrame, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT
) -> MerkleForest:
    """Build Merkle trees from the output of ``scan_warc``. Only forests of the same shape can be compared."""
    extents = materialize(
        extents.withColumns(
            {"node": col("offset"), "parent": _integer_divide("offset", leaf_bytes)}
        )
    )
    levels = []
    for parent in [*[_integer_divide("node", fanout)] * (LEVELS - 1), lit(0), lit(0)]:
        children = levels[-1] if levels else extents
        sorted_children = sort_array(collect_list(struct("node", "digest")))
        entries = transform(
            sorted_children,
            lambda child: concat_ws(":", child["node"], F.hex(child["digest"])),
        )
        digest = unhex(sha2(concat_ws(" ", lit(len(levels)), entries), 256))
        nodes = (
            children.groupBy("file", "parent")
            .agg(digest.alias("digest"))
            .withColumnRenamed("parent", "node")
        )
        levels.append(materialize(nodes.withColumn("parent", parent.cast("bigint"))))
    return MerkleForest(extents, levels)


def find_mismatched_nodes(
    primary: MerkleForest, replica: MerkleForest
) -> list[DataFrame]:
    """Return ``(file, node)`` for nodes that differ or are missing on one side, per level from the roots down."""
    mismatches = []
    for left, right in zip(
        reversed(primary.levels), reversed(replica.levels), strict=True
    ):
        if mismatches:
            left = _select_children(left, mismatches[-1])
            right = _select_children(right, mismatches[-1])
        mismatches.append(materialize(_diff_digests(left, right).select(*NODE_KEYS)))
    return mismatches


def locate_corruption(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return ``(file, offset, length, finding, side, record_id, uri)`` for each offset where the replicas differ.

    ``side`` is the affected copy: ``primary``, ``replica`` or ``both``. ``finding`` is one of:

    - ``corrupt``: that side has ``length`` corrupt bytes at this offset.
    - ``missing``: that side has no record here, because its file is absent, truncated, shifted, or corrupt across
      this offset.
    - ``altered``: both records are valid but differ. The faulty side cannot be determined, so ``side`` is null.

    Record ids and URIs come from the side that is still readable. Identical replicas produce no rows, even if both
    have the same corruption; check ``intact`` in the extents to detect that case.
    """
    leaves = find_mismatched_nodes(primary, replica)[-1]
    diffs = _diff_digests(
        _select_children(primary.extents, leaves),
        _select_children(replica.extents, leaves),
    )
    left, right = col("ours"), col("theirs")
    cases = [
        (
            ~left.intact & ~right.intact,
            "corrupt",
            "both",
            greatest(left.length, right.length),
        ),
        (~left.intact, "corrupt", "primary", left.length),
        (~right.intact, "corrupt", "replica", right.length),
        (left.isNull(), "missing", "primary", right.length),
        (right.isNull(), "missing", "replica", left.length),
        (lit(True), "altered", None, left.length),
    ]
    case_exprs = [
        when(
            condition,
            struct(
                length.alias("length"),
                lit(finding).alias("finding"),
                lit(side).alias("side"),
            ),
        )
        for condition, finding, side, length in cases
    ]
    id_columns = [
        coalesce(left[name], right[name]).alias(name) for name in ("record_id", "uri")
    ]
    classified = diffs.withColumn("verdict", coalesce(*case_exprs))
    return classified.select(
        "file", col("node").alias("offset"), "verdict.*", *id_columns
    )


def audit_replicas(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Scan two WARC directories once each and run ``locate_corruption``. Two empty directories produce no rows."""
    return locate_corruption(
        *(build_forest(scan_warc(spark, folder)) for folder in (primary, replica))
    )


def _integer_divide(column_name: str, divisor: int) -> Column:
    return expr(f"{column_name} DIV {divisor}")


def _select_children(level: DataFrame, parents: DataFrame) -> DataFrame:
    return level.join(
        parents.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi"
    )


def _diff_digests(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(file, node, ours, theirs)`` where the digests differ; a side is null if it lacks the node."""
    left = left.select(*NODE_KEYS, struct("*").alias("ours"))
    right = right.select(*NODE_KEYS, struct("*").alias("theirs"))
    return left.join(right, NODE_KEYS, "full").filter(
        "NOT ours.digest <=> theirs.digest"
    )
