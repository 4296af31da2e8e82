"""Audit replicas of WARC files with Merkle trees.

The leaves of a file's tree are its records. Records that start in the same offset range are hashed together
in order, as are adjacent ranges on each higher level, up to a single root. Range boundaries are fixed by
offset, so corruption in one range does not affect the hashes of the others. The audit compares the replicas'
roots, then descends level by level into only the nodes that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.joins import null_safe_join
from chronomart.sources.scratch import materialize, materialize_with_metrics

_NODE_KEYS = ["file", "node"]


@dataclass(frozen=True)
class MerkleTrees:
    """The `records` of every replica's files, and the tree nodes for each of the `levels`, lowest first.

    A node has a `replica`, a `file`, its index `node` within the level, and a `digest`. Records and nodes
    store the index of their `parent`. The last level contains each file's root.
    """

    records: DataFrame
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """Return the hex-encoded `root` hash for each `replica` and `file`."""
        return self.levels[-1].select(
            "replica", "file", F.lower(F.hex("digest")).alias("root")
        )


def build_merkle_trees(
    records: DataFrame, range_bytes: int = 2**16, fan_out: int = 16
) -> MerkleTrees:
    """Build a tree per replica and file from `warc.RECORD_SCHEMA` rows, materialized in the shared directory.

    A node with a single child inherits that child's digest, so a file's root does not depend on the height of
    other files' trees. Duplicate rows count once, and a null file name is treated like any other name.
    """
    records = records.select(
        "replica",
        "file",
        "offset",
        "length",
        "digest",
        "is_intact",
        "record_id",
        "target_uri",
    )
    leaves, metrics = materialize_with_metrics(
        records.withColumn("parent", F.expr(f"offset div {range_bytes}")),
        last=F.max("parent"),
    )
    leaf_payload = F.concat(
        F.format_string("record %d ", "offset").cast("binary"), "digest"
    )
    current_level = leaves.withColumns(
        {"node": F.col("offset"), "digest": _sha256(leaf_payload)}
    )
    levels, max_node = [], metrics["last"] or 0
    while True:
        children = F.sort_array(F.collect_set(F.struct("node", "digest"))).getField(
            "digest"
        )
        node_payload = F.aggregate(
            children, F.lit(b"range "), lambda acc, child: F.concat(acc, child)
        )
        digest = F.when(F.size(children) == 1, children[0]).otherwise(
            _sha256(node_payload)
        )
        nodes = current_level.groupBy("replica", "file", "parent").agg(
            digest.alias("digest")
        )
        current_level = materialize(
            nodes.withColumns(
                {"node": F.col("parent"), "parent": F.expr(f"parent div {fan_out}")}
            )
        )
        levels.append(current_level)
        if not max_node:
            return MerkleTrees(leaves, levels)
        max_node //= fan_out


def find_differing_records(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Traverse the trees top-down and return the records in the lowest-level ranges where `replicas` differ."""
    mismatched_nodes = None
    for level in reversed(trees.levels):
        nodes = _filter_by_parents(
            level.where(F.col("replica").isin(*replicas)), mismatched_nodes
        )
        differs = (F.count("*") < len(replicas)) | (F.min("digest") != F.max("digest"))
        compared = nodes.groupBy(*_NODE_KEYS).agg(differs.alias("differs"))
        mismatched_nodes, metrics = materialize_with_metrics(
            compared.where("differs").select(*_NODE_KEYS), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return trees.records.limit(0)
    return _filter_by_parents(
        trees.records.where(F.col("replica").isin(*replicas)), mismatched_nodes
    )


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return one row per inconsistent record and replica, or no rows if the replicas match.

    The reference version of a record is the intact version that the most replicas store at the same offset;
    ties are broken by the order of `replicas`. `problem` is one of:

    - `damaged`: the bytes at `offset` are not a valid record. They get the id of the record expected there.
    - `altered`: the record is valid, but its bytes differ.
    - `moved`: the same record is stored at a different offset.
    - `missing`: the replica lacks a record that at least half of the replicas have, as when a file is lost.
    - `extra`: the replica has a record that fewer than half of the replicas have.

    `repair_from` and `repair_offset` locate a reference copy. Corruption shared by all replicas is not
    reported; check the records' `is_intact` column for that. Unlisted and null replicas are ignored.
    """
    if not replicas or len(set(replicas)) < len(replicas):
        raise ValueError("Name each replica once")
    replica_names = F.array(*map(F.lit, replicas))
    offset_window = Window.partitionBy("file", "offset")
    version = F.struct(
        "offset", "length", "digest", "is_intact", "replica", "target_uri"
    )
    record_versions = (
        find_differing_records(trees, replicas)
        .withColumn(
            "record_id", F.coalesce("record_id", F.min("record_id").over(offset_window))
        )
        .groupBy(
            "file",
            "record_id",
            F.when(F.isnull("record_id"), F.col("offset")).alias("unnamed_at"),
        )
        .agg(F.sort_array(F.collect_set(version)).alias("versions"))
    )

    def build_ranking_key(candidate: Column) -> Column:
        matches = F.filter(
            "versions",
            lambda other: (other.offset == candidate.offset)
            & (other.digest == candidate.digest),
        )
        precedence = -F.array_position(replica_names, candidate.replica)
        return F.struct(
            F.size(matches).alias("votes"),
            precedence.alias("precedence"),
            candidate.alias("version"),
        )

    reference = F.array_max(
        F.transform(F.filter("versions", lambda v: v.is_intact), build_ranking_key)
    ).getField("version")
    replica_versions = F.filter("versions", lambda v: v.replica == F.col("replica"))
    matches_reference = F.exists(
        replica_versions,
        lambda v: (v.offset == F.col("right.offset"))
        & (v.digest == F.col("right.digest")),
    )
    is_expected = F.col("right").isNotNull() & (
        2 * F.size(F.array_distinct("versions.replica")) >= len(replicas)
    )
    problem = (
        F.when(F.isnull("own"), F.when(is_expected, "missing"))
        .when(~F.col("own.is_intact"), "damaged")
        .when(~is_expected, "extra")
        .when(
            ~matches_reference,
            F.when(F.col("own.digest") == F.col("right.digest"), "moved").otherwise(
                "altered"
            ),
        )
    )
    return (
        record_versions.withColumn("right", reference)
        .withColumn("replica", F.explode(replica_names))
        .withColumn("own", F.get(replica_versions, 0))
        .select(
            "file",
            "replica",
            problem.alias("problem"),
            "own.offset",
            "own.length",
            "record_id",
            F.coalesce("right.target_uri", "own.target_uri").alias("target_uri"),
            F.when(is_expected, F.col("right.replica")).alias("repair_from"),
            F.when(is_expected, F.col("right.offset")).alias("repair_offset"),
        )
        .where("problem IS NOT NULL")
    )


def _sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _filter_by_parents(df: DataFrame, parents: DataFrame | None) -> DataFrame:
    """Keep the nodes or records whose parent is in `parents`, or all rows if `parents` is None (the root level)."""
    if parents is None:
        return df
    return null_safe_join(
        df, parents.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi"
    )
