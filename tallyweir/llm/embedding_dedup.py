"""Exact near-duplicate clustering of embeddings using dual-tree traversal of a cover tree.

The upper tree levels are stored as DataFrames. A node too large for one task is partitioned into
rings of halving radius around sampled centres, and its node pairs are expanded into child pairs.
A pair is pruned if its covering radii rule out every link, and marked as fully linked if they
guarantee that all its vectors link. A tight cluster of any size therefore takes linear time.

The lower levels (:mod:`tallyweir.llm.cover_tree`) are then built for each node that fits in a task,
and each remaining node pair is traversed independently. Tasks return link counts and a spanning
forest, never individual pairs. Pruning relies on clustered data: for uniformly distributed
high-dimensional vectors the radii prune little, and the cost is quadratic in the vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyweir.llm.components import connected_components
from tallyweir.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    Level,
    cosine_to_distance,
    find_similar_pairs,
)
from tallyweir.llm.udfs import limit_arrow_batch_size
from tallyweir.operators.skew import lookup_join
from tallyweir.session import freeze, shuffle_partitions

COSINE_THRESHOLD = 0.93
CELL_SIZE = 2048
MAX_CHILD_CENTRES = 16

TREE_SCHEMA = (
    "node string, ids array<bigint>, weights array<bigint>, points binary, levels array<struct<"
    "centres: array<bigint>, radii: array<double>, children: array<bigint>>>"
)
LINK_STATS_SCHEMA = "vec_id bigint, n_links bigint, reaches bigint"


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    *,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster ``embedding`` vectors per ``label``, linking at cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of similar vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that
    id). Similarities use double precision, and no link is missed. ``cell_size``, the maximum
    number of vectors in one task's tree, affects only performance.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null label. Vectors of different lengths never link. Rows are deduplicated by id, keeping the
    maximum ``(label, embedding)``. Rows with a null id are dropped, and other columns are ignored.
    """
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError("the threshold must be a cosine, and the cell size positive")
    normalised = freeze(_unit_vectors(vectors))
    hash_cols = ["print", "second_print"]
    distinct_vectors = freeze(
        normalised.filter(col("unit").isNotNull())
        .groupBy(*hash_cols)
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("weight"),
            *(first(name).alias(name) for name in ("node", "unit")),
        )
    )
    points, candidate_pairs, fully_linked = _build_upper_levels(
        distinct_vectors.drop(*hash_cols), threshold, cell_size
    )
    link_stats = freeze(
        _traverse(points, candidate_pairs, threshold).union(
            _summarise_fully_linked_pairs(points, fully_linked)
        )
    )
    components = connected_components(link_stats.select("vec_id", "reaches"))
    link_counts = link_stats.groupBy("vec_id").agg(F.sum("n_links").alias("n"))
    assignments = (
        distinct_vectors.join(link_counts, "vec_id", "left")
        .join(components.toDF("vec_id", "component"), "vec_id", "left")
        .select(
            *hash_cols,
            (col("weight") - 1 + coalesce("n", lit(0))).alias("n_links"),
            coalesce("component", "vec_id").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    component_id = coalesce("component", "vec_id")
    return lookup_join(
        normalised.select("vec_id", *hash_cols), assignments, hash_cols, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _norm(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def _distance(left: Column | str, right: Column | str) -> Column:
    return _norm(zip_with(left, right, lambda a, b: a - b))


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return each id's root ``node``, ``unit`` vector (null if invalid) and two hashes of both."""
    row = struct("label", col("embedding").cast("array<double>").alias("unit"))
    is_finite = forall("unit", lambda value: F.abs(value) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & (col("scale") > 0)
    scaled = when(is_valid, transform("unit", lambda value: value / col("scale")))
    root = to_json(struct("label", size("unit").alias("length")))
    return (
        vectors.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
        # Scale by the largest absolute value first to avoid overflow or underflow in the norm.
        .withColumn("scale", greatest(array_max("unit"), -array_min("unit")))
        .withColumn("unit", scaled)
        .withColumn("scale", _norm(col("unit")))
        .withColumn("unit", scaled)
        .select("vec_id", root.alias("node"), "unit")
        .withColumn("print", xxhash64("node", "unit"))
        .withColumn("second_print", xxhash64(lit(1), "node", "unit"))
    )


def _build_upper_levels(
    points: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Partition the points into nodes of at most ``cell_size`` vectors.

    Returns the partitioned points, the candidate node pairs left to traverse, and the fully linked
    node pairs from each level.
    """
    max_distance = cosine_to_distance(threshold)
    nodes = freeze(points.groupBy("node").agg(F.count("*").alias("size")))
    points = points.withColumn("path", array("node"))
    pairs = nodes.select("node", col("node").alias("other_node"))
    fully_linked = []
    for level in count():
        oversized_nodes = nodes.filter(col("size") > cell_size)
        if oversized_nodes.count() == 0:
            break
        points = freeze(_split(points, oversized_nodes, level, max_distance, cell_size))
        nodes = freeze(_summarise_nodes(points))
        child_pairs = freeze(_candidate_child_pairs(pairs, nodes, max_distance))
        pairs = child_pairs.filter(~col("is_settled")).select("node", "other_node")
        fully_linked.append(child_pairs.filter("is_settled"))
    return points, pairs, fully_linked


def _split(
    points: DataFrame,
    oversized_nodes: DataFrame,
    level: int,
    max_distance: float,
    cell_size: int,
) -> DataFrame:
    """Assign each point in ``oversized_nodes`` to a ring around its nearest sampled centre."""
    n_centres = least(ceil(1.5 * col("size") / cell_size), lit(MAX_CHILD_CENTRES))
    sample_hash = xxhash64("vec_id", lit(level))
    centres = (
        lookup_join(
            points, oversized_nodes.select("node", n_centres.alias("wanted")), ["node"]
        )
        .groupBy("node", pmod(sample_hash, "wanted"))
        .agg(min_by(struct("vec_id", "unit"), sample_hash).alias("centre"))
        .groupBy("node")
        .agg(collect_list("centre").alias("centres"))
    )

    def build_sort_key(centre: Column) -> Column:
        # Break ties so that a centre is assigned to itself and every split shrinks the node.
        is_other_point = (centre.vec_id != col("vec_id")).alias("is_foreign")
        distance = _distance(centre.unit, "unit").alias("distance")
        return struct(distance, is_other_point, centre.vec_id.alias("id"))

    min_radius = max(max_distance / 4, DISTANCE_TOLERANCE)
    ring = ceil(log2(greatest(col("nearest.distance") / min_radius, lit(1.0))))
    child = concat("node", lit("/"), "nearest.id", lit("."), ring)
    if "centre_id" not in points.columns:
        # Unit vectors are at most 2 apart, so this radius covers a root for any choice of centre.
        points = points.withColumns({"centre_id": col("vec_id"), "distance": lit(2.0)})
    return (
        lookup_join(points, centres, ["node"], "left")
        .withColumn("nearest", array_min(transform("centres", build_sort_key)))
        .select(
            "vec_id",
            "weight",
            "unit",
            col("node").alias("parent"),
            coalesce(child, "node").alias("node"),
            array_compact(array_append("path", child)).alias("path"),
            coalesce("nearest.id", "centre_id").alias("centre_id"),
            coalesce("nearest.distance", "distance").alias("distance"),
        )
    )


def _summarise_nodes(points: DataFrame) -> DataFrame:
    nodes = points.groupBy("parent", "node").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("vec_id").alias("first_id"),
        F.max("distance").alias("radius"),
        F.min("centre_id").alias("vec_id"),
    )
    centres = points.select("vec_id", col("unit").alias("centre"))
    return nodes.join(centres, "vec_id").drop("vec_id")


def _candidate_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: float
) -> DataFrame:
    """Return child pairs that may contain a link, flagging fully linked pairs as ``is_settled``."""
    other_nodes = nodes.toDF(*(f"other_{name}" for name in nodes.columns))
    margin = col("radius") + col("other_radius") + DISTANCE_TOLERANCE
    return (
        pairs.toDF("parent", "other_parent")
        .join(nodes, "parent")
        .join(other_nodes, "other_parent")
        .filter(
            (col("parent") != col("other_parent")) | (col("node") <= col("other_node"))
        )
        .withColumn("gap", _distance("centre", "other_centre"))
        .filter(col("gap") - margin <= max_distance)
        .select(
            *(
                prefix + name
                for prefix in ("", "other_")
                for name in ("node", "weight", "first_id")
            ),
            (col("gap") + margin <= max_distance).alias("is_settled"),
        )
    )


def _summarise_fully_linked_pairs(
    points: DataFrame, fully_linked: list[DataFrame]
) -> DataFrame:
    """Return ``LINK_STATS_SCHEMA`` rows for node pairs in which every pair of vectors is linked."""
    if not fully_linked:
        return points.select("vec_id", "weight", "vec_id").limit(0)
    pairs = reduce(DataFrame.union, fully_linked)
    is_self_pair = col("node") == col("other_node")
    neighbour_counts = (
        pairs.select(
            "node", "first_id", "other_weight", is_self_pair.cast("int").alias("inner")
        )
        .union(
            pairs.filter(~is_self_pair).select(
                "other_node", "other_first_id", "weight", lit(0)
            )
        )
        .groupBy("node", "first_id")
        .agg(F.sum("other_weight").alias("partners"), F.max("inner").alias("inner"))
    )
    members = points.select("vec_id", "weight", explode("path").alias("node"))
    n_links = col("partners") - col("inner") * col("weight")
    return (
        lookup_join(members, neighbour_counts, ["node"])
        .select("vec_id", n_links, "first_id")
        .union(pairs.select("first_id", lit(0), "other_first_id"))
    )


def _traverse(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Traverse the candidate node pairs and return ``LINK_STATS_SCHEMA`` rows.

    Each node's tree is built once and serialised as a single row for the joins.
    """
    spark = points.sparkSession
    limit_arrow_batch_size(spark)
    trees = freeze(
        points.select("node", "vec_id", "weight", "unit")
        .repartition(shuffle_partitions(spark), "node")
        .groupBy("node")
        .applyInArrow(lambda members: _build_tree(members, threshold), TREE_SCHEMA)
        .select("node", struct("*").alias("tree"))
    )
    return (
        pairs.join(trees.hint("merge"), "node")
        .join(trees.toDF("other_node", "other_tree").hint("merge"), "other_node")
        .select("tree", "other_tree")
        .mapInArrow(partial(_compare_trees, threshold=threshold), LINK_STATS_SCHEMA)
    )


def _build_tree(members: pa.Table, threshold: float) -> pa.Table:
    members = members.sort_by("vec_id")
    points = (
        members["unit"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )
    fields = map(pa.array, zip(*CoverTree.build(points, threshold).levels))
    levels = pa.StructArray.from_arrays(list(fields), Level._fields)
    return pa.table(
        {
            "node": members["node"][:1],
            "ids": [members["vec_id"].to_numpy()],
            "weights": [members["weight"].to_numpy()],
            "points": [points.tobytes()],
            "levels": pa.ListArray.from_arrays([0, len(levels)], levels),
        }
    )


def _deserialise_tree(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    ids = row["ids"].values.to_numpy()
    weights = row["weights"].values.to_numpy()
    points = np.frombuffer(row["points"].as_py()).reshape(len(ids), -1)
    levels = [
        Level(*(level[name].values.to_numpy() for name in Level._fields))
        for level in row["levels"].values
    ]
    return ids, weights, CoverTree(points, levels)


def _compare_trees(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, other_row in zip(batch["tree"], batch["other_tree"]):
            ids, weights, tree = _deserialise_tree(row)
            other_ids, other_weights, other_tree = _deserialise_tree(other_row)
            offset = 0 if row["node"] == other_row["node"] else len(ids)
            ids = np.append(ids, other_ids)
            weights = np.append(weights, other_weights)
            n_links = np.zeros(len(ids), np.int64)
            roots = np.arange(len(ids))
            for left, right in find_similar_pairs(tree, other_tree, threshold):
                is_canonical_pair = left < right + offset
                left = left[is_canonical_pair]
                right = right[is_canonical_pair] + offset
                np.add.at(n_links, left, weights[right])
                np.add.at(n_links, right, weights[left])
                roots = _union_sets(roots, left, right)
            has_links = n_links > 0
            columns = [ids[has_links], n_links[has_links], ids[roots[has_links]]]
            yield pa.record_batch(columns, ["vec_id", "n_links", "reaches"])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked points with union-find. ``roots`` maps each point to its set's minimum index."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
