"""Approximate nearest-neighbour search over vectors, without an all-pairs comparison."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import materialize

LEAF_SIZE = 2048
PIVOTS = 48

# Number of nearest-pivot buckets each item is assigned to at the first levels; later ones use one.
# The overlap keeps neighbours on opposite sides of a bucket boundary together.
OVERLAP_FACTORS = (3, 2)

_ITEMS_PER_SHARD = 10_000
_NEAREST_DDL = "nearest array<struct<peer: string, distance: double>>"


def find_nearest_peers(
    items: DataFrame,
    count: int,
    leaf_size: int = LEAF_SIZE,
    pivots: int = PIVOTS,
    overlaps: Sequence[int] = OVERLAP_FACTORS,
) -> DataFrame:
    """Find `count` approximate nearest neighbours per item, or all others if there are fewer.

    `items` must have a string `id` and a `vector`. Returns `id`, `place` (1-based rank), `peer` and
    the exact Euclidean `distance`. Items are partitioned around random pivots until every bucket
    has at most `leaf_size` items, then compared within each bucket. A neighbour that shares no
    bucket with an item may be missed.

    Pivots cannot separate duplicate vectors. Only the first `count` + 1 duplicates can be returned
    as peers, so the rest are excluded from the search and assigned their exact peers directly.
    """
    items = materialize(items)
    search_items = _top_n_per_key(items, ["vector"], ["id"], count + 1)
    # Start with one bucket. Materialise its id so Spark cannot constant-fold it out of the joins.
    search_items = materialize(search_items.selectExpr("id", "vector", "0L AS bucket"))
    candidates = _find_candidate_peers(
        search_items, count, leaf_size, pivots, overlaps
    ).filter("id != peer")
    distances = (
        candidates.repartition("id")
        .groupBy("id", "peer")
        .agg(F.min("distance").alias("distance"))
    )
    nearest_peers = _top_n_per_key(distances, ["id"], ["distance", "peer"], count)

    vector_ids = search_items.groupBy("vector").agg(
        F.expr("sort_array(collect_list(id)) AS twins")
    )
    duplicate_peers = (
        Lookup(vector_ids.filter(f"size(twins) > {count}"), ["vector"])
        .join(items)
        .filter("NOT array_contains(twins, id)")
        .selectExpr("id", f"posexplode(slice(twins, 1, {count})) AS (index, peer)")
        .selectExpr("id", "index + 1 AS place", "peer", "0D AS distance")
    )
    return duplicate_peers.unionByName(nearest_peers)


def _top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list, count: int
) -> DataFrame:
    """Keep the top `count` rows per key. Spark limits them pre-shuffle, so hot keys are safe."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {count}")


def _find_candidate_peers(
    items: DataFrame, count: int, leaf_size: int, pivots: int, overlaps: Sequence[int]
) -> DataFrame:
    """Return candidate peers: the nearest items per leaf bucket and nearest pivots per level."""
    leaves, pivot_candidates = [], []
    for overlap in chain(overlaps, repeat(1)):
        sizes = items.groupBy("bucket").agg(F.count("*").alias("row_count"))
        oversized = Lookup(
            sizes.filter(F.col("row_count") > max(leaf_size, count + 1)), ["bucket"]
        )
        if not oversized.row_count:
            break
        with_sizes = oversized.join(items, "left", key_counts=oversized.table)
        leaves.append(with_sizes.filter("row_count IS NULL").drop("row_count"))
        items_to_split = with_sizes.filter("row_count IS NOT NULL")
        routed = materialize(_route(items_to_split, max(count + 1, overlap), pivots))
        pivot_candidates.append(routed.select("id", "nearest"))
        items = routed.withColumn(
            "pivot", F.explode(F.slice("nearest.peer", 1, overlap))
        ).select("id", "vector", F.xxhash64("bucket", "pivot").alias("bucket"))

    def search_leaf(leaf: pa.Table) -> pa.Table:
        return leaf.select(["id"]).append_column(
            "nearest", _find_k_nearest(leaf, leaf, count + 1)
        )

    leaf_candidates = (
        reduce(DataFrame.unionByName, leaves, items)
        .groupBy("bucket")
        .applyInArrow(search_leaf, f"id string, {_NEAREST_DDL}")
    )
    return reduce(DataFrame.unionByName, pivot_candidates, leaf_candidates).select(
        "id", F.inline("nearest")
    )


def _route(items: DataFrame, count: int, pivots: int) -> DataFrame:
    """Add each item's `count` `nearest` pivots, replicating a bucket's pivots to all its shards."""
    columns = ["id", "vector", "bucket"]
    num_shards = F.ceil(F.col("row_count") / _ITEMS_PER_SHARD)
    item_shard = F.pmod(F.xxhash64("id"), num_shards).alias("shard")
    all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
    pivots_df = _top_n_per_key(
        items, ["bucket"], [F.hash("bucket", "id"), "id"], max(pivots, count + 1)
    )

    def route_shard(table: pa.Table) -> pa.Table:
        pivots = table.filter(table["is_pivot"])
        members = table.filter(pc.invert(table["is_pivot"]))
        return members.select(columns).append_column(
            "nearest", _find_k_nearest(members, pivots, count)
        )

    return (
        items.select(*columns, F.lit(False).alias("is_pivot"), item_shard)
        .union(pivots_df.select(*columns, F.lit(True), all_shards))
        .groupBy("bucket", "shard")
        .applyInArrow(
            route_shard,
            f"id string, vector array<double>, bucket bigint, {_NEAREST_DDL}",
        )
    )


def _find_k_nearest(items: pa.Table, candidates: pa.Table, count: int) -> pa.ListArray:
    """Return each item's `count` nearest `candidates` as (`peer`, `distance`), nearest first."""
    candidates = candidates.sort_by("id")
    vectors = (
        pc.list_flatten(candidates["vector"]).to_numpy().reshape(len(candidates), -1)
    )
    queries = pc.list_flatten(items["vector"]).to_numpy().reshape(-1, vectors.shape[1])
    centre = vectors.mean(axis=0)
    # Squared distances minus a per-row constant, which does not affect the ranking within a row.
    scores = ((vectors - centre) ** 2).sum(axis=1) - 2 * (queries - centre) @ (
        vectors - centre
    ).T
    # Keep twice as many as needed so ties are broken by exact distance and id, not rounding error.
    shortlist_size = min(2 * count, len(candidates))
    shortlist = np.sort(
        np.argpartition(scores, shortlist_size - 1, axis=1)[:, :shortlist_size]
    )
    distances = np.linalg.norm(queries[:, None] - vectors[shortlist], axis=2)
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :count]
    peers, distances = (
        np.take_along_axis(arr, top_k, 1).ravel() for arr in (shortlist, distances)
    )
    entries = pa.table(
        {"peer": candidates["id"].take(peers), "distance": distances}
    ).to_struct_array()
    offsets = np.arange(len(items) + 1) * top_k.shape[1]
    return pa.ListArray.from_arrays(offsets, entries.combine_chunks())
