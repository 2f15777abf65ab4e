"""Approximate maximum inner product search with an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of random-hyperplane hashes. Rows are hashed once, and each tree is
partitioned by prefix into leaves of similar size, which Spark distributes across tasks. A query is
routed only to the leaves under its prefixes, and leaves that no query probes are not shuffled.

A query first descends each tree to the longest prefix that it shares with enough rows. It then
ascends all trees together, in rounds, until a row better than its k-th best would have been found
with the target probability (Aumüller et al., 2019), so the recall guarantee holds on any data. A
query with close neighbours probes one leaf per tree. One with none reaches the root: a full scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from arealens.functions.sql import quote
from arealens.llm.arrays import from_list_array, matrix_to_list_array
from arealens.llm.prefix_trees import (
    HASH_BITS,
    MAX_TREES,
    best_products,
    hash_strings,
    leaf_starts,
    longest_prefixes,
    prefix_ranges,
    batch_by_range,
)
from arealens.runtime.lookups import (
    MAX_JOIN_TASKS,
    join_summary,
    materialize,
    get_table_size,
)
from arealens.runtime.storage import stage
from arealens.runtime.tasks import register_pickle_by_value

_LEAF_KEYS = ["length", "leaf"]
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": "int64", "id": "int64", "score": "double", "depth": "int32"}
)

# A prefix with fewer sampled hashes is not split, because its row count estimate is unreliable.
_MIN_SAMPLE_SIZE = 8
# An intermediate ascent round must be this many bits deeper (and so cheaper) than the target depth.
_MIN_SAVING_BITS = 3

register_pickle_by_value()


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour.

    More ``trees`` let queries stop deeper, but each adds a copy of the rows to the shuffle. The
    descent stops at ``first_rows`` rows per tree. Leaves target ``leaf_rows`` rows, with boundaries
    estimated from at most ``sample_rows`` hashed rows. A task holds up to about two leaves' worth
    of rows and ``block_queries`` queries at a time.
    """

    trees: int = 8
    recall: float = 0.95
    first_rows: int = 128
    leaf_rows: int = 8_192
    block_queries: int = 65_536
    sample_rows: int = 262_144
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.trees <= MAX_TREES and 0 < self.recall <= 1):
            raise ValueError(
                f"A forest takes 1 to {MAX_TREES} trees, and a recall in (0, 1]."
            )


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    The result has ``query_id``, ``rank`` (1-based, ties broken by smaller id), the row's integer id
    and ``score``, the exact inner product in double precision. With ``k`` or fewer candidates, all
    are returned. Only vectors of the same dimension are compared. Rows are dropped if the id is
    null, or if the vector is null, zero or has a null or non-finite component. Duplicate ids keep
    their smallest vector. Other columns are ignored. If either input is empty, so is the result.
    """
    rows, queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (rows, queries)
    )
    forest = LshForest(rows, k, settings)
    queries = stage(
        _hash_vectors(_deduplicate_by_id(queries), _norm(), settings).withColumn(
            "norm", _norm()
        )
    )
    queries = queries.withColumnRenamed("id", "query_id")

    candidates = materialize(forest.descend(queries))
    query_depths = candidates.groupBy("query_id").agg(F.max("depth").alias("depth"))
    queries = queries.join(query_depths, "query_id")
    top_k = materialize(_select_top_k(candidates, k))
    while get_table_size(
        queries := materialize(forest.unfinished(queries, top_k))
    ).rows:
        top_k = materialize(
            _select_top_k(top_k.unionByName(forest.ascend(queries), True), k)
        )
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


class LshForest:
    """An LSH index made of hashed rows staged in shared storage and their leaf boundaries."""

    def __init__(self, rows: DataFrame, k: int, settings: ForestSettings):
        self.k, self.settings = k, settings
        self._radius = rows.agg(F.max(_norm())).first()[0] or 1.0
        # Ties are broken by smaller id, so only the first k + 1 duplicates of a vector can match.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        rows = (
            _deduplicate_by_id(rows)
            .withColumn("copy", duplicate_rank)
            .where(col("copy") <= k + 1)
        )
        rows = stage(_hash_vectors(rows, lit(self._radius), settings))

        n_rows = rows.count()
        self._leaf_depth = (n_rows // settings.leaf_rows).bit_length()
        fraction = min(settings.sample_rows / max(n_rows, 1), 1.0)
        sample = rows.where(pmod(xxhash64("id"), lit(1 << 52)) < fraction * (1 << 52))
        sample = (
            sample.select("strings").limit(settings.sample_rows).toArrow()["strings"]
        )
        capacity = max(fraction * settings.leaf_rows, _MIN_SAMPLE_SIZE)
        self._starts = leaf_starts(from_list_array(sample)[0], settings.trees, capacity)

        entries = rows.select(
            "id", "vector", "length", explode("strings").alias("string")
        )
        self._entries = entries.withColumn("leaf", self._leaf_of(col("string")))
        self._sizes = materialize(
            self._entries.groupBy(_LEAF_KEYS).agg(count("*").alias("rows"))
        )

    def descend(self, queries: DataFrame) -> DataFrame:
        """Return the top candidates under each query's longest prefixes, with the prefix ``depth``.

        Each descent searches a single leaf. Extra rows with a null id carry those leaves' depths.
        """
        widths = np.diff(self._starts, append=self.settings.trees << HASH_BITS)
        depths = HASH_BITS - np.rint(np.log2(widths))
        probes = queries.withColumn("string", explode("strings"))
        leaf_depths = probes.select(
            "query_id", self._leaf_of(col("string"), depths).alias("depth")
        )
        probes = probes.withColumn("leaf", self._leaf_of(col("string")))
        return self._search(probes.drop("strings")).unionByName(
            leaf_depths, allowMissingColumns=True
        )

    def ascend(self, queries: DataFrame) -> DataFrame:
        """Return the top candidates sharing a ``depth``-bit prefix with each query in any tree."""
        # All roots contain the same rows, so search only one tree at depth 0.
        query_hash = expr("explode(if(depth = 0, slice(strings, 1, 1), strings))")
        mask = f"(shiftleft(1L, {HASH_BITS} - depth) - 1)"
        leaf_bounds = (
            self._leaf_of(expr(bound))
            for bound in (f"string & ~{mask}", f"string | {mask}")
        )
        probes = queries.withColumn("string", query_hash).withColumn(
            "leaf", sequence(*leaf_bounds)
        )
        return self._search(probes.withColumn("leaf", explode("leaf")).drop("strings"))

    def unfinished(self, queries: DataFrame, best: DataFrame) -> DataFrame:
        """Return the queries still below the recall target, each with the ``depth`` to search next.

        A query far from its target depth only halves its depth, because better candidates may move
        the target. Such a step covers at least one leaf, since rounds shuffle whole leaves anyway.
        """
        kth_scores = best.where(col("rank") == self.k).select("query_id", "score")
        cosine = coalesce(col("score") / col("norm") / self._radius, lit(-1.0))
        angle = acos(greatest(least(cosine, lit(1 - 1e-12)), lit(-1.0)))
        tree_recall = 1 - (1 - self.settings.recall) ** (1 / self.settings.trees)
        target_depth = coalesce(
            floor(math.log(tree_recall) / log(1 - angle / math.pi)), lit(0)
        )
        # At this depth or shallower, searching every tree reads as many rows as one full scan.
        full_scan_depth = self.settings.trees.bit_length() - 1
        step_depth = f"least(depth DIV 2, {self._leaf_depth})"
        next_depth = f"""CASE
            WHEN {step_depth} >= greatest(goal, {full_scan_depth}) + {_MIN_SAVING_BITS} THEN {step_depth}
            WHEN goal > {full_scan_depth} THEN goal ELSE 0 END"""
        return (
            queries.join(kth_scores, "query_id", "left")
            .withColumn("goal", target_depth)
            .where("goal < depth")
            .withColumn("depth", expr(next_depth).cast("int"))
            .drop("goal", "score")
        )

    def _leaf_of(self, hash_col: Column, values: np.ndarray | None = None) -> Column:
        """Map each hash to its leaf index, or to that leaf's entry in ``values`` if given."""
        starts = self._starts

        def find_leaves(hashes: pa.Array) -> pa.Array:
            leaves = np.searchsorted(starts, hashes.to_numpy(), "right") - 1
            return pa.array(
                (leaves if values is None else values[leaves]).astype(np.int32)
            )

        return arrow_udf(find_leaves, "int")(hash_col)

    def _search(self, probes: DataFrame) -> DataFrame:
        """Cogroup probes with leaves and search them, salting leaves with many rows or probes."""
        settings, k = self.settings, self.k
        split_counts = materialize(
            probes.groupBy(_LEAF_KEYS)
            .count()
            .join(self._sizes, _LEAF_KEYS)
            .selectExpr(
                *_LEAF_KEYS,
                f"int(ceil(rows / {2 * settings.leaf_rows})) AS pieces",
                f"int(ceil(count / {settings.block_queries})) AS blocks",
            )
        )
        entries = join_summary(self._entries, split_counts, _LEAF_KEYS).selectExpr(
            "* EXCEPT (pieces, blocks)",
            "pmod(hash(id), pieces) AS piece",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        probes = join_summary(probes, split_counts, _LEAF_KEYS).selectExpr(
            "* EXCEPT (pieces, blocks)",
            "explode(sequence(0, pieces - 1)) AS piece",
            "pmod(hash(query_id), blocks) AS block",
        )

        def search(leaf: pa.Table, block: pa.Table) -> pa.Table:
            return _search_leaf(leaf, block, k, max(settings.first_rows, k + 1))

        # The search is CPU-bound, so set the partition count to prevent coalescing by data size.
        n_partitions = min(
            split_counts.selectExpr("sum(1L * pieces * blocks)").first()[0] or 1,
            MAX_JOIN_TASKS,
        )
        keys = [*_LEAF_KEYS, "piece", "block"]
        entries, probes = (
            df.repartition(n_partitions, *keys).groupBy(keys)
            for df in (entries, probes)
        )
        return entries.cogroup(probes).applyInArrow(
            search, from_arrow_schema(_CANDIDATE_SCHEMA)
        )


def _search_leaf(leaf: pa.Table, probes: pa.Table, k: int, min_rows: int) -> pa.Table:
    """Return the top candidates in each probe's prefix range, descending if ``depth`` is absent."""
    results = [_CANDIDATE_SCHEMA.empty_table()]
    if len(leaf) and len(probes):
        ids, vectors, sorted_hashes = _to_numpy_arrays(leaf.sort_by("string"), "id")
        query_ids, queries, query_hashes = _to_numpy_arrays(probes, "query_id")
        if "depth" in probes.column_names:
            depths = probes["depth"].to_numpy()
        else:
            depths = longest_prefixes(sorted_hashes, query_hashes, min_rows)
        for batch, rows in batch_by_range(
            *prefix_ranges(sorted_hashes, query_hashes, depths)
        ):
            query_idx, *matches = best_products(
                query_ids[batch], queries[batch], ids[rows], vectors[rows], k
            )
            results.append(
                pa.table(
                    [query_ids[batch[query_idx]], *matches, depths[batch[query_idx]]],
                    schema=_CANDIDATE_SCHEMA,
                )
            )
    return pa.concat_tables(results).combine_chunks()


def _to_numpy_arrays(
    table: pa.Table, id_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = from_list_array(table["vector"])[0].reshape(len(table), -1).astype(float)
    return table[id_col].to_numpy(), vectors, table["string"].to_numpy()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query, with their ``rank``."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.where("id IS NOT NULL").select(
        "query_id", "id", "score", rank.alias("rank")
    )
    return ranked.where(col("rank") <= k).distinct()


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.selectExpr(
        f"bigint({quote(id_col)}) AS id", f"{quote(vector_col)} AS vector"
    )
    # Keeping single precision halves the shuffle size, and tasks upcast it losslessly.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    df = df.where("id IS NOT NULL AND exists(vector, x -> x <> 0)")
    return df.where("forall(vector, x -> abs(x) < double('inf'))")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _norm() -> Column:
    return expr("aggregate(vector, 0D, (norm, x) -> hypot(norm, x))")


def _hash_vectors(df: DataFrame, radius: Column, settings: ForestSettings) -> DataFrame:
    """Return each id, vector, ``length`` and the hashes (``strings``) of vector / ``radius``."""

    def compute_hashes(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        values, offsets = from_list_array(vectors)
        lengths = np.diff(offsets)
        hashes = np.empty((len(vectors), settings.trees), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            points = (
                values[offsets[rows, None] + np.arange(length)]
                / radii.to_numpy()[rows, None]
            )
            hashes[rows] = hash_strings(points, settings.trees, settings.seed)
        return matrix_to_list_array(hashes).cast(pa.list_(pa.int64()))

    hashes = arrow_udf(compute_hashes, "array<long>")("vector", radius)
    return df.select(
        "id", "vector", size("vector").alias("length"), hashes.alias("strings")
    )
