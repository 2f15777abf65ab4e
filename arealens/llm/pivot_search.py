"""Exact top-k inner product search with a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to it. Keys are bucketed into a bounded
number of cells, each a ring around one pivot, and consecutive cells form shards of bounded size. A
query first searches its home shard. On clustered data, its k-th best score there prunes most cells
by the triangle inequality, and the query is routed only to the shards of the remaining cells.
Unclustered data allows little pruning, so every query block is compared against every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    row_number,
)

from arealens.functions.sql import quote
from arealens.llm.annuli import (
    NO_ID,
    NO_SCORE,
    AnnulusBounds,
    TopKResults,
    Shard,
    can_outrank,
    row_norms,
)
from arealens.llm.arrays import (
    bounded_slices,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from arealens.runtime.lookups import join_summary, materialize, get_table_size
from arealens.runtime.storage import stage
from arealens.runtime.tasks import register_pickle_by_value

N_RINGS = 16

# Approximate limit on the number of entries in a distance or bounds matrix.
_MAX_MATRIX_CELLS = 1 << 20
_LLOYD_ITERATIONS = 5
_SAMPLE_ROWS_PER_PIVOT = 16
_QUERY_SCHEMA = "id long, vector array<long>, to_beat long, last_id long, shard long"
_RESULT_SCHEMA = f"{_QUERY_SCHEMA}, best array<struct<match long, score long>>"

register_pickle_by_value()


@dataclass(frozen=True)
class IndexSettings:
    """Tuning settings that affect search performance but never the results.

    Pivots are fitted on a sample of 16 rows per pivot. The sample, a shard and a query block each
    hold at most about ``block_values`` values, which bounds memory use in the fit and in each task.
    """

    max_pivots: int = 2_048
    block_values: int = 1 << 21


@dataclass(frozen=True)
class IndexMetadata:
    """The index layout: ``pivots``, non-empty ``cells``, and the row ``offsets`` of those cells."""

    pivots: np.ndarray
    cells: AnnulusBounds
    offsets: np.ndarray
    shard_rows: int

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return -(-int(self.offsets[-1]) // self.shard_rows)

    def home_shards(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Pick a shard of each query's highest-scoring pivot, hashing the id to balance load."""
        pivot_ids, first_cells = np.unique(self.cells.pivot, return_index=True)
        pivot_offsets = np.append(self.offsets[first_cells], self.offsets[-1])
        best_pivot = (queries @ self.pivots[pivot_ids].T).argmax(axis=1)
        id_hashes = ids * 0.5 * (5**0.5 - 1) % 1
        return (
            pivot_offsets[best_pivot]
            + (id_hashes * np.diff(pivot_offsets)[best_pivot]).astype(np.int64)
        ) // self.shard_rows

    def open_shards(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a per-query mask of shards with a cell that may outrank the given score and id."""
        bounds = self.cells.bounds(queries, self.pivots)
        is_candidate = can_outrank(
            bounds, self.cells.least_id, scores[:, None], ids[:, None]
        )
        prefix_sums = np.pad(is_candidate.cumsum(axis=1), [(0, 0), (1, 0)])
        shard_starts = np.arange(self.n_shards) * self.shard_rows
        first_cells = np.searchsorted(self.offsets, shard_starts, "right") - 1
        end_cells = np.searchsorted(self.offsets[:-1], shard_starts + self.shard_rows)
        return prefix_sums[:, end_cells] > prefix_sums[:, first_cells]


@dataclass(frozen=True)
class PivotIndex:
    """Indexed ``rows`` in shared storage, each with its ``pivot``, ``distance`` and ``shard``."""

    rows: DataFrame
    directory: Broadcast[IndexMetadata]

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` rows by inner product, excluding rows with its own id.

        The result has ``query_id``, ``rank`` (1-based, ties broken by smaller id), the row's id and
        the exact ``score``, clamped to the int64 range. With fewer than ``k`` candidates, all are
        returned. Queries are validated like rows in :func:`build_index`, except that duplicate ids
        keep only their smallest vector. If either side is empty, so is the result.
        """
        if k < 1:
            raise ValueError("A search asks for at least one row.")
        queries = (
            _select_valid_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.min("vector"))
        )
        home_probes = queries.toDF("id", "vector").mapInArrow(
            partial(_route_to_home_shard, self.directory), _QUERY_SCHEMA
        )
        home_results = materialize(self._answer(home_probes, k))
        fan_out_probes = home_results.drop("best").mapInArrow(
            partial(_fan_out_queries, self.directory), _QUERY_SCHEMA
        )
        candidates = home_results.union(self._answer(fan_out_probes, k)).select(
            "id", inline("best")
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy(desc("score"), "match")
        )
        ranked = candidates.select("id", rank.alias("rank"), "match", "score").where(
            col("rank") <= k
        )
        return ranked.toDF("query_id", "rank", id_col, "score")

    def _answer(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each probed shard, replicating hot shards once per query block."""
        probes = materialize(probes)
        n_blocks = ceil(count("*") / self.directory.value.shard_rows).alias("blocks")
        block_counts = materialize(probes.groupBy("shard").agg(n_blocks))
        rows = join_summary(self.rows, block_counts, ["shard"]).selectExpr(
            "* EXCEPT (blocks)", "explode(sequence(0L, blocks - 1)) AS block"
        )
        queries = join_summary(probes, block_counts, ["shard"]).selectExpr(
            "* EXCEPT (blocks)", "pmod(xxhash64(id), blocks) AS block"
        )
        # The search is CPU-bound, so set the partition count to prevent coalescing by data size.
        n_groups = (
            get_table_size(block_counts).rows
            + get_table_size(probes).rows // self.directory.value.shard_rows
        )
        n_partitions = 2 * n_groups + 1
        keys = ("shard", "block")
        rows, queries = (
            df.repartition(n_partitions, *keys).groupBy(*keys) for df in (rows, queries)
        )
        search = partial(_search_shard, self.directory, k)
        return rows.cogroup(queries).applyInArrow(
            lambda left, right: search(left, right), _RESULT_SCHEMA
        )


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""
    element_expr = (
        f"IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return expr(f"transform({quote(vector_col)}, x -> {element_expr})")


def build_index(
    rows: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PivotIndex:
    """Index every vector of whole numbers, such as :func:`quantized` gives, for many searches.

    A row without an id, or whose vector is null or holds a null, takes no part. Zero and empty
    vectors do, and a shorter vector counts as filled up with zeros. A repeated row is a candidate
    as often as it occurs. Other columns are ignored.
    """
    rows = _select_valid_vectors(rows, id_col, vector_col)
    spark = rows.sparkSession
    n_rows, dim = rows.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
    block_rows = max(settings.block_values // max(dim, 16), 1)
    n_pivots = min(math.isqrt(n_rows) + 1, settings.max_pivots)
    sample = _sample_vectors(
        rows, n_rows, min(n_pivots * _SAMPLE_ROWS_PER_PIVOT, block_rows)
    )
    pivots, radii = _fit_pivots(_to_matrix(sample, dim).astype(float), n_pivots)

    def add_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max(pivots.shape)):
            pivot, distance = _nearest(
                _to_matrix(batch["vector"], dim).astype(float), pivots
            )
            keys = {
                "pivot": pivot,
                "ring": np.searchsorted(radii, distance),
                "distance": distance,
            }
            yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | keys)

    schema = "id long, vector array<long>, pivot long, ring long, distance double"
    keyed = stage(
        rows.mapInArrow(add_index_keys, schema).selectExpr(
            "*",
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm",
            "xxhash64(id, monotonically_increasing_id()) AS draw",
        )
    )
    agg_exprs = "min(distance)", "max(distance)", "max(norm)", "min(id)", "count(*)"
    bound_cols = [field.name for field in fields(AnnulusBounds)]
    cells = (
        keyed.groupBy("ring", "pivot")
        .agg(*map(expr, agg_exprs))
        .toDF("ring", *bound_cols, "n")
    )
    cells = cells.toArrow().sort_by([("pivot", "ascending"), ("ring", "ascending")])
    *cell_stats, sizes = (cells[name].to_numpy() for name in (*bound_cols, "n"))
    offsets = lengths_to_offsets(sizes)
    metadata = IndexMetadata(pivots, AnnulusBounds(*cell_stats), offsets, block_rows)

    # Give each row a random position within its cell to spread skewed cells across shards.
    cell_offsets = cells.select(["pivot", "ring", "n"]).append_column(
        "first", [offsets[:-1]]
    )
    sharded = keyed.join(
        broadcast(spark.createDataFrame(cell_offsets)), ["pivot", "ring"]
    ).selectExpr(
        "id",
        "vector",
        "pivot",
        "distance",
        f"(first + pmod(draw, n)) DIV {block_rows} AS shard",
    )
    return PivotIndex(sharded, spark.sparkContext.broadcast(metadata))


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.selectExpr(
        f"bigint({quote(id_col)}) AS id", f"{quote(vector_col)} AS vector"
    )
    if not rows.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(f"{vector_col} must hold whole numbers. Use quantized().")
    # explode() blocks predicate pushdown, which would evaluate a derived vector column twice.
    rows = rows.selectExpr(
        "id", "explode(array(cast(vector AS array<long>))) AS vector"
    )
    return rows.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _sample_vectors(rows: DataFrame, n_rows: int, sample_size: int) -> pa.ChunkedArray:
    """Sample at most ``sample_size`` vectors, using a loose hash prefilter to avoid a full sort."""
    hashed = rows.selectExpr(
        "vector", "pmod(xxhash64(id), 1000000000000000) / 1e15 AS lot"
    )
    sample = (
        hashed.where(col("lot") < (2 * sample_size + 100) / max(n_rows, 1))
        .orderBy("lot")
        .limit(sample_size)
    )
    return sample.toArrow()["vector"]


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return pivots fitted by a few k-means iterations, and ring radii from distance quantiles."""
    if not len(sample):
        sample = np.zeros((1, sample.shape[1]))
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    blocks = np.array_split(sample, len(sample) * n_pivots // _MAX_MATRIX_CELLS + 1)
    for _ in range(_LLOYD_ITERATIONS):
        nearest, distances = map(
            np.concatenate, zip(*(_nearest(x, pivots) for x in blocks))
        )
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))
        np.add.at(sums, nearest, sample)
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots, np.quantile(distances, np.arange(1, N_RINGS) / N_RINGS)


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearest = (vectors @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
    return nearest, row_norms(vectors - pivots[nearest])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dim`` columns."""
    values, offsets = from_list_array(vectors)
    sizes = np.diff(offsets).clip(max=dim)
    matrix = np.zeros((len(sizes), dim), np.int64)
    matrix[np.arange(dim) < sizes[:, None]] = values[concat_ranges(offsets[:-1], sizes)]
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    batch_size = _MAX_MATRIX_CELLS // max(cells_per_row, 1) + 1
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _route_to_home_shard(
    shared: Broadcast[IndexMetadata], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    metadata = shared.value
    for batch in _split_batches(batches, max(metadata.pivots.shape)):
        if metadata.n_shards:
            queries = _to_matrix(batch["vector"], metadata.pivots.shape[1])
            probe_columns = {
                "to_beat": np.full(len(batch), NO_SCORE),
                "last_id": np.full(len(batch), NO_ID),
                "shard": metadata.home_shards(batch["id"].to_numpy(), queries),
            }
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"]} | probe_columns
            )


def _fan_out_queries(
    shared: Broadcast[IndexMetadata], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every shard its bounds cannot prune, excluding its home shard."""
    metadata = shared.value
    dim = metadata.pivots.shape[1]
    for batch in _split_batches(
        batches, max(len(metadata.offsets), metadata.n_shards, dim)
    ):
        kth_scores, kth_ids, home_shards = (
            batch[name].to_numpy() for name in ("to_beat", "last_id", "shard")
        )
        is_candidate = metadata.open_shards(
            _to_matrix(batch["vector"], dim), kth_scores, kth_ids
        )
        is_candidate[np.arange(len(batch)), home_shards] = False
        query_idx, shard_ids = np.nonzero(is_candidate)
        for part in bounded_slices(np.full(len(query_idx), dim), _MAX_MATRIX_CELLS):
            yield batch.drop_columns("shard").take(query_idx[part]).append_column(
                "shard", shard_ids[part]
            )


def _search_shard(
    shared: Broadcast[IndexMetadata], k: int, rows: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's ``best`` matches above its top-k threshold, and the updated threshold."""
    pivots = shared.value.pivots
    ids, pivot, distance = (
        rows[name].to_numpy() for name in ("id", "pivot", "distance")
    )
    shard = Shard(ids, _to_matrix(rows["vector"], pivots.shape[1]), pivot, distance)
    batch_size = _MAX_MATRIX_CELLS // max(len(shard.annuli.pivot), k, 256) + 1
    results = []
    for start in range(0, max(len(block), 1), batch_size):
        batch = block[start : start + batch_size]
        query_ids, kth_scores, kth_ids = (
            batch[name].to_numpy() for name in ("id", "to_beat", "last_id")
        )
        top_k = TopKResults(kth_scores, kth_ids, k)
        shard.search(
            query_ids, _to_matrix(batch["vector"], pivots.shape[1]), pivots, top_k
        )
        is_match = np.arange(k) < top_k.found[:, None]
        matches = pa.record_batch(
            {"match": top_k.ids[is_match], "score": top_k.scores[is_match]}
        )
        matches = matches.to_struct_array()
        columns = {
            "id": query_ids,
            "vector": batch["vector"],
            "to_beat": top_k.scores[:, -1],
            "last_id": top_k.ids[:, -1],
            "shard": batch["shard"],
            "best": to_list_array(matches, lengths_to_offsets(top_k.found)).cast(
                pa.list_(matches.type)
            ),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)
