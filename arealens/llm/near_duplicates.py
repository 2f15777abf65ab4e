"""Near-duplicate detection using MinHash LSH, star-graph candidates and exact verification.

Identical shingle sets are deduplicated first. The most central member of each bucket becomes the
hub of a star graph, so a bucket of n sets yields n - 1 candidate pairs. This resolves nearly every
bucket.

Two members can be similar even if neither matches the hub. When a bucket's spokes end up in
different connected components, they are rebucketed by their rarest shingles using exact prefix and
positional filtering (Xiao et al., 2008). This prunes sets that share only boilerplate. The rest go
through more rounds of hub selection until no bucket spans multiple components. No caps are applied.

Texts generated from one template have no rare shingles, so their buckets stay large. Candidate
edges in these later rounds must therefore pass a lossless bitmap filter within the salted join that
generates them. Only matches and near matches are materialized and have their shingle sets shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    row_number,
    when,
)

from arealens.functions.sql import quote
from arealens.llm.components import connected_components
from arealens.llm.minhash import BITMAP_WORDS, MinHash
from arealens.runtime.lookups import (
    join_summary,
    materialize,
    salted_join,
    split_by_candidate_keys,
    get_table_size,
)
from arealens.runtime.storage import stage

# Approximate factor by which the number of hubs per unresolved bucket grows each round.
HUB_GROWTH = 32

# Uniform in [0, 1) and based only on the id, so a set tends to be a hub in all its buckets at once.
_UNIFORM_HASH_SQL = "pmod(xxhash64(id), 4294967296) / 4294967296"
_BITMAP_COLUMNS = [f"bits{word}" for word in range(BITMAP_WORDS)]


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard index of at least ``similarity``.

    Returns one row per input row with the id, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether the id equals ``component_id``). Every match is
    verified against the full shingle sets. Rows with a null id, null text or no words are never
    matched and are always kept. Rows that share an id are each evaluated on their own text.

    Other columns are ignored, and empty input produces empty output. Long texts are not truncated,
    and their sets use eight bytes per shingle.
    """
    texts = docs.select(
        col(quote(id_col)).alias("id"), col(quote(text_col)).alias("text")
    )
    sketches = stage(minhash.with_sketch(texts).drop("text"))
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    exact_groups = sketches.where(is_eligible).groupBy("fingerprint")
    exact_groups = exact_groups.agg(
        F.min("id").alias("original"), count("*").alias("n")
    )
    rows = join_summary(
        sketches, exact_groups.where("n > 1").drop("n"), ["fingerprint"], "left"
    )
    rows = rows.withColumn("original", when(is_eligible, coalesce("original", "id")))

    representatives = rows.where("id = original")
    components = _find_components(
        representatives, texts, minhash, Fraction(str(similarity))
    )
    rows = join_summary(
        rows, components.toDF("original", "component"), ["original"], "left"
    )
    component = coalesce("component", "original", "id")
    return rows.select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. An id with multiple texts keeps all of them if
    it is the minimum id in any of their clusters. Rows with a null id are always kept.
    """
    assignments = find_near_duplicates(docs, minhash, similarity, id_col, text_col)
    flagged_ids = materialize(
        assignments.groupBy(quote(id_col))
        .agg(bool_or("kept").alias("_kept"), count("*").alias("_rows"))
        .where("NOT _kept OR _rows > 1")
    )
    if get_table_size(flagged_ids).fits_broadcast:
        deduped = docs.join(broadcast(flagged_ids), id_col, "left_anti")
    else:
        candidates, non_candidates = split_by_candidate_keys(
            docs, flagged_ids, [id_col]
        )
        deduped = candidates.join(flagged_ids, id_col, "left_anti")
        deduped = deduped.union(non_candidates.select(*map(quote, deduped.columns)))
    deduped = deduped.select(*map(quote, docs.columns))
    if not flagged_ids.where("_kept").isEmpty():
        repeated = join_summary(
            docs, flagged_ids.where("_kept").select(quote(id_col)), [id_col]
        )
        deduped = deduped.union(repeated.dropDuplicates([id_col, text_col]))
    return deduped


def _find_components(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, similarity: Fraction
) -> DataFrame:
    """Return the ``id`` and ``component`` of every set connected to a smaller id."""
    members = _find_shared_buckets(sketches)
    candidates = join_summary(texts, members.select("id").distinct(), ["id"])
    sets = stage(minhash.with_shingles(candidates).drop("text"))

    spokes = members.where("id <> hub").withColumn("reach", col("size"))
    initial_edges = spokes.where(
        _meets_similarity_sql("least(size, hub_size)", "size + hub_size", similarity)
    )
    components = connected_components(_confirm(initial_edges, sets, similarity))
    if not get_table_size(
        unresolved := _find_unresolved_members(spokes, components)
    ).rows:
        return components

    members = _bucket_by_rare_shingles(unresolved, sets, similarity)
    hubs_per_bucket = HUB_GROWTH
    bitmaps = _build_bitmaps(members, sets)
    while get_table_size(members := _find_unresolved_members(members, components)).rows:
        is_hub = f"component <> largest AND {_UNIFORM_HASH_SQL} * outsiders < {hubs_per_bucket}"
        matches = _confirm(
            _build_star_edges(members, bitmaps, is_hub, similarity), sets, similarity
        )
        if get_table_size(matches).rows:
            components = connected_components(components.union(matches))
        members = members.where(f"NOT ({is_hub})")
        hubs_per_bucket = hubs_per_bucket * HUB_GROWTH
    return components


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets containing multiple sets, each with its bucket's ``hub``.

    The hub is the member with the most collisions across all its buckets. Among edited copies this
    is the original, which is more similar to the copies than they are to each other.
    """
    members = sketches.selectExpr(
        "explode(buckets) AS bucket", "id", "n_shingles AS size"
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("_load"))
    bucket_sizes = materialize(bucket_sizes.where("_load > 1"))
    members = materialize(salted_join(members, bucket_sizes, ["bucket"], bucket_sizes))
    hubs = (
        join_summary(
            members, members.groupBy("id").agg(F.sum("_load").alias("met")), ["id"]
        )
        .groupBy("bucket")
        .agg(expr("min(struct(-met, id, size)) AS best"))
        .selectExpr("bucket", "best.id AS hub", "best.size AS hub_size")
    )
    return materialize(
        salted_join(members.drop("_load"), hubs, ["bucket"], bucket_sizes)
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes its ``component``, the bucket's ``largest`` component, and the number of
    members outside that component (``outsiders``). Only those members need to become hubs.
    """
    members = join_summary(
        members.select("bucket", "id", "size", "reach"), components, ["id"], "left"
    )
    members = members.withColumn("component", coalesce("component", "id"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, component)).component AS largest"),
            expr("sum(n) - max(n) AS outsiders"),
        )
    )
    return materialize(
        join_summary(members, bucket_stats.where("outsiders > 0"), ["bucket"])
    )


def _bucket_by_rare_shingles(
    members: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Bucket ``members`` by every shingle that could be the rarest one shared with a match.

    Only shingles that occur in multiple components are considered. A set's ``reach`` in a bucket is
    the number of its remaining shingles from that one onward, ordered by ascending frequency. This
    is an upper bound on its overlap with any set that shares no rarer shingle.
    """
    member_sets = join_summary(
        sets, members.select("id", "size", "component").distinct(), ["id"]
    )
    shingles = member_sets.selectExpr(
        "explode(shingles) AS bucket", "id", "size", "component"
    )
    aggs = (
        "min(component) < max(component) AS shared",
        "count(*) AS n",
        "min(size) AS smallest",
    )
    shared = materialize(
        shingles.groupBy("bucket").agg(*map(expr, aggs)).where("shared")
    )
    bucket_sizes = shared.selectExpr("bucket", "n AS _load")
    frequency_window = Window.partitionBy("id").orderBy(desc("n"), "bucket")
    return materialize(
        salted_join(shingles, shared, ["bucket"], bucket_sizes, spread_by="hash(id)")
        .withColumn("reach", row_number().over(frequency_window))
        .where(
            _meets_similarity_sql(
                "reach", "size + greatest(reach, smallest)", similarity
            )
        )
        .select("bucket", "id", "size", "reach")
    )


def _build_bitmaps(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each member's bitmap as one column per 64-bit word, so comparisons use codegen."""
    word_exprs = (
        f"bitmap[{word}] AS {name}" for word, name in enumerate(_BITMAP_COLUMNS)
    )
    ids = members.select("id").distinct()
    return materialize(join_summary(sets.selectExpr("id", *word_exprs), ids, ["id"]))


def _build_star_edges(
    members: DataFrame, bitmaps: DataFrame, is_hub: str, similarity: Fraction
) -> DataFrame:
    """Build candidate edges from hubs to members of other components, pruned by overlap bounds."""
    loads = members.groupBy("bucket").agg(
        expr(f"count(*) * count_if({is_hub}) AS _load")
    )
    members = members.selectExpr("* EXCEPT (largest, outsiders)", f"{is_hub} AS is_hub")
    members = join_summary(members, bitmaps, ["id"])
    hub_cols = [
        f"{name} AS hub_{name}"
        for name in ("size", "reach", "component", *_BITMAP_COLUMNS)
    ]
    hubs = members.where("is_hub").selectExpr("bucket", "id AS hub", *hub_cols)
    hamming_distance = " + ".join(
        f"bit_count({name} ^ hub_{name})" for name in _BITMAP_COLUMNS
    )
    max_overlap = (
        f"least(reach, hub_reach, (size + hub_size - ({hamming_distance})) DIV 2)"
    )
    return (
        salted_join(members, hubs, ["bucket"], loads, spread_by="hash(id)")
        .where("component <> hub_component AND (hub < id OR NOT is_hub)")
        .where(_meets_similarity_sql(max_overlap, "size + hub_size", similarity))
    )


def _confirm(edges: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return distinct (``id``, ``hub``) edges whose exact Jaccard index meets ``similarity``."""
    edges = materialize(edges.select("id", "hub", "hub_size").distinct())
    if not get_table_size(edges).rows:
        return materialize(edges.drop("hub_size"))
    # Each edge joins a full shingle set to its hub, so measure load in shingles rather than rows.
    loads = materialize(edges.groupBy("hub").agg(F.sum("hub_size").alias("_load")))
    sets = sets.select("id", "shingles")
    hub_sets = join_summary(sets.toDF("hub", "hub_shingles"), loads, ["hub"]).drop(
        "_load"
    )
    pairs = salted_join(
        join_summary(sets, edges, ["id"]),
        hub_sets,
        ["hub"],
        loads,
        spread_by="hash(id)",
    )
    overlap = "size(array_intersect(shingles, hub_shingles))"
    is_similar = _meets_similarity_sql(
        overlap, "size(shingles) + size(hub_shingles)", similarity
    )
    return materialize(pairs.where(is_similar).select("id", "hub"))


def _meets_similarity_sql(overlap: str, total_size: str, similarity: Fraction) -> str:
    """Whether two sets of these summed sizes are similar with this overlap, in whole numbers."""
    numerator, denominator = similarity.as_integer_ratio()
    return f"{denominator + numerator}L * ({overlap}) >= {numerator}L * ({total_size})"
