"""Cluster near-duplicate documents transitively by the similarity of their bags of word shingles.

1. Identical texts collapse into one node, and each node gets the LSH band keys of its BagMinHash signature.
2. Each bucket's pivot is its most central node, the one with the largest total bucket size. For a set of edited
   copies, this is the original. All buckets with the same pivot form a candidate group.
3. Each group is split into tiles of bounded size, with the pivot replicated to every tile. A task verifies the exact
   multiset overlap within a tile and returns a spanning forest instead of all pairs. A text is first compared only
   in the group of its most central pivot, then in any of its groups that still contain multiple clusters.
4. If a multi-tile group still contains multiple clusters, an exact similarity bound prunes the members that cannot
   match another cluster. Remaining members outside the largest cluster are compared with all others, again in tiles.

No candidate is skipped, and the work stays linear for any number of copies, templated texts and their near misses.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.names import quote_identifier
from panelcast.llm.bag_minhash import (
    Bags,
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from panelcast.llm.batches import map_batches
from panelcast.llm.columns import text_digest, to_valid_utf8, unpack_row, pack_row
from panelcast.llm.components import connected_components
from panelcast.llm.scratch import materialize_compactly
from panelcast.operators.joins import join_null_safe, semi_join
from panelcast.workspace import (
    materialize,
    make_scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
)

# Minimum number of bytes a text counts toward a tile's size. This also bounds the number of texts per tile.
MIN_LOAD = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH search settings for near-duplicate detection.

    A pair with similarity s is a candidate with probability ``1 - (1 - s ** band_rows) ** bands``. The defaults
    miss 6 in 100,000 pairs at exactly the threshold, and fewer than one in a million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    tile_bytes: int = 1 << 20


DEFAULT_SIMILARITY = SimilaritySettings()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ``doc_id`` in its near-duplicate cluster.

    Two texts are linked if the weighted Jaccard similarity of their shingle counts meets the threshold, ignoring case
    and whitespace. A text shorter than a shingle matches only texts with the same words. Null, empty and blank texts
    form one cluster. Clustering is based on text, not ids: every row is returned, including duplicates, and a cluster
    with only null ids has a null ``class_id``. Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_clusters(docs, similarity)
    cluster_ids = assignments.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return join_null_safe(assignments, cluster_ids, ["root"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unmodified row per cluster, choosing the smallest ``doc_id`` (nulls last, ties broken by content)."""
    id_order = (isnull("doc_id"), "doc_id")
    canonical_node = min_by("node", struct(*id_order, "node")).alias("node")
    canonical_nodes = (
        _assign_clusters(docs, similarity).groupBy("root").agg(canonical_node)
    )
    tiebreaker = struct(
        *(quote_identifier(name) for name in docs.columns if name != "text")
    ).cast("string")
    rows = docs.select(
        pack_row(docs),
        text_digest("text").alias("node"),
        struct(*id_order, tiebreaker).alias("rank"),
    )
    first_rows = rows.groupBy("node").agg(min_by("row", "rank").alias("row"))
    return unpack_row(
        first_rows.join(canonical_nodes, "node", "left_semi").select("row")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``doc_id``, text digest (``node``) and cluster representative (``root``)."""
    path = make_scratch_path(docs.sparkSession)
    with scratch_scope(), eager_shuffle_cleanup(docs.sparkSession):
        return materialize(_find_clusters(docs, similarity), path)


def _find_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    rows = docs.select(
        "doc_id", text_digest("text").alias("node"), to_valid_utf8("text").alias("text")
    )
    # Candidate generation shuffles 64-bit keys. A hash collision only causes an unnecessary comparison.
    rows = rows.withColumns(
        {"key": xxhash64("node"), "load": _estimate_load(col("text"), similarity)}
    )
    banded = materialize(_with_bands(rows, similarity).drop("text"))
    members = _build_candidate_groups(banded)
    n_members, load = members.selectExpr("count(*)", "coalesce(sum(load), 0)").first()
    # The candidate set grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting all texts.
    candidates = (
        rows.join(members.hint("shuffle_hash"), "key", "left_semi")
        .select("node", "text")
        .distinct()
    )
    texts = materialize_compactly(
        candidates.withColumn("key", xxhash64("node")), n_members, load
    )
    return _with_root(
        banded.select("doc_id", "node"),
        _find_cluster_roots(members, texts, similarity, n_members, load),
    )


def _find_cluster_roots(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    n_members: int,
    load: int,
) -> DataFrame:
    """Return the ``root`` of every linked ``node``. Each pass verifies only the candidates that remain unresolved."""

    def find_unresolved(candidates: DataFrame, roots: DataFrame) -> DataFrame:
        labeled = candidates.drop("node", "root", "tiles").join(
            _with_root(texts.select("key", "node"), roots), "key"
        )
        return materialize_compactly(_filter_multi_cluster_groups(labeled), n_members)

    def update_roots(
        roots: DataFrame, tiled: DataFrame, node_texts: DataFrame
    ) -> DataFrame:
        edges = _verified_links(
            tiled.join(node_texts.select("node", "text"), "node"), similarity
        )
        return connected_components(roots.union(edges), n_members)

    tiled = (
        _build_pivot_tiles(members.filter("nearest"), similarity)
        .join(texts, "key")
        .withColumn("root", col("node"))
    )
    roots = connected_components(_verified_links(tiled, similarity), n_members)

    members = find_unresolved(members, roots)
    deferred = members.filter("NOT nearest")
    if deferred.count():
        roots = update_roots(
            roots,
            _build_pivot_tiles(semi_join(members, deferred, "pivot"), similarity),
            texts,
        )

    multi_tile_members = _with_tile_count(members, similarity).filter("tiles > 1")
    if not multi_tile_members.count():
        return roots
    members = find_unresolved(multi_tile_members, roots)
    unresolved_texts = materialize_compactly(
        texts.join(members.select("node", "root").distinct(), "node"), n_members, load
    )
    remaining = materialize_compactly(
        _prune_by_similarity_bound(members, unresolved_texts, similarity, n_members),
        n_members,
    )
    return update_roots(
        roots, _build_cross_cluster_tiles(remaining, similarity), unresolved_texts
    )


def _estimate_load(text: Column, similarity: SimilaritySettings) -> Column:
    """Estimate a text's size in a tile. Texts cannot be split, so the size is capped to let any two share a tile."""
    return greatest(
        least(octet_length(text), lit(similarity.tile_bytes // 2)), lit(MIN_LOAD)
    )


def _with_bands(rows: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_bands(texts: pa.Array) -> list[pa.Array]:
        signatures = compute_signatures(
            build_shingle_bags(texts, similarity.shingle_words),
            similarity.bands * similarity.band_rows,
        )
        keys = compute_band_keys(signatures, similarity.bands)
        return [
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * similarity.bands, keys.ravel()
            )
        ]

    return map_batches(rows, col("text"), compute_bands, "bands ARRAY<BIGINT>")


def _build_candidate_groups(banded: DataFrame) -> DataFrame:
    """Return each ``pivot`` with the ``key`` and ``load`` of its members. A member has at most one pivot per band.

    ``nearest`` is true for the pivot itself and for members whose most central pivot it is.
    """
    n_texts = banded.count()
    band = explode("bands").alias("band")
    entries = banded.drop("doc_id").distinct().select("key", "load", band)
    bucket_sizes = (
        entries.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    )
    buckets_by_key = join_null_safe(entries, bucket_sizes, ["band"], "inner").groupBy(
        "key", "load"
    )
    candidates = buckets_by_key.agg(
        F.sum("size").alias("company"), collect_list("band").alias("bands")
    )
    entries = materialize_compactly(candidates, n_texts).select(
        "key", "load", "company", band
    )
    bucket_pivots = entries.groupBy("band").agg(
        F.max(struct("company", "key")).alias("centre")
    )
    pivots_by_key = join_null_safe(entries, bucket_pivots, ["band"], "inner").groupBy(
        "key", "load"
    )
    ranked = pivots_by_key.agg(
        sort_array(collect_set("centre"), asc=False)["key"].alias("pivots")
    )
    members = ranked.select("key", "load", posexplode("pivots").alias("place", "pivot"))
    is_nearest = (col("place") == 0) | (col("pivot") == col("key"))
    return materialize_compactly(
        members.select("pivot", "key", "load", is_nearest.alias("nearest")), n_texts
    )


def _with_tile_count(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    tile_counts = members.groupBy("pivot").agg(
        ceil(F.sum("load") / similarity.tile_bytes).alias("tiles")
    )
    return join_null_safe(members, tile_counts, ["pivot"])


def _build_pivot_tiles(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each member to one tile of its candidate group, and replicate the pivot to every tile."""
    member_tile = array(pmod("key", "tiles"))
    tile_ids = when(col("key") == col("pivot"), _index_range(col("tiles"))).otherwise(
        member_tile
    )
    return _with_tile_count(members, similarity).withColumn("tile", explode(tile_ids))


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that contain more than one distinct ``root``."""
    mixed_groups = (
        members.groupBy("pivot")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return join_null_safe(members, mixed_groups.select("pivot"), ["pivot"], "left_semi")


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest cluster with every other group member."""
    cluster_loads = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    layout = cluster_loads.groupBy("pivot").agg(
        max_by("root", struct("load", "root")).alias("largest"),
        ceil((F.sum("load") - F.max("load")) / similarity.tile_bytes).alias("outer"),
        ceil(F.max("load") / similarity.tile_bytes).alias("inner"),
    )
    members = join_null_safe(members, layout.filter("outer > 0"), ["pivot"], "inner")
    in_largest = col("root") == col("largest")
    n_outer = col("outer")
    n_inner = col("inner")
    block = when(in_largest, n_outer + pmod("key", n_inner)).otherwise(
        pmod("key", n_outer)
    )
    partner_block = explode(
        _index_range(when(in_largest, n_outer).otherwise(n_outer + n_inner))
    )
    return members.withColumn("partner", partner_block).withColumn(
        "tile", sort_array(array(block, "partner"))
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings, n_members: int
) -> DataFrame:
    """Keep the members whose similarity upper bound still allows a match in another cluster.

    Shingles exclusive to one cluster add to a cross-cluster union but never to the intersection. In any matching pair,
    the text with less exclusive weight would also match a text with the same exclusive weight as its own, so only
    texts that pass this check count as potential partners.
    """
    weighted = materialize_compactly(
        members.join(_compute_shared_weights(texts, similarity), "key"), n_members
    )
    common = col("common")
    total = col("total")
    exclusive = col("total") - col("common")
    partners = weighted.filter(
        common / (total + exclusive) >= similarity.threshold
    ).groupBy("pivot")
    min_weights = partners.agg(
        F.min(exclusive).alias("least_own"), F.min(total).alias("least_total")
    )
    min_union = greatest(total + col("least_own"), exclusive + col("least_total"))
    with_bounds = join_null_safe(weighted, min_weights, ["pivot"], "inner")
    return with_bounds.filter(common / min_union >= similarity.threshold).select(
        *members.columns
    )


def _compute_shared_weights(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``total`` and cross-cluster (``common``) shingle weight per ``key``, omitting texts that share none."""

    def compute_bag_columns(batch: pa.Array) -> list:
        bags = build_shingle_bags(batch, similarity.shingle_words)
        pairs = pa.StructArray.from_arrays(
            [bags.shingles.view(np.int64), bags.weights], ["shingle", "weight"]
        )
        return [
            bags.sum_each(bags.weights),
            pa.ListArray.from_arrays(bags.offsets, pairs),
        ]

    bags = map_batches(
        texts,
        col("text"),
        compute_bag_columns,
        "total BIGINT, bag ARRAY<STRUCT<shingle: BIGINT, weight: BIGINT>>",
    )
    shingles = bags.withColumn("owner", xxhash64("root")).select(
        "key", "total", "owner", inline("bag")
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("owner") < F.max("owner")).alias("spread"))
        .filter("spread")
    )
    shared_weights = join_null_safe(
        shingles, shared.select("shingle"), ["shingle"], "left_semi"
    )
    return shared_weights.groupBy("key", "total").agg(F.sum("weight").alias("common"))


def _verified_links(tiled: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return a spanning forest of the verified edges between distinct roots within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("root")
        roots = tile["root"].combine_chunks().dictionary_encode()
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        merged = merge_clusters(bags, roots.indices.to_numpy(), similarity.threshold)
        relabeled = np.flatnonzero(merged != np.arange(len(merged)))
        return pa.table(
            {
                "node": roots.dictionary.take(relabeled),
                "root": roots.dictionary.take(merged[relabeled]),
            }
        )

    tiles = tiled.select("pivot", "tile", "root", "text").groupBy("pivot", "tile")
    return tiles.applyInArrow(verify_tile, "node BINARY, root BINARY")


def merge_clusters(bags: Bags, labels: np.ndarray, threshold: float) -> np.ndarray:
    """Map each cluster label to the smallest label connected to it through similar bags.

    ``labels`` holds each bag's integer cluster label. Each iteration compares one bag with all the others. Once all
    pending bags belong to the same cluster, no further merge is possible and the loop stops.
    """
    vocab, shingle_ids = np.unique(bags.shingles, return_inverse=True)
    totals = bags.sum_each(bags.weights)
    merged = np.arange(labels.max() + 1)
    pending = np.arange(len(labels))
    while True:
        pending_labels = merged[labels[pending]]
        outside_largest = np.flatnonzero(
            pending_labels != np.bincount(pending_labels).argmax()
        )
        if not len(outside_largest):
            return merged
        probe = pending[outside_largest[0]]
        pending = np.delete(pending, outside_largest[0])
        probe_slice = slice(*bags.offsets[probe : probe + 2])
        probe_weights = np.zeros(len(vocab), np.int64)
        probe_weights[shingle_ids[probe_slice]] = bags.weights[probe_slice]
        overlap = bags.sum_each(np.minimum(probe_weights[shingle_ids], bags.weights))
        matched_labels = merged[
            labels[overlap / (totals + totals[probe] - overlap) >= threshold]
        ]
        merged[np.isin(merged, matched_labels)] = matched_labels.min()


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
