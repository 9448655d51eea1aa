"""Groups of near duplicates: the connected components of an exact Jaccard self-join.

Documents with one PartEnum signature form a bucket, and every link lies within a bucket. To find
the groups, buckets are never expanded into pairs:

1. Of equal sets only one takes part.
2. Each set stays only in the buckets of its rarest signatures, which loses no link.
3. Each set is compared with two leaders of its buckets. That joins most groups of copies, however
   large, with work in proportion to their size.
4. Buckets that still hold several components are settled in tiles of a bounded size, which report
   only enough links to span what they connect.

`near_duplicate_pairs` lists every link instead: after step 2, all that share a bucket meet in tiles.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from jamgauge.llm.arrays import digest_slices, from_lists, to_lists
from jamgauge.llm.exchange import find_repeated_entries
from jamgauge.llm.partenum import SignatureScheme, overlaps
from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import TextBlock, documents, map_blocks
from jamgauge.operators import graph
from jamgauge.operators.block_solvers import label_connected_components
from jamgauge.sources.scratch import materialize

_SETS_PER_TILE = 500
_DIGESTS_SCHEMA = (
    "doc_id long, n_shingles long, high long, low long, "
    "bands array<struct<band: long, signatures: long, shared: long>>"
)


def _group_identical_sets(docs: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return doc_id, n_shingles, `bands` and `first`, the smallest id with the same shingle set.

    Documents with empty sets are not grouped and keep their own id.
    """

    def compute_digests(block: TextBlock) -> dict:
        shingles, bounds = scheme.sets(block)
        high, low = digest_slices(shingles.tobytes(), 8 * bounds[:-1], 8 * bounds[1:])
        doc, *band_fields, _ = scheme.signatures(shingles, bounds)
        bands = pa.StructArray.from_arrays(
            band_fields, ["band", "signatures", "shared"]
        )
        bands = to_lists(bands, np.searchsorted(doc, np.arange(len(bounds))))
        return dict(
            doc_id=block.ids,
            n_shingles=np.diff(bounds),
            high=high,
            low=low,
            bands=bands,
        )

    sets = materialize(map_blocks(docs, compute_digests, _DIGESTS_SCHEMA), "digests")
    duplicate_groups = (
        sets.filter(col("n_shingles") > 0)
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return sets.join(
        stage_lookup_table(duplicate_groups, "copied"), ["high", "low"], "left"
    ).select(
        "doc_id", "n_shingles", "bands", coalesce("first", "doc_id").alias("first")
    )


def _drop_duplicate_sets(docs: DataFrame, set_stats: DataFrame) -> DataFrame:
    duplicate_ids = set_stats.filter(col("doc_id") != col("first")).select("doc_id")
    return docs.join(stage_lookup_table(duplicate_ids, "copies"), "doc_id", "anti")


def _assign_buckets(
    docs: DataFrame, set_stats: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return bucket, doc_id, `weight` (signature count) and `central` (the set's centrality score).

    Signatures that occur in the same documents form one bucket. A set guaranteed to share s
    signatures with any match drops its s - 1 most frequent ones; the rarest shared signature is
    retained on both sides.
    """
    bands = set_stats.select("doc_id", inline("bands"))
    expected_entries = bands.agg(F.sum("signatures")).first()[0] or 0
    entries = find_repeated_entries(
        docs, scheme.entries, {"band": "i1"}, expected_entries
    )
    set_window = Window.partitionBy("doc_id", "band")
    frequency_window = set_window.orderBy(desc("n"), desc("holders"))
    centrality = F.sum(col("count") * log2("n").cast("decimal(9, 6)")).over(set_window)
    return (
        entries.groupBy(
            "doc_id", col("band").cast("long").alias("band"), "holders", "n"
        )
        .count()
        .join(bands, ["doc_id", "band"])
        .withColumn("central", centrality.cast("double") / col("signatures"))
        .withColumn("passed", F.sum("count").over(frequency_window))
        .filter(col("passed") >= col("shared"))
        .select("holders", "doc_id", "count", "central")
        .toDF("bucket", "doc_id", "weight", "central")
    )


def _select_leaders(members: DataFrame) -> DataFrame:
    """Select two leaders for each set that shares a bucket with another set.

    `anchor` is the most central set across its buckets. `closest` is the most central set in its
    highest-weight bucket, excluding buckets that it leads itself.
    """
    bucket_leaders = (
        members.groupBy("bucket")
        .agg(F.max(struct("central", "doc_id")).alias("leader"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    is_not_leader = col("leader.doc_id") != col("doc_id")
    return (
        members.join(
            stage_lookup_table(bucket_leaders.drop("n"), "bucket-leaders"), "bucket"
        )
        .groupBy("doc_id")
        .agg(
            F.max("leader")["doc_id"].alias("anchor"),
            F.max(when(is_not_leader, struct("weight", "leader")))["leader"][
                "doc_id"
            ].alias("closest"),
        )
    )


def _build_shingle_sets(docs: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def extract_shingles(block: TextBlock) -> dict:
        shingles, bounds = scheme.sets(block)
        return {
            "doc_id": block.ids,
            "shingles": to_lists(shingles.view(np.int64), bounds),
        }

    return map_blocks(docs, extract_shingles, "doc_id long, shingles array<long>")


def _build_leader_edges(
    leaders: DataFrame, sets: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    peers = array_distinct(array("anchor", "closest"))
    pairs = leaders.select(col("doc_id").alias("node"), explode(peers).alias("peer"))
    sizes = (
        size(column).cast("long") for column in (array_intersect("a", "b"), "a", "b")
    )
    return (
        sets.toDF("node", "a")
        .join(
            stage_lookup_table(pairs.filter(col("node") != col("peer")), "pairs"),
            "node",
        )
        .join(sets.toDF("peer", "b"), "peer")
        .filter(scheme.links(*sizes))
        .select("node", "peer")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return doc_id and `component`, the smallest reachable id, for each edge endpoint."""
    labelled = materialize(graph.components(edges), "labels")
    min_ids = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
    relabelled = labelled.join(stage_lookup_table(min_ids, "smallest"), "component")
    return stage_lookup_table(
        relabelled.select("node", "smallest").toDF("doc_id", "component"), "components"
    )


def _with_component(
    rows: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    return rows.join(components.toDF(id_col, output_col), id_col, "left").withColumn(
        output_col, coalesce(output_col, id_col)
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return rows.join(
        stage_lookup_table(key_flags.filter("mixed").select(key), "mixed"), key, "semi"
    )


def _filter_candidate_sets(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return doc_id, component and size of sets with enough cross-component shingles to match."""
    shingles = sets.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    counts = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id", "component", "size")
        .count()
    )
    return counts.filter(scheme.links(col("count"), col("count"), col("size"))).drop(
        "count"
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign sets to tiles, returning doc_id, component, tile and `left`/`right` side flags.

    Sets whose anchors share a `home` component form two groups (`camp`): those inside that
    component, which need no comparison with each other, and those outside it (`stray`). Each set is
    compared against the groups it shares a bucket with (`facing`). Groups are split into partitions
    of bounded size, and each pair of partitions to compare forms a tile.
    """
    is_outlier = col("component") != col("home")
    members = members.withColumns(
        {"camp": xxhash64("home", is_outlier), "stray": is_outlier}
    )
    bucket_groups = members.groupBy("bucket", col("camp").alias("facing")).count()
    needs_comparison = (col("camp") != col("facing")) | (
        col("stray") & (col("count") > 1)
    )
    comparisons = members.join(
        stage_lookup_table(bucket_groups, "camps"), "bucket"
    ).filter(needs_comparison)
    comparisons = comparisons.select(
        "doc_id", "component", "size", "camp", "facing"
    ).distinct()
    comparisons = materialize(comparisons, "fronts")

    load = F.sum("size") / tile_shingles + count("*") / _SETS_PER_TILE
    partition_counts = stage_lookup_table(
        comparisons.groupBy("camp", "facing").agg(ceil(load).alias("parts")), "parts"
    )
    partition_id = xxhash64("camp", "facing", pmod(xxhash64("doc_id"), "parts"))
    peer_partition_id = xxhash64("facing", "camp", "facing_part")
    return (
        comparisons.join(partition_counts, ["camp", "facing"])
        .join(
            partition_counts.toDF("facing", "camp", "facing_parts"), ["camp", "facing"]
        )
        .withColumn("facing_part", explode(sequence(lit(0), col("facing_parts") - 1)))
        .select(
            "doc_id",
            "component",
            xxhash64(
                least(partition_id, peer_partition_id),
                greatest(partition_id, peer_partition_id),
            ).alias("tile"),
            (partition_id <= peer_partition_id).alias("left"),
            (partition_id >= peer_partition_id).alias("right"),
        )
    )


def _match_tile_rows(
    tile: pa.Table, scheme: SignatureScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of each matching pair across the tile's two sides."""
    on_left = tile["left"].to_numpy()
    on_right = tile["right"].to_numpy()
    left, right = (
        from_lists(tile["shingles"].filter(side)) for side in (on_left, on_right)
    )
    is_match = scheme.links(
        overlaps(left, right), np.diff(left[1])[:, None], np.diff(right[1])
    )
    a, b = np.nonzero(is_match)
    return np.flatnonzero(on_left)[a], np.flatnonzero(on_right)[b]


def _find_pairs_in_tiles(tiles: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def find_pairs(tile: pa.Table) -> pa.Table:
        endpoints = tile["doc_id"].to_numpy()[np.stack(_match_tile_rows(tile, scheme))]
        a, b = np.unique(np.sort(endpoints, axis=0), axis=1)
        return pa.table({"doc_id": a[a < b], "peer_id": b[a < b]})

    return tiles.groupBy("tile").applyInArrow(find_pairs, "doc_id long, peer_id long")


def _find_spanning_edges(tiles: DataFrame, scheme: SignatureScheme) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        labels, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
        a, b = _match_tile_rows(tile, scheme)
        roots = labels[
            label_connected_components(component[a], component[b], len(labels))
        ]
        return pa.table(
            {"node": labels[roots != labels], "peer": roots[roots != labels]}
        )

    return tiles.groupBy("tile").applyInArrow(
        build_spanning_forest, "node long, peer long"
    )


def _cluster_distinct_sets(
    docs: DataFrame, set_stats: DataFrame, scheme: SignatureScheme, tile_shingles: int
) -> DataFrame:
    members = materialize(_assign_buckets(docs, set_stats, scheme), "buckets")
    leaders = stage_lookup_table(_select_leaders(members), "leaders")
    sets = materialize(
        _build_shingle_sets(docs.join(leaders, "doc_id", "semi"), scheme), "sets"
    )
    edges = materialize(_build_leader_edges(leaders, sets, scheme), "links")
    components = _find_components(edges)

    members = _with_component(
        members.select("bucket", "doc_id"), components, "doc_id", "component"
    )
    members = materialize(
        _filter_cross_component_keys(members, "bucket"), "open-buckets"
    )
    if members.isEmpty():
        return components
    sets = sets.join(
        stage_lookup_table(members.drop("bucket").distinct(), "open"), "doc_id"
    )
    sets = materialize(
        sets.withColumn("size", size("shingles").cast("long")), "open-sets"
    )
    candidates = _filter_candidate_sets(sets, scheme).join(leaders, "doc_id")
    candidates = stage_lookup_table(
        _with_component(candidates, components, "anchor", "home"), "hopeful"
    )
    if candidates.isEmpty():
        return components
    tiles = _assign_tiles(
        members.drop("component").join(candidates, "doc_id"), tile_shingles
    )
    tiles = tiles.join(sets.select("doc_id", "shingles"), "doc_id")
    new_edges = materialize(_find_spanning_edges(tiles, scheme), "links")
    return (
        components if new_edges.isEmpty() else _find_components(edges.union(new_edges))
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_shingles: int = 400_000,
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles and component_id for each document.

    component_id is the smallest doc_id in the document's connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct sequences of `shingle_words` consecutive words, or a single shingle of all its words if
    it has fewer. Two documents match if their Jaccard similarity is greater than or equal to
    `threshold`. Shingles are compared by 64-bit hash. Null texts and texts with no words match
    nothing. `tile_shingles` only affects how the work is partitioned. Package-wide conventions
    apply to irregular ids, extra columns and empty inputs.
    """
    docs = documents(docs)
    scheme = SignatureScheme(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    with workspace(docs.sparkSession, "near-duplicates") as save_result:
        set_stats = materialize(_group_identical_sets(docs, scheme), "sizes")
        distinct_docs = _drop_duplicate_sets(docs, set_stats)
        components = _cluster_distinct_sets(
            distinct_docs, set_stats, scheme, tile_shingles
        )
        labelled = _with_component(set_stats, components, "first", "component_id")
        return save_result(labelled.select("doc_id", "n_shingles", "component_id"))


class SelfJoinResult(NamedTuple):
    """Full self-join result, with identical shingle sets represented by their smallest doc_id."""

    links: DataFrame
    membership: DataFrame


def near_duplicate_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_shingles: int = 400_000,
) -> SelfJoinResult:
    """Return all verified matching pairs, using the same criteria as `near_duplicates`.

    `membership` maps every doc_id to its representative_id. `links` has one row per matching pair
    of representatives, with doc_id < peer_id. Two documents match if they share a representative or
    their representatives match. The number of pairs, and therefore the cost, grows quadratically
    with the size of a near-duplicate cluster.
    """
    docs = documents(docs)
    scheme = SignatureScheme(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    with workspace(docs.sparkSession, "equal-sets") as save_result:
        set_stats = save_result(_group_identical_sets(docs, scheme))
    with workspace(docs.sparkSession, "near-duplicate-pairs") as save_result:
        distinct_docs = _drop_duplicate_sets(docs, set_stats)
        members = materialize(
            _assign_buckets(distinct_docs, set_stats, scheme), "buckets"
        )
        leaders = stage_lookup_table(_select_leaders(members), "leaders")
        sets = materialize(
            _build_shingle_sets(distinct_docs.join(leaders, "doc_id", "semi"), scheme),
            "sets",
        )
        # Treat each set as its own component so that no pair is skipped as already connected.
        singletons = (
            members.join(leaders, "doc_id")
            .join(set_stats, "doc_id")
            .selectExpr(
                "bucket",
                "doc_id",
                "doc_id AS component",
                "anchor AS home",
                "n_shingles AS size",
            )
        )
        edges = save_result(
            _find_pairs_in_tiles(
                _assign_tiles(singletons, tile_shingles).join(sets, "doc_id"), scheme
            )
        )
    return SelfJoinResult(
        edges, set_stats.select("doc_id", col("first").alias("representative_id"))
    )
