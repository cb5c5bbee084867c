"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Exact duplicates collapse into one node. Nodes whose signatures match in a band share a bucket, and their exact weighted
Jaccard similarity determines whether an edge connects them. Each connected component is a cluster.

Candidate pairs are never materialized as rows. A task compares all pairs in a *tile*, a group of nodes of bounded
size, and returns a spanning forest of its edges. A small bucket is a single tile. An oversized bucket is split into
blocks, each compared internally and against the bucket's most central node, its *hub*. This connects a large group of
near duplicates in linear time, even if they are similar only to the original and not to each other. If a bucket still
has several components, a shingle overlap filter, also linear, prunes texts with too much unique content to match
another component, such as heavy edits and pages that share only boilerplate. Only the remaining nodes outside the
bucket's largest component are compared against all its other blocks, so no match within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyworth.llm import darts
from tallyworth.llm.components import connected_components
from tallyworth.llm.documents import (
    map_slices,
    sortable_id,
    pack_rows,
    make_text_udf,
    sanitize_text,
    unpack_rows,
)
from tallyworth.llm.words import to_list_array
from tallyworth.operators.joins import broadcast_if_small
from tallyworth.sources.scratch import materialize

# Tolerance for rounding errors that leave a sum of weights just below the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """What makes two texts near duplicates, and how they are looked for.

    Attributes:
        shingle_words: The words in a shingle. Words are the lower-case runs between ASCII white space.
        threshold: The least weighted Jaccard similarity of linked texts.
        bands, rows: A pair of similarity s is missed with chance ``(1 - s ** rows) ** bands``. By default that
            is 2 in 10,000 at 0.8 and 1 in a million at 0.85.
        block_texts, block_bytes: The size of a block. It sets the memory of a task and does not change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    rows: int = 7
    block_texts: int = 128
    block_bytes: int = 2 * 1024 * 1024


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _build_nodes(docs: DataFrame, likeness: NearDuplicateConfig) -> DataFrame:
    """Materialize one row per distinct text with its minimum id, row count, LSH buckets and size in a block (``room``)."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        shingles = darts.shingle(encoded.dictionary, likeness.shingle_words)
        keys = darts.compute_band_keys(shingles, likeness.bands, likeness.rows)
        return to_list_array(
            np.full(len(texts), likeness.bands),
            keys[encoded.indices.to_numpy()].ravel(),
        )

    size = greatest(
        octet_length(sanitize_text()), lit(likeness.block_bytes // likeness.block_texts)
    )
    signatures = docs.select(
        sortable_id(),
        _text_digest(),
        least(size, lit(likeness.block_bytes)).alias("room"),
        make_text_udf(compute_buckets, "array<long>")(sanitize_text()).alias("buckets"),
    )
    per_text = signatures.groupBy("digest", "room", "buckets").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return materialize(per_text.withColumn("node", monotonically_increasing_id()))


def _block_count(size_bytes: Column, likeness: NearDuplicateConfig) -> Column:
    return ceil(size_bytes / likeness.block_bytes)


def _build_bucket_memberships(
    nodes: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return the members of each bucket with multiple nodes, deduplicating buckets that have identical members."""
    members = nodes.select("node", "room", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("membership"),
        _block_count(F.sum("room"), likeness).alias("blocks"),
    )
    by_membership = bucket_stats.filter(col("size") > 1).groupBy(
        "least", "membership", "blocks"
    )
    return materialize(
        members.join(
            by_membership.agg(F.min("bucket").alias("bucket")).select(
                "bucket", "blocks"
            ),
            "bucket",
        )
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket with another node."""
    candidates = materialize(
        nodes.select("node", "id", "digest").join(memberships, "node", "left_semi")
    )
    rows = docs.select(sortable_id(), sanitize_text().alias("text")).join(
        broadcast_if_small(candidates, "id"), "id", "left_semi"
    )
    distinct = rows.select("id", "text", _text_digest()).dropDuplicates(
        ["id", "digest"]
    )
    return materialize(
        distinct.join(candidates, ["id", "digest"]).select("node", "text")
    )


def _links(
    tiles: DataFrame, texts: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return a spanning forest of each tile's similarity graph; ``tiles`` has one row per bucket, tile and node."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingles = darts.shingle(tile["text"].combine_chunks(), likeness.shingle_words)
        adjacency = (
            darts.pairwise_weighted_jaccard(shingles)
            >= likeness.threshold - _FLOAT_TOLERANCE
        )
        labels, previous_labels = nodes, None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                np.where(adjacency, labels, labels[:, None]).min(axis=1),
                labels,
            )
        return pa.table({"node": nodes, "other": labels}).filter(nodes != labels)

    return (
        tiles.join(texts, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(build_spanning_forest, "node long, other long")
    )


def _select_bucket_hubs(memberships: DataFrame) -> DataFrame:
    """Select each bucket's hub: the node whose buckets have the most blocks in total.

    This favours an original text, which appears in every bucket that its edited copies fill.
    """
    total_blocks = F.sum("blocks").over(Window.partitionBy("node")).alias("reach")
    hub = F.max(struct("reach", "node"))["node"].alias("node")
    return memberships.select("bucket", "node", total_blocks).groupBy("bucket").agg(hub)


def _build_intra_block_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub of an oversized bucket to each of its tiles."""
    block_id = pmod(xxhash64("node", "bucket"), "blocks")
    assignments = memberships.select("bucket", "blocks", "node", block_id.alias("tile"))
    oversized = assignments.filter(col("blocks") > 1)
    hub_replicas = (
        oversized.drop("node")
        .distinct()
        .join(_select_bucket_hubs(oversized), "bucket")
        .filter(col("tile") != block_id)
    )
    return assignments.unionByName(hub_replicas).drop("blocks")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    has_multiple_components = (F.min("component") < F.max("component")).alias("several")
    return rows.groupBy(key).agg(has_multiple_components).filter("several").select(key)


def _find_unresolved_memberships(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the memberships, with component ids, of oversized buckets that contain multiple components."""
    oversized = _with_components(
        memberships.filter(col("blocks") > 1).select("bucket", "node", "room"),
        components,
    )
    return materialize(
        oversized.join(
            _find_multi_component_keys(oversized, "bucket"), "bucket", "left_semi"
        )
    )


def _materialize_unresolved_nodes(unresolved: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize each unresolved node with its component and text, so later steps shuffle only these texts."""
    nodes = materialize(unresolved.select("node", "component").distinct())
    return materialize(
        texts.join(broadcast_if_small(nodes, "node"), "node", "left_semi").join(
            nodes, "node"
        )
    )


def _compute_cross_component_overlap(
    members: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Compute each node's total shingle ``weight`` and the ``share`` of it that also occurs in other components.

    ``members`` has the columns node, component and text.
    """

    def compute_shingle_weights(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_hashes, counts = zip(
            *darts.shingle(batch["text"], likeness.shingle_words)
        )
        row_indices = np.repeat(
            np.arange(len(batch)), [len(hashes) for hashes in shingle_hashes]
        )
        weights = darts.weight(np.concatenate(counts))
        shingles = {"shingle": np.concatenate(shingle_hashes).view(np.int64)}
        totals = np.bincount(row_indices, weights)[row_indices]
        shares = {"weight": totals, "share": weights / totals}
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in ("node", "component")}
            | shingles
            | shares
        )

    weighted = map_slices(
        members,
        compute_shingle_weights,
        "node long, component long, shingle long, weight double, share double",
    )
    shared_shingles = broadcast_if_small(
        materialize(_find_multi_component_keys(weighted, "shingle")), "shingle"
    )
    return (
        weighted.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "weight")
        .agg(F.sum("share").alias("share"))
    )


def _filter_candidates_by_overlap(
    unresolved: DataFrame, members: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Keep the unresolved memberships whose texts could still match a text in another component.

    At threshold t, both texts in such a match share at least a fraction t of their weight with other components, and
    more if the bucket's minimum text weight exceeds that shared weight. One of the two shares at least 2t / (1 + t).
    Texts below that bound need not be compared with each other, so they get the same placeholder component, -1.
    """
    share = col("share") + 2 * _FLOAT_TOLERANCE
    threshold = likeness.threshold
    component = (
        when(share >= 2 * threshold / (1 + threshold), col("component"))
        .otherwise(-1)
        .alias("component")
    )
    overlapping = materialize(
        unresolved.join(
            _compute_cross_component_overlap(members, likeness), "node"
        ).filter(share >= threshold)
    )
    min_weights = overlapping.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    min_union = 1 + greatest(col("lightest") / col("weight") - share, lit(0))
    candidates = overlapping.join(min_weights, "bucket").filter(
        share >= threshold * min_union
    )
    return candidates.select("bucket", "node", "room", component)


def _build_cross_component_tiles(
    candidates: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Build tiles that pair each node outside a bucket's largest component with every other node in that bucket."""
    component_sizes = candidates.groupBy("bucket", "component").agg(
        F.sum("room").alias("room")
    )
    block_counts = component_sizes.groupBy("bucket").agg(
        F.max(struct("room", "component"))["component"].alias("largest"),
        _block_count(F.max("room"), likeness).alias("main_blocks"),
        _block_count(F.sum("room") - F.max("room"), likeness).alias("stray_blocks"),
    )
    is_minor = col("component") != col("largest")
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    node_hash = xxhash64("node", "bucket")
    assignments = candidates.join(
        block_counts.filter(minor_blocks > 0), "bucket"
    ).select(
        "bucket",
        "node",
        when(is_minor, pmod(node_hash, minor_blocks))
        .otherwise(minor_blocks + pmod(node_hash, main_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1,
            )
        ).alias("partner"),
    )
    return assignments.select(
        "bucket", "node", sort_array(array("block", "partner")).alias("tile")
    )


def _cluster_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, minimum ``id``, ``copies`` and ``component``."""
    nodes = _build_nodes(docs, likeness)
    memberships = _build_bucket_memberships(nodes, likeness)
    texts = _get_candidate_texts(docs, nodes, memberships)
    components = connected_components(
        _links(_build_intra_block_tiles(memberships), texts, likeness)
    )
    clusters = _with_components(
        nodes.select("node", "digest", "id", "copies"), components
    ).drop("node")

    unresolved = _find_unresolved_memberships(memberships, components)
    if unresolved.isEmpty():
        return clusters
    members = _materialize_unresolved_nodes(unresolved, texts)
    cross_tiles = materialize(
        _build_cross_component_tiles(
            _filter_candidates_by_overlap(unresolved, members, likeness), likeness
        )
    )
    edges = _links(cross_tiles, members.select("node", "text"), likeness)
    labelled_edges = _with_components(edges, components).select("other", "component")
    component_edges = _with_components(
        labelled_edges.toDF("node", "other"), components
    ).select("component", "other")
    merged = connected_components(component_edges.toDF("node", "other"))
    return _with_components(
        clusters.withColumnRenamed("component", "node"), merged
    ).drop("node")


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(
        F.min(struct("id", "digest")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )


def classify_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the document's cluster), ``class_size`` (its row count) and ``is_duplicate``.

    Every document except the one with that id is a duplicate; ties between texts with the same id are broken by
    digest. Null, empty and blank texts form one cluster. A cluster with only null ids gets the maximum int64 as its id.
    """
    clusters = _cluster_near_duplicates(docs, likeness)
    per_text = clusters.join(_select_representatives(clusters), "component").select(
        "digest", "leader", "class_size"
    )
    return unpack_rows(
        pack_rows(docs, sortable_id(), _text_digest()).join(per_text, "digest"),
        class_id=col("leader.id"),
        class_size=col("class_size"),
        is_duplicate=struct("id", "digest") != col("leader"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the minimum id, with ties broken by hash."""
    representatives = _select_representatives(
        _cluster_near_duplicates(docs, likeness)
    ).select("leader.*")
    dedup_window = Window.partitionBy("id", "digest").orderBy("tie")
    tiebreaker = xxhash64(struct("*").cast("string")).alias("tie")
    ranked = pack_rows(docs, sortable_id(), _text_digest(), tiebreaker).withColumn(
        "rank", row_number().over(dedup_window)
    )
    return unpack_rows(
        ranked.filter(col("rank") == 1).join(
            representatives, ["id", "digest"], "left_semi"
        )
    )
