"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates collapse into one *node*, which gets a hash per band of its MinHash signature.
2. Nodes are shuffled on these hashes. Each bucket with multiple nodes picks one as its *owner*, and
   buckets with the same owner form a *neighbourhood*. Near-duplicates collide in many bands but
   under few owners, so their texts are shuffled once or twice instead of once per band.
3. Each neighbourhood is split into blocks of bounded size, and each pair of blocks is a *tile*
   processed by one task. The task compares full n-gram sets using matrix products. To avoid double
   counting, a pair is counted only in the first band where it collides.
4. Tiles emit link counts and a spanning forest instead of pairs, so a large group of
   near-duplicates produces rows in proportion to its size. The forest's connected components are
   the clusters.

Counting links requires every tile, but clustering does not: all members of a neighbourhood are
first compared with one probe block, and only those left outside its largest component are then
compared with the remaining members.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.llm import shingles
from pixelmill.llm.components import connected_components
from pixelmill.llm.frames import (
    join_skewed,
    select_and_deduplicate,
    get_shuffle_partitions,
    materialise,
    text_or_empty,
    slice_text_batches,
)
from pixelmill.sources.folders import Scratch
from pixelmill.tasks import map_in_arrow

NODE_BYTES = 16
# Overhead added to each text's length when sizing blocks, to limit the short texts per block.
BYTES_PER_MEMBER = 4096
NO_OWNER = 0
RESULT_COLUMNS = ["class_id", "class_size", "n_links"]
TILE_KEYS = ["owner", "low", "high"]


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for linking texts whose word ``n``-gram similarity is at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; more similar pairs
    are more likely to be found.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block_bytes: int = 4 * 2**20
    seed: int = 0

    def __post_init__(self):
        fractions_valid = 0 < self.threshold <= 1 and 0 < self.recall < 1
        if min(self.n, self.block_bytes) < 1 or not fractions_valid:
            raise ValueError(
                "sizes must be positive, threshold in (0, 1] and recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` that reach ``recall``; long bands minimise false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - math.pow(1 - self.threshold**rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return each row's id, ``class_id``, ``class_size``, ``n_links`` and ``kept`` flag.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of these links; its ``class_id`` is its smallest
    id, and that row is marked ``kept``. Links are verified, so there are no false positives. If
    ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but texts that are
    already connected are not compared, so the cost of a dense cluster is linear in its size.

    Texts are lower-cased and split on whitespace. A text with fewer than ``n`` words is a single
    n-gram, and null, empty and blank texts are treated as equal. Repeated rows count as ordinary
    duplicates. ``class_id`` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    texts = texts.withColumn("node", _node_id("text"))
    with Scratch(docs.sparkSession) as scratch:
        signatures = materialise(_compute_signatures(texts, settings), scratch)
        nodes = materialise(_distinct_nodes(signatures), scratch)
        members = materialise(_owners_by_node(nodes, settings, scratch), scratch)
        join_texts = partial(_join_texts, members, nodes, texts)
        if count_links:
            memberships = _explode_memberships(members).withColumn(
                "is_open", F.lit(True)
            )
            edges = _verify_candidate_pairs(
                join_texts(_places(memberships, settings, scratch)), settings, scratch
            )
        else:
            edges = _find_connecting_edges(
                _explode_memberships(members), join_texts, settings, scratch
            )
        clustered = materialise(_assign_clusters(nodes, edges, scratch), scratch)
        rows = join_skewed(
            signatures.select("id", "node"), clustered, ["node"], "copies", "id"
        )
        is_canonical = F.expr("is_first_node AND id <=> class_id AS kept")
        results = rows.select(
            F.col("id").alias(id_column), *RESULT_COLUMNS, is_canonical, "node"
        )
        return materialise(results if count_links else results.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, with all its columns."""
    clusters = cluster_near_duplicates(
        docs, settings, id_column, text_column, count_links=False
    )
    row_key = F.struct(id_column, _node_id(text_or_empty(text_column)).alias("node"))
    return select_and_deduplicate(
        docs, row_key, clusters.filter("kept").select(F.struct(id_column, "node"))
    )


def _node_id(text):
    return F.substring(F.unhex(F.sha2(text, 256)), 1, NODE_BYTES)


def _compute_signatures(texts, settings):
    compute_band_keys = partial(shingles.band_keys, n=settings.n, seed=settings.seed)
    bands, rows = settings.banding()

    def hash_batches(batches):
        for batch in slice_text_batches(batches, "text"):
            keys = compute_band_keys(batch["text"], bands=bands, rows=rows).ravel()
            offsets = np.arange(0, len(keys) + 1, bands, dtype=np.int32)
            columns = {"n_bytes": pc.binary_length(batch["text"])}
            columns["keys"] = pa.ListArray.from_arrays(offsets, keys)
            yield pa.record_batch({"id": batch["id"], "node": batch["node"], **columns})

    id_type = texts.schema["id"].dataType.simpleString()
    return map_in_arrow(
        texts,
        hash_batches,
        f"id {id_type}, node BINARY, n_bytes INT, keys ARRAY<BIGINT>",
    )


def _distinct_nodes(signatures):
    return signatures.groupBy("node", "n_bytes", "keys").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )


def _to_owner_id(node):
    """Hash a node to its bucket owner id, which is always odd so it never equals ``NO_OWNER``."""
    return F.xxhash64(node).bitwiseOR(1)


def _owners_by_node(nodes, settings, scratch):
    """Return the bucket owner in every band for each node that shares at least one bucket."""
    band_keys = nodes.select(
        "node", "n_bytes", F.posexplode("keys").alias("band", "key")
    )
    buckets = band_keys.groupBy("key").agg(
        F.min(_to_owner_id("node")).alias("owner"), F.count("*").alias("n_nodes")
    )
    shared = materialise(buckets.filter("n_nodes > 1"), scratch)
    owner_by_band = F.map_from_entries(F.collect_list(F.struct("band", "owner"))).alias(
        "by_band"
    )
    members = join_skewed(band_keys, shared, ["key"], "n_nodes", "node").groupBy(
        "node", "n_bytes"
    )
    bands, _ = settings.banding()
    owners_expr = (
        f"transform(sequence(0, {bands - 1}), band -> nvl(by_band[band], {NO_OWNER}))"
    )
    return members.agg(owner_by_band).selectExpr(
        "node", "n_bytes", f"{owners_expr} AS owners"
    )


def _explode_memberships(members):
    """Return one row for each node and neighbourhood it belongs to."""
    return members.selectExpr(
        "node",
        f"n_bytes + {BYTES_PER_MEMBER}L AS weight",
        f"explode(array_except(owners, array({NO_OWNER}L))) AS owner",
    )


def _find_connecting_edges(memberships, join_texts, settings, scratch):
    """Return enough verified edges to give the same components as comparing all candidate pairs."""
    with_totals = _join_owner_totals(
        memberships, scratch, _n_blocks(F.lit(True), settings).alias("n_blocks")
    )
    # The sample may be empty, and without a probe (is_open) none of a neighbourhood's texts would
    # be fetched for either pass. The owner is always a member, so always use it as a probe too.
    is_sampled = F.expr("pmod(xxhash64(node, owner), n_blocks) = 0")
    is_probe = is_sampled | (_to_owner_id("node") == F.col("owner"))
    flagged = materialise(
        with_totals.select(*memberships.columns, is_probe.alias("is_open")), scratch
    )
    with_texts = materialise(join_texts(_places(flagged, settings, scratch)), scratch)
    edges = _verify_candidate_pairs(with_texts, settings, scratch)
    pending = flagged.filter("NOT is_open")
    if pending.isEmpty():
        return edges
    labels = connected_components(edges.select("node", "root"), scratch)
    labelled = pending.join(labels.hint("merge"), "node", "left")
    labelled = materialise(
        labelled.withColumn("component", F.coalesce("component", "node")), scratch
    )
    component_stats = (
        labelled.groupBy("owner", "component")
        .count()
        .groupBy("owner")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.sum("count").alias("n_nodes"),
            F.count("*").alias("n_components"),
        )
    )
    disconnected = materialise(component_stats.filter("n_components > 1"), scratch)
    if disconnected.isEmpty():
        return edges
    remaining = join_skewed(labelled, disconnected, ["owner"], "n_nodes", "node")
    remaining = materialise(
        remaining.selectExpr(*memberships.columns, "component != main AS is_open"),
        scratch,
    )
    pending_texts = with_texts.filter(F.array_contains("places.is_open", False)).drop(
        "places"
    )
    reassigned = pending_texts.join(
        _places(remaining, settings, scratch).hint("merge"), "node"
    )
    return edges.unionByName(_verify_candidate_pairs(reassigned, settings, scratch))


def _verify_candidate_pairs(candidates, settings, scratch):
    """Verify the pairs within each neighbourhood where at least one member has ``is_open`` set."""
    edges = _group_by_tile(candidates).applyInArrow(
        lambda tile: _verify_tile(tile, settings),
        "node BINARY, root BINARY, n_links BIGINT",
    )
    return materialise(edges, scratch)


def _places(memberships, settings, scratch):
    """Assign each node a block under each owner, with the number of blocks to compare it against.

    Blocks of ``is_open`` members are numbered first.
    """
    is_open = F.col("is_open")
    n_open = _n_blocks(is_open, settings)
    n_closed = _n_blocks(~is_open, settings)
    with_totals = _join_owner_totals(
        memberships, scratch, n_open.alias("n_open"), n_closed.alias("n_closed")
    )
    assignment = F.expr("""struct(
        owner, is_open,
        if(is_open, pmod(hash(node), n_open), n_open + pmod(hash(node), n_closed)) AS block,
        if(is_open, n_open + n_closed, n_open) AS n_partners)""")
    return (
        with_totals.filter("n_open > 0")
        .groupBy("node")
        .agg(F.collect_list(assignment).alias("places"))
    )


def _n_blocks(condition, settings):
    return F.ceil(
        F.sum(F.when(condition, F.col("weight")).otherwise(0)) / settings.block_bytes
    )


def _join_owner_totals(memberships, scratch, *aggregations):
    totals = memberships.groupBy("owner").agg(
        F.count("*").alias("n_nodes"), *aggregations
    )
    return join_skewed(
        memberships, materialise(totals, scratch), ["owner"], "n_nodes", "node"
    )


def _join_texts(members, nodes, texts, places):
    """Join each member to its first row's text; the id hash in the key avoids duplicate skew."""
    assigned = members.join(places.hint("merge"), "node")
    lookup = assigned.join(
        nodes.select("node", "first_id", "copies").hint("merge"), "node"
    )
    lookup = lookup.withColumn("row", F.xxhash64("first_id"))
    join_keys = ["node", "row"]
    joined = texts.withColumn("row", F.xxhash64("id")).join(
        lookup.hint("merge"), join_keys
    )
    return joined.select(
        *join_keys, "copies", "owners", "places", "text"
    ).dropDuplicates(join_keys)


def _group_by_tile(candidates):
    member_columns = ("node", "copies", "owners", "text")
    block_pairs = candidates.selectExpr(*member_columns, "inline(places)").selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS partner"
    )
    tiled = block_pairs.selectExpr(
        *(*member_columns, "block", "owner"),
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return tiled.repartition(
        get_shuffle_partitions(candidates.sparkSession), *TILE_KEYS
    ).groupBy(*TILE_KEYS)


def _verify_tile(tile, settings):
    """Return each linked node's count of linked rows and spanning tree root within one tile."""
    tile = tile.sort_by("node")
    owner, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    blocks = tile["block"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    left, right = blocks == low, blocks == high
    owners = pc.list_flatten(tile["owners"]).to_numpy().reshape(len(tile), -1)
    links = _owns_first_shared_bucket(owners[left], owners[right], owner)
    if low == high:
        links = np.triu(links, 1)
    if links.any():
        texts = tile["text"].combine_chunks()
        links &= (
            shingles.jaccard_similarities(texts, settings.n, left, right)
            >= settings.threshold
        )
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += links @ row_counts[right]
    n_links[right] += row_counts[left] @ links
    roots = tile["node"].take(_min_component_labels(links, left, right))
    return pa.table({"node": tile["node"], "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _owns_first_shared_bucket(left, right, owner):
    """Return a mask of the pairs whose first shared bucket exists and belongs to ``owner``."""
    shared = (left[:, None, :] == right[None, :, :]) & (right != NO_OWNER)
    return shared.any(axis=2) & (
        np.take_along_axis(left, shared.argmax(axis=2), axis=1) == owner
    )


def _min_component_labels(links, left, right):
    labels = np.arange(len(left), dtype=np.int32)
    previous_labels = None
    sentinel = len(left)
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for dst, src, adjacency in ((left, right, links), (right, left, links.T)):
            neighbour_min = np.where(adjacency, labels[src], sentinel).min(
                axis=1, initial=sentinel
            )
            labels[dst] = np.minimum(labels[dst], neighbour_min)
        labels = labels[labels]
    return labels


def _assign_clusters(nodes, edges, scratch):
    """Return each node's cluster and the link count that applies to each of its rows."""
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = connected_components(edges.select("node", "root"), scratch)
    with_counts = nodes.join(link_counts.hint("merge"), "node", "left")
    joined = with_counts.join(labels.hint("merge"), "node", "left")
    labelled = joined.selectExpr(
        *("node", "first_id", "copies"),
        "nvl(component, node) AS component",
        "nvl(n_links, 0) + copies - 1 AS n_links",
    )
    labelled = materialise(labelled, scratch)
    clusters = labelled.groupBy("component").agg(
        F.min(
            F.struct(F.isnull("first_id").alias("is_null"), "first_id", "node")
        ).alias("first"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("n_nodes"),
    )
    clustered = join_skewed(
        labelled, materialise(clusters, scratch), ["component"], "n_nodes", "node"
    )
    return clustered.selectExpr(
        *("node", "copies", "class_size", "n_links"),
        "first.first_id AS class_id",
        "first.node = node AS is_first_node",
    )
