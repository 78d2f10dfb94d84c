"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one node with a MinHash signature.
2. Nodes that match on a signature band share an LSH bucket. Large buckets are split into blocks,
   and each pair of blocks forms a tile, which fits in one task regardless of bucket size.
3. Within a tile, signatures are compared incrementally. A pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. The remaining candidate pairs are joined to their texts to compute exact Jaccard similarity.
5. Each tile outputs a link count and the smallest reachable node for each linked node. The
   connected components of these results are the duplicate clusters.

Each pair is assigned to its first matching band, so it is counted once. Pairs exist only as arrays
within tiles and are never exploded into rows. Exact link counts still take time proportional to
the number of pairs of *distinct* texts in a cluster; tiling distributes that work across executors.
Deduplication needs no counts, so it skips pairs already known to be in the same cluster and takes
linear time for such a group.

Words are lowercased alphanumeric sequences. A text shorter than one shingle only matches texts
with the same words, and a text without words only matches its exact duplicates. Null text is
treated as empty. Repeated rows count as ordinary duplicates, other columns are ignored, and empty
input returns no rows.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import (
    byte_view,
    from_bytes,
    map_batches,
    sizes_to_offsets,
    expand_runs,
    slice_text_batches,
    to_list_array,
    weighted_ranges,
)
from botsieve.llm.components import connected_components, local_roots
from botsieve.llm.corpus import (
    KEY_TYPE,
    document_key,
    join_by_key,
    materialize,
    sanitize_text,
    anti_join_by_key,
)
from botsieve.llm.minhash import SimilarityConfig, exact_jaccard, prune_pairs
from botsieve.operators.keyed import salted_join

# Target nodes and shingles per block. Blocks hold fewer nodes if they would exceed BLOCK_SHINGLES.
BLOCK_NODES = 512
BLOCK_SHINGLES = 500_000

_SALT_BUCKETS = 64
_PAIR_BATCH_SIZE = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``n_links`` counts the other rows similar to this one. ``class_id`` is the smallest document
    id in the row's connected component, and is null only if every id in that component is null.
    """
    nodes = materialize(_build_nodes(docs, config))
    assignments = _assign_buckets(nodes, config).withColumn("hosts", F.col("blocks"))
    matches = _compare_candidates(docs, nodes, assignments, config)
    counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    linked = (
        nodes.join(counts, "node", "left")
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
    )
    return _with_representatives(
        docs, linked, connected_components(matches), "n_links"
    ).select(
        "key.doc_id",
        F.coalesce("leader", "key")["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, with all its columns.

    If that row is itself duplicated, only one copy is kept.
    """
    nodes = materialize(_build_nodes(docs, config))
    assignments = materialize(_assign_buckets(nodes, config))
    # First compare each node with one block per bucket, which connects most of a large cluster.
    roots = connected_components(
        _compare_candidates(
            docs, nodes, assignments.withColumn("hosts", F.lit(1)), config
        )
    )
    unresolved = materialize(_reassign_unresolved_buckets(assignments, roots))
    if not unresolved.isEmpty():
        extra_matches = _compare_candidates(docs, nodes, unresolved, config)
        roots = connected_components(roots.union(extra_matches.select(roots.columns)))

    near_duplicates = roots.select(F.explode(F.array("node", "root")).alias("node"))
    exact_duplicates = nodes.filter("copies > 1").select("node")
    duplicate_nodes = nodes.join(
        near_duplicates.union(exact_duplicates).distinct(), "node"
    )
    members = _with_representatives(docs, duplicate_nodes, roots).dropna(
        subset="leader"
    )
    is_representative = (F.col("key") == F.col("leader")).alias("leads")
    key_counts = materialize(members.groupBy("key", is_representative).count())
    tied_keys = key_counts.filter(F.col("leads") & (F.col("count") > 1))
    unique_docs = anti_join_by_key(
        docs, key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_by_key(docs, tied_keys.select("key"), "left_semi")
    keyed_rows = tied_docs.select(
        document_key(tied_docs).alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(keyed_rows.dropDuplicates(["key"]).select("row.*"))


def _compare_candidates(
    docs: DataFrame, nodes: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles from bucket assignments, prune and verify pairs, and materialize the results."""
    candidates = materialize(_prune_tiles(_build_tiles(assignments, nodes), config))
    tiles_with_texts = _with_texts(candidates, nodes, docs.select("doc_id", "text"))
    return materialize(_verify_pairs(tiles_with_texts, config))


def _with_representatives(
    docs: DataFrame, nodes: DataFrame, roots: DataFrame, *cols: str
) -> DataFrame:
    """Return each row's ``key``, with its representative (``leader``) and ``cols`` if in ``nodes``."""
    root = F.coalesce("root", "node").alias("root")
    clustered = materialize(
        nodes.join(roots, "node", "left").select("fingerprint", "key", root, *cols)
    )
    representatives = clustered.groupBy("root").agg(_first_key().alias("leader"))
    lookup = salted_join(
        clustered.drop("key"), representatives, ["root"], spread_by="fingerprint"
    )
    doc_keys = materialize(docs.select(document_key(docs).alias("key"), _fingerprint()))
    doc_keys = doc_keys.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )
    return salted_join(doc_keys, lookup, ["fingerprint"], spread_by="place").select(
        "key", "leader", *cols
    )


def _fingerprint() -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16).alias(
        "fingerprint"
    )


def _first_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _build_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its node id, signature, row count and smallest key."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, shingles = config.shingles(batch["text"])
            signatures = config.signatures(offsets, shingles)
            byte_offsets = np.arange(len(batch) + 1) * signatures[0].nbytes
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column(
                    "signature",
                    from_bytes(byte_offsets, signatures.ravel(), text=False),
                )
            )

    schema = f"key {KEY_TYPE}, fingerprint binary, n_shingles bigint, signature binary"
    return (
        docs.select(
            document_key(docs).alias("key"),
            _fingerprint(),
            sanitize_text().alias("text"),
        )
        .transform(map_batches, compute_signatures, schema)
        .groupBy("fingerprint")
        .agg(
            _first_key().alias("key"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _signature_matrix(signatures: pa.Array, config: SimilarityConfig) -> np.ndarray:
    width = config.bands * config.band_values
    return byte_view(signatures)[1].view(np.uint16).reshape(-1, width)


def _assign_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign nodes to LSH buckets and to a block within each, dropping singleton buckets."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(signatures: pa.Array) -> pa.Array:
        keys = config.buckets(_signature_matrix(signatures, config))
        return to_list_array(np.arange(len(keys) + 1) * config.bands, keys.ravel())

    node_buckets = nodes.select(
        "node",
        "n_shingles",
        F.pmod(F.hash("node"), _SALT_BUCKETS).alias("salt"),
        F.explode(compute_buckets("signature")).alias("bucket"),
    )
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    # Replicate each bucket row only for the salts its nodes use, which are tracked in a bitmask.
    used_salts = (
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks"),
            F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        )
        .filter(F.col("size") > 1)
        .select("bucket", "blocks", F.explode(F.expr(used_salts)).alias("salt"))
    )
    assignments = node_buckets.join(shared_buckets, ["bucket", "salt"])
    return assignments.select(
        "node", "bucket", "blocks", _block_id(F.col("blocks")).alias("block")
    )


def _reassign_unresolved_buckets(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Reassign multi-block buckets, putting nodes outside the largest cluster in ``hosts`` blocks."""
    multi_block = assignments.filter("blocks > 1").join(roots, "node", "left")
    multi_block = materialize(
        multi_block.withColumn("root", F.coalesce("root", "node"))
    )
    largest_clusters = (
        multi_block.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            (1 - F.max("count") / F.sum("count")).alias("outside"),
        )
        .filter("outside > 0")
    )
    blocks = F.col("blocks")
    in_largest_cluster = F.col("root") == F.col("largest")
    hosts = F.ceil(F.col("outside") * blocks)
    block = F.when(in_largest_cluster, hosts + _block_id(blocks)).otherwise(
        _block_id(hosts)
    )
    unresolved = salted_join(
        multi_block, largest_clusters, ["bucket"], spread_by="node", how="inner"
    )
    return unresolved.withColumns(
        {"hosts": hosts, "block": block, "blocks": hosts + blocks}
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _build_tiles(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per ``tile`` (a pair of blocks within a bucket) with its ``members``.

    The first ``hosts`` blocks are paired with every block. The rest are not paired with each other.
    """
    block = F.col("block")
    partner = F.col("partner")
    hosts = F.col("hosts")
    n_partners = F.when(block < hosts, F.col("blocks")).otherwise(hosts)
    tile = F.struct(
        "bucket",
        F.least(block, partner).alias("low"),
        F.greatest(block, partner).alias("high"),
    )
    return (
        assignments.join(nodes.select("node", "signature"), "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .groupBy(tile.alias("tile"))
        .agg(
            F.sort_array(F.collect_list(F.struct("node", block, "signature"))).alias(
                "members"
            )
        )
        .filter(F.size("members") > 1)
    )


def _prune_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Prune by signature and return each remaining tile's ``nodes`` and ``pairs`` bit matrix."""
    min_matches = config.fewest_matches()

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["members"].offsets.to_numpy()).astype(np.int64)
            for start, end in weighted_ranges(
                sizes * (sizes + config.bands), _PAIR_BATCH_SIZE
            ):
                yield prune_slice(batch[start:end], sizes[start:end])

    def prune_slice(batch: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        members, (tile_indices, _) = batch["members"].flatten(), expand_runs(sizes)
        signatures = _signature_matrix(members.field("signature"), config)
        pairs = _assigned_pairs(
            batch["tile"], sizes, members, config.buckets(signatures)
        )
        pairs = prune_pairs(signatures, pairs, min_matches)
        candidate_tiles, tile_starts = np.unique(
            tile_indices[pairs[0]], return_index=True
        )
        node_ids = members.field("node").to_numpy()
        nodes = []
        matrices = []
        for tile_pairs in np.split(pairs, tile_starts, axis=1)[1:]:
            member_indices, local_indices = np.unique(
                tile_pairs.ravel(), return_inverse=True
            )
            matrix = np.zeros((len(member_indices), len(member_indices)), bool)
            matrix[tuple(local_indices.reshape(2, -1))] = True
            nodes.append(node_ids[member_indices])
            matrices.append(zlib.compress(np.packbits(matrix), 1))
        return pa.record_batch(
            {
                "tile": batch["tile"].take(candidate_tiles),
                "nodes": pa.array(nodes, pa.list_(pa.int64())),
                "pairs": pa.array(matrices, pa.binary()),
            }
        )

    tile_type = tiles.schema["tile"].dataType.simpleString()
    return map_batches(
        tiles, prune_batches, f"tile {tile_type}, nodes array<bigint>, pairs binary"
    )


def _assigned_pairs(
    tiles: pa.Array, sizes: np.ndarray, members: pa.Array, buckets: np.ndarray
) -> np.ndarray:
    """Return the member index pairs assigned to each tile as a (2, n) array, in tile order."""
    tile_indices, positions = expand_runs(sizes)
    bucket, low, high = (field.to_numpy()[tile_indices] for field in tiles.flatten())
    blocks = members.field("block").to_numpy()
    band = (buckets == bucket[:, None]).argmax(axis=1)
    left, offset = expand_runs(sizes[tile_indices] - positions - 1)
    pairs = np.stack([left, left + offset + 1])
    pairs = pairs.compress(blocks[pairs[1]] == (low + high - blocks)[pairs[0]], axis=1)
    for earlier_band in range(band.max()):
        # From the member's own band onwards, use a unique key so only earlier bands can match.
        keys = np.where(
            earlier_band < band, buckets[:, earlier_band], np.arange(len(band))
        )
        pairs = pairs.compress(keys.take(pairs[0]) != keys.take(pairs[1]), axis=1)
    return pairs


def _with_texts(candidates: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each tile's ``pairs`` and its ``members`` as (node, copies, text) structs."""
    tile_nodes = candidates.select("tile", F.explode("nodes").alias("node"))
    lookup = nodes.select("key", "node", "copies").join(
        tile_nodes.select("node").distinct(), "node"
    )
    texts = (
        join_by_key(docs, materialize(lookup), "inner")
        .select("node", "copies", sanitize_text().alias("text"))
        .dropDuplicates(["node"])
    )
    return (
        tile_nodes.join(texts, "node")
        .groupBy("tile")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "copies", "text"))).alias(
                "members"
            )
        )
        .join(candidates.select("tile", "pairs"), "tile")
        .drop("tile")
    )


def _verify_pairs(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Check exact similarity and return ``n_links`` and local ``root`` per tile and linked node."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch["members"].offsets.to_numpy()
            text_offsets, _ = byte_view(batch["members"].values.field("text"))
            for start, end in weighted_ranges(
                np.diff(text_offsets[bounds]), BLOCK_SHINGLES
            ):
                yield verify_slice(
                    batch[start:end], sizes_to_offsets(np.diff(bounds[start : end + 1]))
                )

    def verify_slice(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        members = batch["members"].flatten()
        shingle_offsets, shingles = config.shingles(members.field("text"))
        verified_pairs = []
        for start, end, matrix in zip(bounds, bounds[1:], batch["pairs"].to_pylist()):
            bits = np.unpackbits(np.frombuffer(zlib.decompress(matrix), np.uint8))
            pairs = np.stack(np.divmod(np.flatnonzero(bits), end - start))
            offsets = shingle_offsets[start : end + 1]
            jaccard = exact_jaccard(
                offsets - offsets[0], shingles[offsets[0] : offsets[-1]], pairs
            )
            verified_pairs.append(
                start + pairs.compress(jaccard >= config.threshold, axis=1)
            )
        edges = np.concatenate(verified_pairs, axis=1)
        nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        n_links = np.bincount(edges.ravel(), copies[edges[::-1]].ravel(), len(nodes))
        roots = nodes[local_roots(len(nodes), edges)]
        columns = {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
        return pa.record_batch(columns).filter(n_links > 0)

    return map_batches(
        tiles, verify_batches, "node bigint, root bigint, n_links bigint"
    )
