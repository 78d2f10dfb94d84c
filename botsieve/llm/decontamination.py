"""Detect documents that contain a benchmark item, even if its passages are reordered.

Coverage is the fraction of an item's words that greedy string tiling matches in a document.
Every tile contains a seed, an n-gram of ``shortest`` words common to both, which allows pruning:

1. A single scan reduces each document to the spans covered by benchmark seeds. It uses a
   fixed-size Bloom filter to avoid shuffling clean text.
2. A join on the seeds pairs those excerpts with items that could reach the coverage threshold.
3. Greedy string tiling runs on each candidate pair.

Words are lowercased alphanumeric sequences. Null or empty text is clean, and long text is not
truncated. Items with fewer than ``shortest`` words are too short to be evidence and never match.
Items are deduplicated by text, keeping the smallest id, and an empty benchmark flags nothing.
Duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.batches import (
    list_view,
    map_batches,
    slice_text_batches,
    to_list_array,
)
from botsieve.llm.corpus import (
    BROADCAST_KEYS,
    KEY_TYPE,
    join_by_key,
    select_key_and_text,
    materialize,
    sanitize_text,
    anti_join_by_key,
)
from botsieve.llm.tiling import greedy_tiles
from botsieve.llm.words import ngram_hashes, word_hashes
from botsieve.operators.keyed import salted_join

MIN_TILE_LENGTH = 5
MIN_COVERAGE = 0.5
# Seeds that occur in more than this many items are treated as template boilerplate.
TEMPLATE_ITEM_THRESHOLD = 16
# The Bloom filter is capped at 2**22 words (32 MB). Overfilling it only adds false positives.
_FILTER_BITS = (14, 22)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    shortest: int = MIN_TILE_LENGTH,
) -> DataFrame:
    """Return the (document ``key``, ``item_id``) pairs that reach ``min_coverage``.

    Each row also has ``coverage`` and ``tiles``, the tile lengths in descending order.
    Duplicate documents are reported once.
    """
    if not 0 < min_coverage <= 1 or shortest < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and shortest at least 1"
        )
    items = materialize(_prepare_items(benchmark, shortest))
    n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    can_broadcast = n_words <= BROADCAST_KEYS
    excerpts = materialize(
        _extract_excerpts(
            docs, _build_bloom_filter(items, n_words), shortest
        ).distinct()
    )
    seeds = materialize(_select_join_seeds(items, min_coverage, shortest))

    candidates = (
        excerpts.select("key", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(F.broadcast(seeds) if can_broadcast else seeds, "seed")
        .groupBy("key", "item", "needed")
        .agg((F.sum("places") * shortest).alias("at_most"))
        .filter(F.col("at_most") >= F.col("needed"))
        .select("key", "item")
        .join(excerpts.select("key", "excerpt"), "key")
    )
    item_words = items.select("item", "item_id", "words")
    if can_broadcast:
        candidates = candidates.join(F.broadcast(item_words), "item")
    else:
        candidates = salted_join(
            candidates, item_words, ["item"], spread_by="key", how="inner"
        )
    return _compute_tiles(candidates, shortest).filter(
        F.col("coverage") >= min_coverage
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item for each row.

    The item's ``item_id`` and ``coverage`` are null for clean documents. Ties go to the smaller id.
    """
    coverage_desc = F.struct(-F.col("coverage"), "item_id")
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", coverage_desc).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    return join_by_key(
        docs.select("doc_id", "text"), materialize(overlap_stats), "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that match a benchmark item, keeping all columns."""
    return anti_join_by_key(docs, find_benchmark_overlaps(docs, benchmark, **options))


def _prepare_items(benchmark: DataFrame, shortest: int) -> DataFrame:
    """Deduplicate items by text and compute their ordered ``words`` and ``seeds`` hashes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = word_hashes(batch["text"])
            seeds = ngram_hashes(*words, shortest)
            lists = [
                to_list_array(offsets, hashes.view(np.int64))
                for offsets, hashes in (words, seeds)
            ]
            yield pa.record_batch(
                [batch["item"], batch["item_id"], *lists],
                ["item", "item_id", "words", "seeds"],
            )

    return (
        benchmark.groupBy(sanitize_text().alias("text"))
        .agg(F.min("item_id").cast("bigint").alias("item_id"))
        .withColumn("item", F.unhex(F.md5("text")))
        .mapInArrow(
            hash_batches,
            "item binary, item_id bigint, words array<bigint>, seeds array<bigint>",
        )
        .filter(F.size("seeds") > 0)
    )


def _build_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter: a seed's high bits select a word, its low bits set three bits in it."""
    index_bits = int(np.clip(n_seeds.bit_length(), *_FILTER_BITS))
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    nonzero_words = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftrightunsigned("seed", 64 - index_bits).alias("place"))
        .agg(F.bit_or(F.expr(mask)).alias("word"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, shortest: int
) -> DataFrame:
    """Return the matching ``seeds`` and an ``excerpt`` of their words for documents with hits.

    The word after each matched span is kept as a zero separator so that no tile crosses a gap.
    """
    filter_bc = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, words = word_hashes(batch["text"])
            seed_offsets, seeds = ngram_hashes(offsets, words, shortest)
            bits = filter_bc.value[
                (seeds >> 65 - len(filter_bc.value).bit_length()).view(np.int64)
            ]
            hits = np.flatnonzero(bits >> (seeds & 63) & 1)
            for shift in (6, 12):
                hits = hits[bits[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
            hit_offsets = np.searchsorted(hits, seed_offsets)
            starts = hits + np.repeat(
                (offsets - seed_offsets)[:-1], np.diff(hit_offsets)
            )
            covered = np.zeros(len(words), bool)
            covered[starts[:, None] + np.arange(shortest)] = True
            excerpt_indices = np.flatnonzero(covered | np.roll(covered, 1))
            excerpts = (words[excerpt_indices] * covered[excerpt_indices]).view(
                np.int64
            )
            columns = {
                "key": batch["key"],
                "excerpt": to_list_array(
                    np.searchsorted(excerpt_indices, offsets), excerpts
                ),
                "seeds": to_list_array(hit_offsets, seeds[hits].view(np.int64)),
            }
            yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)

    schema = f"key {KEY_TYPE}, excerpt array<bigint>, seeds array<bigint>"
    return map_batches(select_key_and_text(docs), extract_batches, schema)


def _select_join_seeds(
    items: DataFrame, min_coverage: float, shortest: int
) -> DataFrame:
    """Return occurrences (``places``) and words to cover (``needed``) per ``item`` and ``seed``.

    Joining on template seeds would pair every document containing a template with every item
    that uses it. If the template alone cannot reach the coverage threshold, the item is joined
    only on its other seeds, and its template words are assumed to match when computing ``needed``.
    """
    seeds = items.select(
        "item",
        F.floor(F.size("words") * min_coverage).alias("needed"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    is_template = F.col("n_items") > TEMPLATE_ITEM_THRESHOLD
    template_end = F.when(is_template, F.col("place") + shortest)
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    added_words = template_end - F.greatest(
        "place", F.max(template_end).over(preceding_window)
    )
    can_prune = F.col("template_words") < F.col("needed")
    return (
        salted_join(seeds, item_counts, ["seed"], spread_by="item")
        .withColumn("added_words", added_words)
        .withColumn(
            "template_words", F.zeroifnull(F.sum("added_words").over(item_window))
        )
        .filter(~(is_template & can_prune))
        .withColumn(
            "needed", F.col("needed") - F.col("template_words") * can_prune.cast("int")
        )
        .groupBy("item", "needed", "seed")
        .agg(F.count("*").alias("places"))
    )


def _compute_tiles(candidates: DataFrame, shortest: int) -> DataFrame:
    def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
        offsets, values = list_view(lists)
        return np.split(values.view(np.uint64), offsets[1:])[:-1]

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, excerpts = to_numpy_arrays(batch["words"]), to_numpy_arrays(
                batch["excerpt"]
            )
            tile_lengths = [
                [tile.length for tile in greedy_tiles(item, excerpt, shortest)]
                for item, excerpt in zip(items, excerpts)
            ]
            coverage = [
                sum(lengths) / len(item) for lengths, item in zip(tile_lengths, items)
            ]
            yield (
                batch.select(["key", "item_id"])
                .append_column("coverage", pa.array(coverage, pa.float64()))
                .append_column("tiles", pa.array(tile_lengths, pa.list_(pa.int32())))
            )

    schema = f"key {KEY_TYPE}, item_id bigint, coverage double, tiles array<int>"
    return candidates.select("key", "item_id", "words", "excerpt").mapInArrow(
        tile_batches, schema
    )
