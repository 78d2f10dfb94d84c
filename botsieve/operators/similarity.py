"""Per-account post similarity: full-history averages and most similar pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.batches import with_arrow_batch_limit
from botsieve.functions.lancaster import Lexicon
from botsieve.functions.stem_sets import most_similar_pairs, stem_set
from botsieve.functions.values import safe_ratio

# The pair count overflows 64 bits at about three billion posts. In that case the mean is still
# correct and n_pairs is null.
_WIDE_DECIMAL = "decimal(18, 0)"


def compute_history_similarity(facts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each account's mean cosine similarity over ordered pairs of differing English texts.

    ``facts`` holds deduplicated post facts with cleaned texts, any number per account. Pairs are
    never materialised: a text with m occurrences and k stems gives each stem weight m / sqrt(k),
    and each stem contributes (sum of weights)^2 - sum of weights^2 to the total similarity.
    Shuffles are keyed by (account, text), then (account, stem), to avoid skew from large accounts.
    """
    text_counts = facts.groupBy("account_id", "text").agg(
        F.count("text").alias("copies")
    )
    stem_sets = text_counts.select(
        "account_id", "copies", stem_set("text", lexicon).alias("stems")
    )
    weighted = stem_sets.select(
        "account_id",
        "copies",
        F.try_divide("copies", F.sqrt(F.size("stems"))).alias("weight"),
        "stems",
    ).select(
        "account_id",
        "copies",
        "weight",
        F.posexplode_outer("stems").alias("place", "stem"),
    )

    # Count each text on the row of its first stem to avoid a second pass over the texts.
    occurrences = F.when(F.zeroifnull("place") == 0, F.col("copies")).otherwise(0)
    weight = F.col("weight")
    stem_stats = weighted.groupBy("account_id", "stem").agg(
        (F.sum(weight) * F.sum(weight) - F.sum(weight * weight)).alias("overlap"),
        F.sum(occurrences).alias("n_texts"),
        F.count_if(occurrences > 0).alias("n_distinct_texts"),
        F.sum(
            F.when(occurrences > 1, occurrences.cast(_WIDE_DECIMAL) * (occurrences - 1))
        ).alias("equal_pairs"),
    )

    n_texts = F.sum("n_texts")
    n_pairs = n_texts.cast(_WIDE_DECIMAL) * (n_texts - 1) - F.zeroifnull(
        F.sum("equal_pairs")
    )
    return stem_stats.groupBy("account_id").agg(
        n_texts.alias("n_texts"),
        F.sum("n_distinct_texts").alias("n_distinct_texts"),
        n_pairs.try_cast("bigint").alias("n_pairs"),
        F.least(safe_ratio(F.zeroifnull(F.sum("overlap")), n_pairs), F.lit(1.0)).alias(
            "avg_cosine"
        ),
    )


def find_most_similar_pairs(
    timeline: DataFrame, lexicon: Lexicon, top_k: int
) -> DataFrame:
    """Return each timeline's ``top_k`` most similar English post pairs, exploding only those."""
    sorted_posts = F.sort_array(F.collect_list(F.struct("post_id", "text")))
    accounts = (
        timeline.filter("is_english")
        .groupBy("account_id")
        .agg(sorted_posts.alias("posts"))
    )
    pairs = with_arrow_batch_limit(accounts).select(
        "account_id",
        F.col("posts.post_id").alias("post_ids"),
        F.posexplode(most_similar_pairs("posts.text", lexicon, top_k)).alias(
            "place", "pair"
        ),
    )
    pair = F.col("pair")
    return pairs.select(
        "account_id",
        (F.col("place") + 1).alias("rank_no"),
        F.get("post_ids", pair.a).alias("post_a"),
        F.get("post_ids", pair.b).alias("post_b"),
        pair.n_shared.alias("n_shared"),
        (pair.size_a + pair.size_b - pair.n_shared).alias("n_union"),
        (pair.n_shared / F.sqrt(pair.size_a.cast("double") * pair.size_b)).alias(
            "cosine"
        ),
    )
