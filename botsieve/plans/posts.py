"""Jobs that process the post archive: timelines, rates, text cleaning and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import TRAINING_TIMELINE_LIMIT
from botsieve.functions import text
from botsieve.functions.stem_sets import stem_set
from botsieve.functions.stemming import lancaster_entry
from botsieve.operators.similarity import (
    compute_history_similarity,
    find_most_similar_pairs,
)
from botsieve.operators.timeline import (
    clean_texts,
    deduplicate_posts,
    is_english_original,
    extract_post_facts,
    rate_aggregates,
    summarize_timelines,
    build_timelines,
    with_post_text,
    with_similarity,
)
from botsieve.operators.tokens import count_words
from botsieve.sources.lexicon import read_lexicon, read_stem_rules
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.folders import resolve_output_folder


def latest_posts(
    spark: SparkSession, data_dir: str, depth: int = TRAINING_TIMELINE_LIMIT
) -> DataFrame:
    """Return each account's timeline: its latest ``depth`` posts of any type."""
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    return timeline.select(
        "post_id", "account_id", "recency", "created_at", "is_repost"
    )


def english_original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts used for text features: deduplicated English posts, excluding reposts."""
    original_posts = read_table(spark, data_dir, "posts").filter(is_english_original())
    return deduplicate_posts(original_posts).select(
        "post_id", "account_id", "created_at", "full_text"
    )


def timeline_rates(
    spark: SparkSession,
    data_dir: str,
    depth: int = TRAINING_TIMELINE_LIMIT,
    count_all: bool = False,
) -> DataFrame:
    """Compute repost, link and mention rates for each account's timeline.

    Links and mentions in non-English original posts are counted only if ``count_all`` is set.
    """
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    return timeline.groupBy("account_id").agg(*rate_aggregates(count_all))


def lifetime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repost, link and mention rates over each account's full history, in all languages."""
    n_posts, *rate_columns = rate_aggregates(count_all=True)
    post_facts = deduplicate_posts(
        extract_post_facts(read_table(spark, data_dir, "posts"))
    )
    n_english = F.count_if("is_english").alias("n_english")
    return post_facts.groupBy("account_id").agg(n_posts, n_english, *rate_columns)


def account_post_text(
    spark: SparkSession, data_dir: str, depth: int = TRAINING_TIMELINE_LIMIT
) -> DataFrame:
    """Concatenate each timeline's original English posts into one cleaned text, newest first."""
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    return with_post_text(summarize_timelines(timeline)).select(
        "account_id", "n_texts", "tweet_text"
    )


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each post for feature extraction, with and without whitespace normalisation."""
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"))
    cleaned_posts = posts.select(
        "post_id", text.clean_post("full_text").alias("cleaned")
    )
    return cleaned_posts.withColumn("squeezed", text.squeeze("cleaned"))


def clean_post_text_links_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each post after stripping whole links and mentions, and count the removals."""
    return deduplicate_posts(read_table(spark, data_dir, "posts")).select(
        "post_id",
        text.clean_post_links_first("full_text").alias("squeezed"),
        text.count_links_and_mentions("full_text").alias("n_removed"),
    )


def lancaster_stem_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word-to-stem vocabulary of all posts using the rules in ``stem_rules``."""
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"))
    word_counts = count_words(posts, text.ascii_words(text.clean_post("full_text")))
    stem_entry = lancaster_entry("word", read_stem_rules(spark, data_dir))
    vocabulary = word_counts.withColumn("entry", stem_entry).select(
        "word", "entry.*", "n_uses"
    )
    return write_table(
        vocabulary, f"{resolve_output_folder(spark, output_dir)}/lancaster_stems"
    )


def post_stem_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the set of stems from each original English post, excluding stop words."""
    lexicon = read_lexicon(spark, data_dir)
    return (
        english_original_posts(spark, data_dir)
        .withColumn("cleaned", text.clean_post("full_text"))
        .withColumn("words", text.ascii_words("cleaned"))
        .select(
            "post_id",
            "account_id",
            F.size("words").alias("n_words"),
            F.size(text.keep_words("words", lexicon.stop_words)).alias("n_stop_words"),
            stem_set("cleaned", lexicon).alias("stems"),
        )
    )


def avg_post_similarity(
    spark: SparkSession, data_dir: str, depth: int = TRAINING_TIMELINE_LIMIT
) -> DataFrame:
    """Compute the mean cosine similarity between the stem sets of each account's recent posts."""
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    similarity_df = with_similarity(
        summarize_timelines(timeline), read_lexicon(spark, data_dir)
    )
    return similarity_df.select("account_id", "n_texts", "n_pairs", "avg_cosine")


def lifetime_post_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cosine similarity over each account's full history, with no depth limit."""
    post_facts = clean_texts(
        deduplicate_posts(extract_post_facts(read_table(spark, data_dir, "posts")))
    )
    return compute_history_similarity(post_facts, read_lexicon(spark, data_dir))


def similar_post_pairs(
    spark: SparkSession,
    data_dir: str,
    depth: int = TRAINING_TIMELINE_LIMIT,
    pairs: int = 10,
) -> DataFrame:
    """Return each account's most similar pairs of recent posts to explain its similarity score."""
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    return find_most_similar_pairs(timeline, read_lexicon(spark, data_dir), pairs)
