"""Jobs that detect the language of posts, for crawls with unreliable language tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.domain import UNDETERMINED
from botsieve.functions.text import clean_post
from botsieve.models.language_detector import fit_language_detector
from botsieve.operators.language import guess_language
from botsieve.operators.timeline import deduplicate_posts, is_repost
from botsieve.sources.lexicon import read_stop_words
from botsieve.sources.tables import read_table
from botsieve.storage.folders import checkpoint, resolve_output_folder

DETECTOR_FOLDER = "language_detector"
# Hold out one in every N posts from training so that the detector can be evaluated.
HOLDOUT_MODULUS = 5


def language_by_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each post's language from the stop words in its cleaned text."""
    posts = _deduplicate_and_clean(read_table(spark, data_dir, "posts"))
    predictions = guess_language(posts, "cleaned", read_stop_words(spark, data_dir))
    return predictions.select("post_id", "guess", "hits")


def language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate source tags and detected languages to assess the impact on the English filter."""
    original_posts = _deduplicate_and_clean(
        read_table(spark, data_dir, "posts").filter(~is_repost())
    )
    predictions = guess_language(
        original_posts, "cleaned", read_stop_words(spark, data_dir)
    )
    counts = predictions.groupBy(
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("tag"),
        F.coalesce("guess", F.lit(UNDETERMINED)).alias("guess"),
    ).agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("account_id").alias("n_accounts"),
    )
    tag_total = F.sum("n_posts").over(Window.partitionBy("tag"))
    return counts.withColumn("tag_share", F.col("n_posts") / tag_total)


def learned_language_guess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a detector on tagged posts, save it, and predict the language of every post."""
    is_held_out = (F.col("post_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    posts = _deduplicate_and_clean(read_table(spark, data_dir, "posts"))
    posts = checkpoint(posts.select("post_id", "lang", is_held_out, "cleaned"))
    detector = fit_language_detector(posts.filter(~F.col("held_out")), "cleaned")
    detector.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/{DETECTOR_FOLDER}"
    )
    return detector.guess(posts, "cleaned").drop("cleaned")


def _deduplicate_and_clean(posts: DataFrame) -> DataFrame:
    return deduplicate_posts(posts).withColumn("cleaned", clean_post("full_text"))
