"""Tokenization and word counts for account texts."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import LABEL, LABELS
from botsieve.functions.batches import with_arrow_batch_limit
from botsieve.functions.stemming import porter_stems
from botsieve.functions.text import ascii_words, unicode_words, remove_words

# Maps each text column to its token column.
TOKEN_COLUMNS = {"description": "description_tokens", "tweet_text": "post_tokens"}

# Maps an array of words to an array of stems.
Stemmer = Callable[[Column], Column]


def tokenize_text(
    text_col: str,
    stop_words: Collection[str],
    stop_words_first: bool = False,
    stems: Stemmer = porter_stems,
) -> Column:
    """Split text into Porter-stemmed ASCII tokens, preserving order and removing stop words.

    By default stop words are removed after stemming, so any that stemming changes are kept
    (``this`` becomes ``thi``). With ``stop_words_first`` they are all removed before stemming.
    """
    words = unicode_words(text_col)
    if stop_words_first:
        words = remove_words(words, stop_words)
    tokens = ascii_words(F.array_join(stems(words), " "))
    return tokens if stop_words_first else remove_words(tokens, stop_words)


def with_tokens(
    df: DataFrame,
    stop_words: Collection[str],
    stop_words_first: bool = False,
    stems: Stemmer = porter_stems,
) -> DataFrame:
    """Add ``description_tokens`` and ``post_tokens``."""
    return with_arrow_batch_limit(df).withColumns(
        {
            token_col: tokenize_text(text_col, stop_words, stop_words_first, stems)
            for text_col, token_col in TOKEN_COLUMNS.items()
        }
    )


def count_words(
    df: DataFrame, words_col: Column | str, output_col: str = "word"
) -> DataFrame:
    """Count occurrences of each array element as ``n_uses``, using map-side aggregation."""
    exploded = df.select(F.explode(words_col).alias(output_col))
    return exploded.groupBy(output_col).agg(F.count("*").alias("n_uses"))


def count_tokens_by_label(accounts: DataFrame) -> DataFrame:
    """Count occurrences and accounts by label for each text field and token.

    Each token array is exploded twice: as is and deduplicated. Both metrics are then plain counts
    that aggregate map-side, so no (account, token) pairs are shuffled.
    """
    token_structs = (
        F.struct(
            F.lit(text_col).alias("text_field"),
            F.lit(metric).alias("figure"),
            tokens.alias("tokens"),
        )
        for text_col, token_col in TOKEN_COLUMNS.items()
        for metric, tokens in {
            "uses": F.col(token_col),
            "accounts": F.array_distinct(token_col),
        }.items()
    )
    counts = (
        F.count_if((F.col(LABEL) == label) & (F.col("figure") == metric)).alias(
            f"{label}_{metric}"
        )
        for metric in ("uses", "accounts")
        for label in LABELS
    )
    return (
        accounts.select(LABEL, F.inline(F.array(*token_structs)))
        .select(LABEL, "text_field", "figure", F.explode("tokens").alias("token"))
        .groupBy("text_field", "token")
        .agg(*counts)
    )
