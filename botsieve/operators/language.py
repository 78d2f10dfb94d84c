"""Language detection by counting stop words."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.domain import ENGLISH
from botsieve.functions.text import ascii_words, keep_words

# Maps each language code to its stop words.
StopWords = Mapping[str, frozenset[str]]


def guess_language(rows: DataFrame, cleaned: str, stop_words: StopWords) -> DataFrame:
    """Add ``guess``, the language with the most stop words in ``cleaned``, and its ``hits`` count.

    Ties are broken alphabetically by language code; ``guess`` is null if nothing matches. Stop
    words are embedded in the expression as hash sets, which avoids an explode and a shuffle.
    """
    languages = sorted(stop_words)
    matched_words = keep_words(
        ascii_words(cleaned), frozenset().union(*stop_words.values())
    )
    hit_counts = F.array(
        *(F.size(keep_words("_listed", stop_words[code])) for code in languages)
    )
    language_codes = F.lit(languages).cast("array<string>")
    best_language = F.get(
        language_codes, F.array_position("_counts", F.col("hits")).cast("int") - 1
    )
    return (
        rows.withColumn("_listed", matched_words)
        .withColumn("_counts", hit_counts.cast("array<int>"))
        .withColumn("hits", F.greatest(F.array_max("_counts"), F.lit(0)))
        .withColumn("guess", F.when(F.col("hits") > 0, best_language))
        .drop("_listed", "_counts")
    )


def apply_detected_language(post_facts: DataFrame) -> DataFrame:
    """Keep ``is_english`` true only for original posts whose language ``guess`` is English."""
    is_english = F.col("is_english") & F.col("guess").eqNullSafe(ENGLISH)
    return post_facts.withColumn("is_english", is_english).drop("guess", "hits")
