"""Stemming, tokenization and word vector jobs for the training file's two text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import TEXTS
from botsieve.functions.stemming import porter_stems, porter_stems_udf, stem_text
from botsieve.functions.text import unicode_words
from botsieve.models.text_vectors import TextVectors, fit_text_vectors
from botsieve.operators.keyed import union_all
from botsieve.operators.tokens import (
    TOKEN_COLUMNS,
    count_tokens_by_label,
    with_tokens,
    count_words,
)
from botsieve.operators.training_rows import is_train
from botsieve.plans.inputs import read_prepared
from botsieve.sources.lexicon import read_english_stop_words
from botsieve.sources.tables import read_repartitioned, write_table
from botsieve.storage.folders import resolve_output_folder


def porter_stem_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table mapping each word in the training texts to its Porter stem."""
    lines = read_repartitioned(spark, data_dir, "account_rows")
    word_counts = count_words(lines, unicode_words(F.concat_ws(" ", *TEXTS)))
    vocabulary = word_counts.select(
        "word", porter_stems(F.array("word"))[0].alias("stem"), "n_uses"
    )
    return write_table(
        vocabulary, f"{resolve_output_folder(spark, output_dir)}/porter_stems"
    )


def stemmed_account_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and stem the description and the post text of each line."""
    lines = read_repartitioned(spark, data_dir, "account_rows")
    return lines.select(
        "line_no", "id", *(stem_text(text_col).alias(text_col) for text_col in TEXTS)
    )


def account_text_tokens(
    spark: SparkSession, data_dir: str, stop_words_first: bool = False
) -> DataFrame:
    """Tokenize and stem both text columns of each line for word vector training."""
    lines = read_repartitioned(spark, data_dir, "account_rows")
    tokenized = with_tokens(
        lines, read_english_stop_words(spark, data_dir), stop_words_first
    )
    return tokenized.select("line_no", "id", *TOKEN_COLUMNS.values())


def token_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences and the bot and human accounts that use it."""
    prepared = read_prepared(spark, data_dir)
    stop_words = read_english_stop_words(spark, data_dir)
    return count_tokens_by_label(
        with_tokens(prepared, stop_words, stems=porter_stems_udf())
    )


def word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit separate word vectors for descriptions and posts, and save them to ``text_vectors``."""
    model, _ = _fit_and_save(spark, data_dir, output_dir)
    vector = F.col("vector").cast("array<double>")
    return union_all(
        vectors.table.select(
            F.lit(text_col).alias("text_field"), "token", "n_uses", vector
        )
        for text_col, vectors in model.vectors.items()
    )


def account_text_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed each text as the mean of its word vectors, which are saved to ``text_vectors``."""
    model, train_df = _fit_and_save(spark, data_dir, output_dir)
    test_df = with_tokens(
        _read_prepared_texts(spark, data_dir).filter(~is_train()), model.stop_words
    )
    accounts = train_df.unionByName(test_df.drop(*TEXTS))
    for text_col, tokens_col in TOKEN_COLUMNS.items():
        accounts = model.vectors[text_col].average(accounts, tokens_col, text_col)
    text_structs = (
        F.struct(
            F.lit(text_col).alias("text_field"),
            F.size(tokens_col).alias("n_tokens"),
            f"{text_col}.*",
        )
        for text_col, tokens_col in TOKEN_COLUMNS.items()
    )
    unpivoted = accounts.select("id", "split", F.inline(F.array(*text_structs)))
    return unpivoted.select(
        "id", "text_field", "split", "n_tokens", "n_known", "vector"
    )


def _read_prepared_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared accounts' texts, pruning unused columns to keep them out of shuffles."""
    return read_prepared(spark, data_dir).select("id", "split", *TEXTS)


def _fit_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TextVectors, DataFrame]:
    folder = resolve_output_folder(spark, output_dir, new=["text_vectors"])
    train_df = _read_prepared_texts(spark, data_dir).filter(is_train())
    model, tokenized = fit_text_vectors(
        train_df, read_english_stop_words(spark, data_dir)
    )
    model.save(spark, f"{folder}/text_vectors")
    return model, tokenized
