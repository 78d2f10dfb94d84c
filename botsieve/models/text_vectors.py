"""Embed each of an account's two text columns as a mean word vector."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from botsieve.concurrency import map_concurrently
from botsieve.domain import SEED, TEXTS
from botsieve.functions.skip_gram import DIMENSIONS
from botsieve.models.word_vectors import WordVectors, fit_word_vectors
from botsieve.operators.tokens import TOKEN_COLUMNS, with_tokens
from botsieve.storage.folders import checkpoint, read_json, write_json

# Maps each text column to its vector column.
VECTOR_COLUMNS = {text_col: f"{text_col}_vector" for text_col in TEXTS}


@dataclass(frozen=True)
class TextVectors:
    """Stop words and one set of word vectors per text column."""

    stop_words: frozenset[str]
    vectors: dict[str, WordVectors]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the tokens and mean word vectors for both text columns."""
        return self.average(with_tokens(df, self.stop_words))

    def average(self, tokenized_df: DataFrame) -> DataFrame:
        """Add the mean word vectors to rows that already have token columns."""
        for text_col, vectors in self.vectors.items():
            tokenized_df = vectors.average(
                tokenized_df, TOKEN_COLUMNS[text_col], VECTOR_COLUMNS[text_col]
            )
        metadata = {"ml_attr": {"num_attrs": DIMENSIONS}}
        vector_cols = VECTOR_COLUMNS.values()
        return tokenized_df.select(
            *(name for name in tokenized_df.columns if name not in vector_cols),
            *(
                array_to_vector(f"{name}.vector").alias(name, metadata=metadata)
                for name in vector_cols
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write stop words and vectors to a new folder."""
        write_json(spark, f"{path}/stop_words.json", sorted(self.stop_words))
        map_concurrently(
            spark,
            lambda text_col: self.vectors[text_col].save(f"{path}/{text_col}"),
            TEXTS,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextVectors":
        """Load the stop words and vectors written by :meth:`save`."""
        stop_words = frozenset(read_json(spark, f"{path}/stop_words.json"))
        return cls(
            stop_words,
            {
                text_col: WordVectors.load(spark, f"{path}/{text_col}")
                for text_col in TEXTS
            },
        )


def fit_text_vectors(
    train_df: DataFrame, stop_words: Collection[str], seed: int = SEED
) -> tuple[TextVectors, DataFrame]:
    """Fit word vectors for both text columns; also return the training rows with their tokens."""
    tokenized_df = checkpoint(with_tokens(train_df, stop_words).drop(*TEXTS))

    def fit_column(text_col: str) -> WordVectors:
        return fit_word_vectors(tokenized_df, TOKEN_COLUMNS[text_col], seed)

    vectors = map_concurrently(train_df.sparkSession, fit_column, TEXTS)
    return TextVectors(frozenset(stop_words), dict(zip(TEXTS, vectors))), tokenized_df
