"""Transform typed account rows into feature vectors for the classifiers."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import FLAGS, LABEL, NUMBERS, SEED, TEXTS
from botsieve.models.options import TrainingOptions
from botsieve.models.text_vectors import VECTOR_COLUMNS, TextVectors, fit_text_vectors
from botsieve.operators.tokens import TOKEN_COLUMNS
from botsieve.storage.folders import checkpoint, exists

# Feature vector types. Each value is also the name of its output column.
INDEXED = "indexed_features"
MINMAX = "minmax_features"
ONE_HOT = "one_hot_features"
STANDARDIZED = "numeric_features"
TEXT = "text_features"
COMBINED = "combined_features"

# Fitted indexers are serialised with every task. Higher flag cardinality indicates a corrupt file.
MAX_FLAG_VALUES = 10_000

_INDEX_COLUMNS = [f"{flag}_index" for flag in FLAGS]
_ONE_HOT_COLUMNS = [f"{flag}_block" for flag in FLAGS]


@dataclass(frozen=True)
class Preprocessing:
    """The transformations from typed rows to feature vectors, fitted on training data only."""

    pipeline: PipelineModel
    text: TextVectors | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector and its intermediate columns."""
        return self.pipeline.transform(
            df if self.text is None else self.text.transform(df)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write category indexes, scaling statistics and word vectors to a new folder."""
        self.pipeline.save(f"{path}/pipeline")
        if self.text is not None:
            self.text.save(spark, f"{path}/text")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessing":
        """Load the fitted transformations written by :meth:`save`."""
        text_vectors = (
            TextVectors.load(spark, f"{path}/text")
            if exists(spark, f"{path}/text")
            else None
        )
        return cls(PipelineModel.load(f"{path}/pipeline"), text_vectors)


def fit_preprocessing(
    vector_type: str,
    train_df: DataFrame,
    stop_words: Collection[str] = (),
    seed: int = SEED,
    options: TrainingOptions = TrainingOptions(),
    is_validated: bool = False,
) -> tuple[Preprocessing, DataFrame]:
    """Fit preprocessing for one vector type on checkpointed rows; also return them transformed.

    Set ``is_validated`` if the input is non-empty and has passed :func:`check_flag_cardinality`.
    """
    if not is_validated and (
        train_df.isEmpty()
        if vector_type == TEXT
        else check_flag_cardinality(train_df) == 0
    ):
        placeholder_df = _create_placeholder_row(train_df.sparkSession)
        preprocessing, _ = fit_preprocessing(
            vector_type, placeholder_df, stop_words, seed, options, True
        )
        return preprocessing, preprocessing.transform(train_df)

    text_vectors = None
    if vector_type in (TEXT, COMBINED):
        text_vectors, tokenized_df = fit_text_vectors(train_df, stop_words, seed)
        train_df = checkpoint(
            text_vectors.average(tokenized_df).drop(*TOKEN_COLUMNS.values())
        )
    pipeline = Pipeline(stages=_build_stages(vector_type, options)).fit(train_df)
    return Preprocessing(pipeline, text_vectors), pipeline.transform(train_df)


def check_flag_cardinality(train_df: DataFrame) -> int:
    """Raise if a flag has more than ``MAX_FLAG_VALUES`` distinct values. Return the row count."""
    value_counts_df = (
        train_df.unpivot([], list(FLAGS), "flag", "value")
        .groupBy("flag", "value")
        .count()
    )
    counts = (
        value_counts_df.groupBy("flag").agg(F.count("value"), F.sum("count")).collect()
    )
    for flag, n_values, _ in counts:
        if n_values > MAX_FLAG_VALUES:
            raise ValueError(
                f"{flag} has over {MAX_FLAG_VALUES} values; have columns shifted?"
            )
    return max((n_rows for *_, n_rows in counts), default=0)


def index_labels(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``label``: 0 for the majority training class, 1 for the minority, null if unseen."""
    indexer = StringIndexer(
        inputCol=LABEL, outputCol="label", handleInvalid="keep"
    ).fit(train_df)
    known_label = F.when(F.col("label") < len(indexer.labels), F.col("label"))
    return indexer.transform(df).withColumn("label", known_label.cast("int"))


def _build_stages(vector_type: str, options: TrainingOptions) -> list:
    if vector_type == INDEXED:
        return [
            _build_flag_indexer(),
            _build_assembler([*_INDEX_COLUMNS, *NUMBERS], INDEXED),
        ]
    if vector_type == MINMAX:
        return [
            *_build_stages(INDEXED, options),
            MinMaxScaler(inputCol=INDEXED, outputCol=MINMAX),
        ]
    if vector_type == ONE_HOT:
        encoder = OneHotEncoder(
            inputCols=_INDEX_COLUMNS, outputCols=_ONE_HOT_COLUMNS, dropLast=False
        )
        return [
            _build_flag_indexer(),
            encoder,
            _build_assembler([*_ONE_HOT_COLUMNS, *NUMBERS], ONE_HOT),
        ]
    if vector_type == STANDARDIZED:
        return [
            *_build_stages(ONE_HOT, options),
            _build_standard_scaler(ONE_HOT, STANDARDIZED, options),
        ]
    if vector_type == TEXT:
        assembler = _build_assembler(list(VECTOR_COLUMNS.values()), "text_vectors")
        return [assembler, _build_standard_scaler("text_vectors", TEXT, options)]
    if vector_type == COMBINED:
        stages = [*_build_stages(STANDARDIZED, options), *_build_stages(TEXT, options)]
        return [*stages, _build_assembler([STANDARDIZED, TEXT], COMBINED)]
    raise ValueError(f"unknown kind of feature vector: {vector_type}")


def _build_flag_indexer() -> StringIndexer:
    """Build an indexer ordered by descending frequency. Nulls and unseen values share an index."""
    return StringIndexer(
        inputCols=list(FLAGS), outputCols=_INDEX_COLUMNS, handleInvalid="keep"
    )


def _build_assembler(input_cols: list[str], output_col: str) -> VectorAssembler:
    """Build an assembler that maps nulls to NaN, so unscorable rows do not fail the job."""
    return VectorAssembler(
        inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
    )


def _build_standard_scaler(
    input_col: str, output_col: str, options: TrainingOptions
) -> StandardScaler:
    return StandardScaler(
        inputCol=input_col,
        outputCol=output_col,
        withMean=options.centre,
        withStd=options.scale,
    )


def _create_placeholder_row(spark: SparkSession) -> DataFrame:
    """Create one row of null strings and zeros, since scalers cannot fit an empty DataFrame."""
    return spark.range(1).select(
        "id",
        *(F.lit(None).cast("string").alias(name) for name in (*FLAGS, *TEXTS)),
        *(F.lit(0.0).alias(name) for name in NUMBERS),
    )
