"""A language detector trained on posts that the service has tagged with a language."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import UNDETERMINED
from botsieve.functions.text import ascii_words, null_as_empty
from botsieve.sources.tables import collect_bounded
from botsieve.storage.commits import CommitFolder

# The model has one weight per language and hash bucket, regardless of corpus size.
HASH_BUCKETS = 1 << 16
MAX_LANGUAGES = 256
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageDetector:
    """Multinomial naive Bayes over hashed term frequencies."""

    pipeline: PipelineModel

    def guess(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``guess``, the predicted language of the cleaned text; null if it has no letters."""
        predictions_df = self.pipeline.transform(
            df.withColumn("terms", _tokenize(text_col))
        )
        language = F.when(_has_letters(text_col), F.col("guess"))
        return predictions_df.select(*df.columns, language.alias("guess"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector as the folder's latest commit."""
        with CommitFolder(spark, folder).writing() as path:
            self.pipeline.save(path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageDetector":
        """Load the detector from the folder's latest commit."""
        return cls(PipelineModel.load(CommitFolder(spark, folder).latest().path))


def fit_language_detector(posts_df: DataFrame, text_col: str) -> LanguageDetector:
    """Fit a detector on posts with a usable ``lang`` and a letter in their cleaned text."""
    tagged_df = posts_df.filter(
        (F.col("lang") != UNDETERMINED) & _has_letters(text_col)
    )
    tags = collect_bounded(
        tagged_df.select("lang").distinct(), MAX_LANGUAGES, "language tags"
    )
    languages = sorted(row.lang for row in tags)
    if not languages:
        raise ValueError("no readable post has a language tag to learn from")
    labelled_df = StringIndexerModel.from_labels(languages, "lang", "label").transform(
        tagged_df
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS),
        NaiveBayes(smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(inputCol="prediction", outputCol="guess", labels=languages),
    ]
    train_df = labelled_df.select("label", _tokenize(text_col).alias("terms"))
    return LanguageDetector(Pipeline(stages=stages).fit(train_df))


def _has_letters(text_col: str) -> Column:
    return F.col(text_col).rlike("[a-z]")


def _tokenize(text_col: str) -> Column:
    return ascii_words(null_as_empty(text_col))
