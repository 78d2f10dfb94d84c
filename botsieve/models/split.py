"""Split prepared rows into train and test sets and partition them for training."""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from botsieve.domain import TEXTS
from botsieve.models.options import TrainingOptions
from botsieve.operators.training_rows import is_train
from botsieve.storage.folders import checkpoint

# Minimum training rows that justify a task, for passes with high and low per-row cost.
ROWS_PER_HEAVY_TASK = 750
ROWS_PER_LIGHT_TASK = 15_000
MAX_ROWS_PER_TASK = 100_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainTestSplit:
    """Checkpointed train and test sets, their row counts and the options used to prepare them."""

    train: DataFrame
    test: DataFrame
    fold_sizes: dict[int, int]
    n_test: int
    options: TrainingOptions

    @property
    def n_train(self) -> int:
        """The total number of training rows across all folds."""
        return sum(self.fold_sizes.values())

    def require_train_rows(self) -> None:
        """Raise a descriptive error if the training set is empty."""
        if self.n_train == 0:
            raise ValueError(
                "no labelled and complete account falls into the train split"
            )

    def tasks(self, rows_per_task: int) -> int:
        """Return the number of partitions that :meth:`arranged` produces."""
        return choose_partition_count(
            self.train.sparkSession, self.n_train, rows_per_task, MAX_ROWS_PER_TASK
        )

    def arranged(self, train_df: DataFrame, rows_per_task: int) -> DataFrame:
        """Repartition and checkpoint the training rows for iterative fitting.

        Even with a seed, sampling depends on partitioning and row order. Rows are therefore
        partitioned and sorted by id only: on the same number of cores, the same training rows
        produce the same model, regardless of input order or the contents of the test set.
        """
        return checkpoint(_repartition_by_id(train_df, self.n_train, rows_per_task))


def split_train_test(
    prepared_df: DataFrame,
    with_texts: bool = False,
    options: TrainingOptions = TrainingOptions(),
) -> TrainTestSplit:
    """Checkpoint, count and split prepared rows, dropping the large text columns by default.

    Text is read only once, for tokenisation, so training rows with text are partitioned and sorted
    as in :meth:`TrainTestSplit.arranged` without a second checkpoint.
    """
    df = checkpoint(prepared_df if with_texts else prepared_df.drop(*TEXTS))
    fold_sizes = dict(df.groupBy("fold").count().collect())
    n_test = fold_sizes.pop(None, 0)
    split = TrainTestSplit(
        df.filter(is_train()), df.filter(~is_train()), fold_sizes, n_test, options
    )
    _log.info("%d train and %d test accounts", split.n_train, split.n_test)
    if with_texts:
        return replace(
            split,
            train=_repartition_by_id(split.train, split.n_train, ROWS_PER_HEAVY_TASK),
        )
    return replace(split, train=split.arranged(split.train, ROWS_PER_LIGHT_TASK))


def choose_partition_count(
    spark: SparkSession, size: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose one partition per core, adjusted to avoid tasks that are too small or too large."""
    parallelism = min(
        math.ceil(size / min_per_task), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(size / max_per_task), 1)


def _repartition_by_id(
    train_df: DataFrame, n_rows: int, rows_per_task: int
) -> DataFrame:
    n_partitions = choose_partition_count(
        train_df.sparkSession, n_rows, rows_per_task, MAX_ROWS_PER_TASK
    )
    return train_df.repartition(n_partitions, "id").sortWithinPartitions("id")
