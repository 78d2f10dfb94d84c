"""Training file preparation: type casting, validation, deduplication and train/test split."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import (
    AS_OF,
    COUNTS,
    FLAG_VALUES,
    FLAGS,
    FOLDS,
    LABEL,
    LABELS,
    NUMBERS,
    RATES,
    TEST,
    TEXTS,
    TRAIN,
    TRAIN_PERCENT,
)
from botsieve.functions.text import null_as_empty
from botsieve.functions.values import (
    age_days,
    empty_as_null,
    parse_count,
    parse_rate,
    parse_timestamp,
)
from botsieve.operators.keyed import first_per_key, narrow, fill_missing_keys
from botsieve.operators.labels import is_labelled
from botsieve.storage.folders import checkpoint

_VALUE_CLASSES = ("n_missing", "n_malformed", "n_out_of_range", "n_valid")


def cast_lines(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Parse counts and rates in place, add ``age_days``, and convert empty categories to null."""
    categorical_cols = [name for name in (LABEL, *FLAGS) if name in lines.columns]
    return lines.withColumns(
        {
            **{name: parse_count(F.col(name)) for name in COUNTS},
            **{name: parse_rate(F.col(name)) for name in RATES},
            **{name: empty_as_null(F.col(name)) for name in categorical_cols},
            "age_days": age_days(parse_timestamp(F.col("created_at")), as_of),
        }
    )


def keep_first_lines(lines: DataFrame) -> DataFrame:
    """Keep each account's first line, valid or not, and add its line count as ``n_lines``."""
    return first_per_key(lines, "id", ["line_no"], F.count("*").alias("n_lines"))


def has_all_numbers() -> Column:
    """Return whether all nine required numeric features of a typed row are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in NUMBERS))


def prepare_rows(
    lines: DataFrame, as_of: date = AS_OF, folds: int = FOLDS
) -> DataFrame:
    """Return one typed row per account whose first line is labelled and complete.

    ``split`` and ``fold`` are derived from a hash of the id. Unlike a random split, this does not
    depend on partitioning or on other rows, so assignments stay stable as the file grows.
    """
    digest = F.substring(F.md5(F.col("id").cast("string")), 1, 8)
    bucket = F.conv(digest, 16, 10).cast("bigint") % 100
    is_train_bucket = F.col("bucket") < TRAIN_PERCENT
    return (
        keep_first_lines(cast_lines(lines, as_of))
        .filter(_rejection_reason().isNull())
        .withColumn("bucket", bucket)
        .select(
            "id",
            LABEL,
            *NUMBERS,
            *FLAGS,
            *(null_as_empty(name).alias(name) for name in TEXTS),
            F.when(is_train_bucket, TRAIN).otherwise(TEST).alias("split"),
            F.when(is_train_bucket, F.col("bucket") % folds).cast("int").alias("fold"),
        )
    )


def get_rejected_lines(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return the raw lines that :func:`prepare_rows` rejects, each with a ``reason``."""
    first_lines = keep_first_lines(cast_lines(lines, as_of))
    first_lines = first_lines.select(
        "line_no", "n_lines", _rejection_reason().alias("fault")
    )
    reason = (
        F.when(F.col("id").isNull(), "bad_id")
        .when(F.col("n_lines").isNull(), "repeated_id")
        .otherwise(F.col("fault"))
    )
    validation_results = lines.join(first_lines, "line_no", "left").select(
        "line_no", reason.alias("reason")
    )
    rejections = checkpoint(validation_results.filter(F.col("reason").isNotNull()))
    return narrow(lines, rejections, "line_no").join(rejections, "line_no")


def is_train() -> Column:
    """Return whether a prepared row belongs to the training split."""
    return F.col("split") == TRAIN


def build_validation_report(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Count missing, malformed, out-of-range and valid values per column in one pass."""
    # Each check is null for a malformed value; otherwise it indicates whether the value is in range.
    range_checks = {
        LABEL: F.when(F.col(LABEL).isin(*LABELS), True),
        "created_at": age_days(parse_timestamp(F.col("created_at")), as_of) >= 0,
        **{name: parse_count(F.col(name)) >= 0 for name in COUNTS},
        **{name: parse_rate(F.col(name)).between(0, 1) for name in RATES},
        **{name: F.when(F.col(name).isin(*FLAG_VALUES), True) for name in FLAGS},
    }
    checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            (null_as_empty(name) == "").alias("missing"),
            check.alias("in_range"),
        )
        for name, check in range_checks.items()
    )
    is_missing = F.col("missing")
    is_in_range = F.col("in_range")
    conditions = (
        is_missing,
        ~is_missing & is_in_range.isNull(),
        ~is_in_range,
        is_in_range,
    )
    counts = (
        lines.select(F.inline(F.array(*checks)))
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(cond).alias(name)
                for name, cond in zip(_VALUE_CLASSES, conditions)
            )
        )
    )
    return fill_missing_keys(counts, column_name=range_checks).fillna(0)


def _rejection_reason() -> Column:
    """Return the reason a typed line is unusable for training, or null if it is valid."""
    return (
        F.when(F.col("id").isNull(), "bad_id")
        .when(~is_labelled(), "bad_label")
        .when(~has_all_numbers(), "unreadable_number")
    )
