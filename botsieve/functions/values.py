"""Expressions for parsing, account age and verdicts. Parsers return null for malformed input."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.domain import AS_OF, BOT, HUMAN, HUMAN_THRESHOLD, UNKNOWN

# Spark's casts accept more than the training file allows ("1d", "nan", a date without a time), so
# validate the format before casting.
_COUNT = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_POSITIVE_INTEGER = r"\A0*+[1-9][0-9]*\z"


def empty_as_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.when(text != "", text)


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign. ``12.0`` and ``1,204`` are invalid."""
    return F.when(text.rlike(_COUNT), text.try_cast("int"))


def parse_rate(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def parse_account_id(text: Column) -> Column:
    """Parse a digits-only account ID as a positive 64-bit integer."""
    return F.when(text.rlike(_POSITIVE_INTEGER), text.try_cast("bigint"))


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, avoiding the time zone conversion in ``date_format``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def is_before(column: str, cutoff: datetime) -> Column:
    """Check whether a timestamp column is before ``cutoff``, treating both as timezone-naive."""
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def format_flag(flag: Column) -> Column:
    """Format a boolean as the string ``True`` or ``False``, preserving nulls."""
    return F.when(flag, "True").when(~flag, "False")


def age_days(created_at: Column, as_of: Column | date = AS_OF) -> Column:
    """Return the account age in calendar days at ``as_of``; negative if it was created later."""
    return F.datediff(F.lit(as_of).cast("date"), created_at.cast("date"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def verdict(p_human: Column) -> Column:
    """Map a probability to a label: ``unknown`` if null, ``human`` above 0.5, otherwise ``bot``."""
    return (
        F.when(p_human.isNull(), UNKNOWN)
        .when(p_human > HUMAN_THRESHOLD, HUMAN)
        .otherwise(BOT)
    )
