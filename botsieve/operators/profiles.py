"""Current account profiles derived from the profile lookup history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import FLAGS
from botsieve.functions.text import clean_description
from botsieve.functions.values import format_flag
from botsieve.operators.keyed import last_per_key

_LOOKUP_COLUMNS = ("account_id", "fetched_at", "lookup_error")


def is_successful_lookup() -> Column:
    """Check whether a lookup returned a profile."""
    return F.col("lookup_error").isNull()


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return each account's latest lookup, with the profile columns set to null if it failed."""
    latest = last_per_key(lookups, "account_id", ["fetched_at"])
    profile_cols = [name for name in latest.columns if name not in _LOOKUP_COLUMNS]
    return latest.withColumns(
        {name: F.when(is_successful_lookup(), F.col(name)) for name in profile_cols}
    )


def get_current_profiles(lookups: DataFrame) -> DataFrame:
    """Return the profile of each account whose latest lookup succeeded."""
    return drop_failed_lookups(last_per_key(lookups, "account_id", ["fetched_at"]))


def drop_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Keep only the lookups that returned a profile."""
    return lookups.filter(is_successful_lookup()).drop("lookup_error")


def build_profile_features(profiles: DataFrame) -> DataFrame:
    """Apply the training file's column names, format flags as strings and clean the description."""
    return (
        profiles.withColumnRenamed("followers_count", "follower_count")
        .withColumns({flag: format_flag(F.col(flag)) for flag in FLAGS})
        .withColumn("description", clean_description("description"))
    )
