"""Jobs that derive current profiles from lookups and resolve IDs and screen names to accounts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import AS_OF, CUTOFF, ONLINE_TIMELINE_LIMIT
from botsieve.functions.sql import register_functions
from botsieve.functions.text import clean_description
from botsieve.functions.values import is_before
from botsieve.operators.as_of import compute_features_as_of
from botsieve.operators.labels import get_lookup_status
from botsieve.operators.merges import merge_lookups
from botsieve.operators.profiles import drop_failed_lookups
from botsieve.operators.requests import distinct_requests, name_directory, resolve
from botsieve.plans.inputs import read_current_profiles
from botsieve.sources import schemas
from botsieve.sources.tables import read_table
from botsieve.storage.folders import resolve_output_folder
from botsieve.storage.keyed_table import KeyedTable


def current_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert each account's latest lookup into ``profiles`` and return the successful ones.

    Every run merges all lookups, so late-arriving data is never missed. Lookups are split into
    two batches by fetch time at ``cutoff``; a batch with no changes creates no commit.
    """
    table_path = f"{resolve_output_folder(spark, output_dir)}/profiles"
    table = KeyedTable(spark, table_path, schemas.ACCOUNT_PROFILES, "account_id")
    lookups = read_table(spark, data_dir, "account_profiles")
    is_before_cutoff = is_before("fetched_at", cutoff)
    merge_lookups(table, lookups.filter(is_before_cutoff))
    merge_lookups(table, lookups.filter(~is_before_cutoff))
    return drop_failed_lookups(table.read())


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip emoji, links and mentions from the description of every current profile."""
    profiles = read_current_profiles(spark, data_dir)
    return profiles.select(
        "account_id", clean_description("description").alias("description")
    )


def sql_account_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Register the SQL functions and compute each current profile's age and description stems."""
    register_functions(spark)
    return spark.sql(
        """
        SELECT account_id,
               account_age_days(created_at, :as_of) AS age_days,
               stem_text(clean_description(description)) AS description_stems
        FROM {current}
        """,
        args={"as_of": as_of},
        current=read_current_profiles(spark, data_dir),
    )


def resolve_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled account's lookup status, showing why a dataset build would drop it."""
    return get_lookup_status(
        read_table(spark, data_dir, "account_labels"),
        read_table(spark, data_dir, "account_profiles"),
    )


def resolve_check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve screen names from the check form to accounts, retaining unmatched requests."""
    resolved = _resolve_requests(spark, data_dir)
    return resolved.select("request_id", "name_key", "account_id", "screen_name")


def request_features_as_of(
    spark: SparkSession, data_dir: str, depth: int = ONLINE_TIMELINE_LIMIT
) -> DataFrame:
    """Compute point-in-time features for past checks, using only data available at request time."""
    return compute_features_as_of(
        _resolve_requests(spark, data_dir).filter(F.col("account_id").isNotNull()),
        read_table(spark, data_dir, "account_profiles"),
        read_table(spark, data_dir, "posts"),
        depth,
    )


def _resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    name_lookup = name_directory(read_table(spark, data_dir, "account_profiles"))
    requests = distinct_requests(read_table(spark, data_dir, "check_requests"))
    return resolve(
        requests, name_lookup.select("name_key", "account_id", "screen_name")
    )
