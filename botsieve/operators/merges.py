"""Idempotent merges of incoming batches into stored tables.

Each merge returns the full resulting table, with the ``change_kind`` of every row.
Incoming labels and posts are read several times, so checkpoint them first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import LABEL, TRAINING_TIMELINE_LIMIT
from botsieve.functions.lancaster import Lexicon
from botsieve.operators.accounts import account_dataset
from botsieve.operators.keyed import salted_join, union_all
from botsieve.operators.profiles import get_latest_lookups
from botsieve.storage.folders import checkpoint
from botsieve.storage.keyed_table import (
    CHANGE_KIND,
    DELETE,
    INSERT,
    UPDATE,
    KeyedTable,
    apply_changes,
)


def merge_labels(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert each account's incoming label."""
    label_changed = F.col(LABEL) != F.col(f"stored.{LABEL}")
    return table.merge(_find_upserts(table, incoming, update_if=label_changed))


def merge_posts(archive: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert posts. For existing posts, update only ``full_text``, if changed and non-null."""
    text = F.col("full_text")
    text_changed = text.isNotNull() & ~text.eqNullSafe(F.col("stored.full_text"))
    is_insert = F.col(CHANGE_KIND) == INSERT
    preserved_cols = {
        name: F.when(is_insert, F.col(name)).otherwise(F.col("stored")[name])
        for name in incoming.columns
        if name not in (archive.key, "full_text")
    }
    return archive.merge(
        _find_upserts(archive, incoming, update_if=text_changed).withColumns(
            preserved_cols
        )
    )


def merge_lookups(table: KeyedTable, lookups: DataFrame) -> DataFrame:
    """Upsert each account's latest lookup, regardless of arrival order or batching.

    A failed lookup deletes the profile but keeps its timestamp and error as a tombstone.
    Otherwise an older, late-arriving successful lookup would restore the account.
    """
    is_newer = F.col("fetched_at") > F.col("stored.fetched_at")
    return table.merge(
        _find_upserts(
            table, checkpoint(get_latest_lookups(lookups)), update_if=is_newer
        )
    )


def refresh_dataset(
    table: KeyedTable,
    changed_accounts: DataFrame,
    labels: DataFrame,
    lookups: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    timeline_limit: int = TRAINING_TIMELINE_LIMIT,
) -> DataFrame:
    """Incrementally rebuild the training rows for ``changed_accounts`` only.

    ``lookups`` and ``posts`` must contain the full history. Rows for accounts that no longer have
    a current profile are deleted and returned with their old values. Rebuilt rows that are
    unchanged are reported as updates but are not rewritten.
    """
    account_ids = changed_accounts.select("account_id").distinct()
    entries = checkpoint(
        salted_join(labels, account_ids, ["account_id"], "entry_no", how="inner")
    )
    rebuilt = account_dataset(entries, lookups, posts, lexicon, timeline_limit)
    stored = table.read_keys(entries)

    joined = _pack_as_struct(rebuilt, table.key, "rebuilt").join(
        _pack_as_struct(stored, table.key, "stored"), table.key, "full"
    )
    change_kind = F.when(F.col("stored").isNull(), INSERT).when(
        F.col("rebuilt").isNull(), DELETE
    )
    changes = checkpoint(
        joined.select(
            F.inline(F.array(F.coalesce("rebuilt", "stored"))),
            change_kind.otherwise(UPDATE).alias(CHANGE_KIND),
            F.col("rebuilt").eqNullSafe(F.col("stored")).alias("is_same"),
        )
    )
    previous_snapshot = table.read()
    table.apply(changes.filter(~F.col("is_same")))
    return apply_changes(previous_snapshot, changes.drop("is_same"), table.key)


def find_changed_accounts(previous_counts: KeyedTable, *dfs: DataFrame) -> DataFrame:
    """Find accounts whose total ``n_rows`` across ``dfs`` does not match ``previous_counts``."""
    counts = count_rows_per_account(*dfs)
    return checkpoint(counts.join(previous_counts.read(), counts.columns, "left_anti"))


def count_rows_per_account(*dfs: DataFrame) -> DataFrame:
    """Count each account's rows across all ``dfs`` as ``n_rows``."""
    account_ids = union_all(df.select("account_id").dropna() for df in dfs)
    return account_ids.groupBy("account_id").agg(F.count("*").alias("n_rows"))


def _find_upserts(
    table: KeyedTable, incoming: DataFrame, update_if: Column
) -> DataFrame:
    """Return the incoming rows to insert or update, with any existing row in a ``stored`` struct.

    The table scan is filtered by the incoming keys to avoid shuffling the rest of the table.
    """
    stored = table.read_keys(incoming)
    joined = incoming.join(
        _pack_as_struct(stored, table.key, "stored"), table.key, "left"
    )
    change_kind = F.when(F.col("stored")[table.key].isNull(), INSERT).when(
        update_if, UPDATE
    )
    return joined.withColumn(CHANGE_KIND, change_kind).filter(
        F.col(CHANGE_KIND).isNotNull()
    )


def _pack_as_struct(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    return df.select(key, F.struct(*df.columns).alias(struct_col))
