"""Parsing of raw label lists and matching of their accounts to profile lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import LABEL, LABELS
from botsieve.functions.text import null_as_empty
from botsieve.functions.values import empty_as_null, parse_account_id
from botsieve.operators.keyed import first_per_key, last_per_key, salted_join
from botsieve.operators.profiles import get_latest_lookups

STATUS_ACCEPTED = "ok"

# Match a CSV record in which quotes either enclose a whole field or are escaped by doubling, and
# capture its first two fields. Spark's CSV parser tolerates bad quotes, so it cannot report them.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"\A({_FIELD_PATTERN})(?:,({_FIELD_PATTERN}))?(?:,(?:{_FIELD_PATTERN}))*+\z"
)


def is_labelled() -> Column:
    """Return whether the label is exactly ``bot`` or ``human``. The result is never null."""
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(*LABELS)


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse Latin-1 ``id,label`` lines into ``id_text``, ``account_id`` and ``account_type``.

    ``status`` is the first of ``empty``, ``bad_quotes``, ``bad_id``, ``bad_label`` and ``ok``
    that applies.
    """
    record = F.regexp_replace(
        null_as_empty(F.decode("raw_line", "ISO-8859-1")), r"\r\z", ""
    )
    status = (
        F.when(F.trim("record") == "", "empty")
        .when(~F.col("record").rlike(_RECORD_PATTERN), "bad_quotes")
        .when(F.col("account_id").isNull(), "bad_id")
        .when(~is_labelled(), "bad_label")
        .otherwise(STATUS_ACCEPTED)
    )
    return (
        lines.withColumn("record", record)
        .withColumns(
            {"id_text": _extract_field("record", 1), LABEL: _extract_field("record", 2)}
        )
        .withColumn("account_id", parse_account_id(F.col("id_text")))
        .withColumn("status", status)
        .drop("record")
    )


def get_first_labels(entries: DataFrame) -> DataFrame:
    """Return the first valid label for each account in a label list."""
    valid_entries = entries.filter(F.col("account_id").isNotNull() & is_labelled())
    return first_per_key(valid_entries, "account_id", ["entry_no"]).select(
        "account_id", LABEL
    )


def get_latest_accepted_labels(parsed_lines: DataFrame) -> DataFrame:
    """Return each account's last accepted label and accepted line count (``n_lines``) in a batch."""
    accepted = parsed_lines.filter(F.col("status") == STATUS_ACCEPTED)
    latest = last_per_key(
        accepted, "account_id", ["line_no"], F.count("*").alias("n_lines")
    )
    return latest.select("account_id", LABEL, "n_lines")


def get_lookup_status(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each label entry's lookup status: ``found``, or the reason it has no profile."""
    latest = get_latest_lookups(lookups)
    status = (
        F.when(F.col("account_id").isNull(), "no_id")
        .when(F.col("fetched_at").isNull(), "never_fetched")
        .when(F.col("lookup_error").isNotNull(), "failed")
        .otherwise("found")
    )
    return salted_join(entries, latest, ["account_id"], spread_by="entry_no").select(
        "entry_no",
        "account_id",
        LABEL,
        status.alias("status"),
        "lookup_error",
        "screen_name",
    )


def _extract_field(record_col: str, group_index: int) -> Column:
    """Extract, unquote and trim a field of a well-formed record; null if missing or empty."""
    raw_field = F.regexp_extract(record_col, _RECORD_PATTERN, group_index)
    unquoted = F.regexp_replace(F.regexp_replace(raw_field, r'\A"|"\z', ""), '""', '"')
    return empty_as_null(F.trim(unquoted))
