"""Spark SQL registration of the text and account age functions."""

from pyspark.sql import SparkSession

from botsieve.functions import text
from botsieve.functions.stemming import porter_stems_udf

# Signature and body of each SQL function, using the same regex patterns as the column functions.
# Catalyst inlines them, so only stem_text needs a Python worker.
_DEFINITIONS = {
    "ascii_only(text STRING) RETURNS STRING": f"""
        regexp_replace(coalesce(text, ''), r'{text.NON_ASCII}', '')""",
    "squeeze(text STRING) RETURNS STRING": f"""
        trim(regexp_replace(text, r'{text.IRREGULAR_WHITESPACE}', ' '))""",
    "clean_post(text STRING) RETURNS STRING": f"""
        regexp_replace(regexp_replace(regexp_replace(
            btrim(lower(ascii_only(text)), '{text.WHITESPACE_CHARACTERS}'),
            r'{text.PUNCTUATION_OR_LINE_FEED}', ' '),
            r'{text.HTTP_START}', ' '),
            r'{text.WWW_START}', ' ')""",
    "clean_description(text STRING) RETURNS STRING": f"""
        squeeze(regexp_replace(ascii_only(text), r'{text.LINK_OR_MENTION}', ''))""",
    "stem_text(text STRING) RETURNS STRING": f"""
        array_join(array_append(porter_stems(
            regexp_extract_all(lower(coalesce(text, '')), r'{text.UNICODE_WORD}', 0)), ''), ' ')""",
    "account_age_days(created_at TIMESTAMP_NTZ, as_of DATE) RETURNS INT": """
        datediff(as_of, cast(created_at AS DATE))""",
    "set_cosine(a ARRAY<STRING>, b ARRAY<STRING>) RETURNS DOUBLE": """
        coalesce(try_divide(
            array_size(array_intersect(a, b)),
            sqrt(double(array_size(array_distinct(a))) * array_size(array_distinct(b)))), 0)""",
}


def register_functions(spark: SparkSession) -> None:
    """Register the SQL functions in this session. This is idempotent."""
    spark.udf.register("porter_stems", porter_stems_udf())
    for signature, body in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
