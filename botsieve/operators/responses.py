"""Parse raw JSON timeline poll responses into typed posts."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.json_bodies import select_json_fields
from botsieve.operators.keyed import last_per_key

POLLED_COLUMNS = (
    "response_id",
    "item_no",
    "post_id",
    "account_id",
    "created_at",
    "full_text",
    "lang",
    "retweeted_status_id",
    "urls",
    "user_mentions",
)

# Leaf fields are variants so that values of the wrong type are detected instead of silently cast.
ITEM_SCHEMA = """
    struct<
        id: variant, created_at: variant, full_text: variant, lang: variant,
        retweeted_status: struct<id: variant>,
        entities: struct<
            urls: array<struct<url: variant>>,
            user_mentions: array<struct<screen_name: variant>>>>
"""
_ITEM_FIELDS = frozenset(re.findall(r"(\w+):", ITEM_SCHEMA))

# API timestamp format: Sun Nov 05 20:34:03 +0000 2023.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIMESTAMP_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) \w{3} \d\d \d\d:\d\d:[0-5]\d "
    r"[+-](?:[01]\d|2[0-3])[0-5]\d (?!0000)\d{4}\z"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into one row per array element, or one row if it is not a JSON array.

    ``problem`` is null for valid posts. Otherwise it holds an error code, and ``raw_json`` holds
    the invalid element or body. For duplicate JSON keys, the last value is used. A response is
    ``too_large`` only if its known fields exceed Spark's parsing limit.
    """
    body = F.col("response_body")
    unparsed_body = F.when(F.col("parsed").isNull(), body)
    problem = (
        F.when(body.isNull() | (body == ""), "empty_body")
        .when(F.col("json").isNull() & F.col("reduced").isNull(), "invalid_json")
        .when(F.col("json").isNull(), "too_large")
        .when(F.col("items").isNull(), "not_an_array")
    )
    # The parser stops after the first value and ignores trailing text. To detect it, wrap the body
    # in an array and check that the last element is the body's own hash.
    wrapped = F.try_parse_json(F.format_string("[%s,%s]", body, F.xxhash64(body)))
    parts = F.col("parts")
    is_fully_parsed = (F.size(parts) == 2) & (
        F.get(parts, 1).try_cast("bigint") == F.xxhash64(body)
    )
    bodies = (
        responses.withColumn("parts", wrapped.try_cast("array<variant>"))
        .withColumn("parsed", F.when(is_fully_parsed, F.get(parts, 0)))
        .withColumn("reduced", select_json_fields(unparsed_body, _ITEM_FIELDS))
        .withColumn("json", F.coalesce("parsed", F.try_parse_json("reduced")))
        .withColumn("items", F.col("json").try_cast("array<variant>"))
        .withColumn("body_problem", problem)
        .withColumn("bad_body", F.when(F.col("items").isNull(), body))
    )
    elements = bodies.select(
        "response_id",
        "account_id",
        "fetched_at",
        "body_problem",
        "bad_body",
        F.posexplode_outer("items").alias("place", "element"),
    )
    is_empty_array = F.col("place").isNull() & F.col("body_problem").isNull()
    return _cast_elements(elements.filter(~is_empty_array))


def get_latest_polled_posts(parsed: DataFrame) -> DataFrame:
    """Return the latest version of each valid post, in the post archive schema."""
    valid_posts = parsed.filter(F.col("problem").isNull()).select(
        *POLLED_COLUMNS, "fetched_at"
    )
    first_seen = F.min("fetched_at").alias("received_at")
    latest = last_per_key(
        valid_posts, "post_id", ["fetched_at", "response_id", "item_no"], first_seen
    )
    return latest.select(
        "post_id",
        "account_id",
        "created_at",
        "received_at",
        "full_text",
        "lang",
        "retweeted_status_id",
        F.struct("urls", "user_mentions").alias("entities"),
    )


def _cast_elements(elements: DataFrame) -> DataFrame:
    item = F.col("item")
    problem = F.coalesce(
        "body_problem",
        F.when(item.isNull(), "not_an_object")
        .when(F.col("post_id").isNull(), "bad_id")
        .when(F.col("created_at").isNull(), "bad_created_at"),
    )
    raw_json = F.when(
        F.col("problem").isNotNull(), F.coalesce("bad_body", F.to_json("element"))
    )
    return (
        elements.withColumn("item", F.col("element").try_cast(ITEM_SCHEMA))
        .withColumn(
            "time_fields", _split_timestamp(_variant_to_string(item["created_at"]))
        )
        .withColumns(
            {
                "item_no": F.col("place") + 1,
                "post_id": _variant_to_integer(item["id"]),
                "created_at": _to_utc_timestamp(F.col("time_fields")),
                "full_text": _variant_to_string(item["full_text"]),
                "lang": _variant_to_string(item["lang"]),
                "retweeted_status_id": _variant_to_integer(
                    item["retweeted_status"]["id"]
                ),
                "urls": _variants_to_strings(item["entities"]["urls"]["url"]),
                "user_mentions": _variants_to_strings(
                    item["entities"]["user_mentions"]["screen_name"]
                ),
            }
        )
        .withColumn("problem", problem)
        .select(*POLLED_COLUMNS, "fetched_at", "problem", raw_json.alias("raw_json"))
    )


def _variant_to_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variants_to_strings(values: Column) -> Column:
    return F.coalesce(
        F.array_compact(F.transform(values, _variant_to_string)), F.array()
    )


def _split_timestamp(raw_timestamp: Column) -> Column:
    return F.when(
        raw_timestamp.rlike(_TIMESTAMP_PATTERN), F.split(raw_timestamp, "[ :]")
    )


def _to_utc_timestamp(fields: Column) -> Column:
    month = F.array_position(F.lit(list(_MONTHS)), F.get(fields, 1)).cast("int")
    day, hour, minute, second, zone, year = (
        F.get(fields, i).try_cast("int") for i in range(2, 8)
    )
    utc_offset_minutes = (zone / 100).cast("int") * 60 + zone % 100
    local_timestamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.timestamp_add("MINUTE", -utc_offset_minutes, local_timestamp)
