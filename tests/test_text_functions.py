"""Tests for text cleaning and value parsing, as column functions and registered SQL functions."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from botsieve.functions import text, values
from botsieve.functions.sql import register_functions
from botsieve.functions.stemming import stem_text
from botsieve.operators.tokens import tokenize_text
from botsieve.sources.tables import create_small_table
from tests.odd_tables import generate_edge_case_text
from tests.support import index_by_key


def evaluate(spark, function, inputs) -> dict:
    df = create_small_table(spark, ({"text": value} for value in inputs), "text string")
    return index_by_key(
        df.withColumn("result", function(F.col("text"))), "text", "result"
    )


def assert_maps(spark, function, expected: dict) -> None:
    assert evaluate(spark, function, expected) == expected


def test_clean_post_preserves_spacing_and_link_fragments(spark):
    expected = {
        "See https://made.up/AbC @Zed!": "see     made up abc  zed ",
        "\t one\ntwo\tthree \r\n": "one two\tthree",
        "wwwhat httpd http www": "    http www",
        "café 😀 snake_case": "caf  snake_case",
        None: "",
    }
    assert_maps(spark, text.clean_post, expected)


def test_links_first_removes_entire_links_and_mentions(spark):
    sample = "See https://made.up/AbC @Zed!! It's"
    assert_maps(
        spark,
        text.clean_post_links_first,
        {sample: "see it s", "@ www": "www", None: ""},
    )
    assert_maps(spark, text.count_links_and_mentions, {sample: 2, "@ www": 0, None: 0})


def test_clean_description_preserves_case_and_punctuation(spark):
    expected = {
        'Dev @zed | https://made.up/c, "quoted"\nline2 ❤': 'Dev | "quoted" line2',
        "HTTP://UP.made www.x.y mail me@x.made htt://z @": "HTTP://UP.made mail me @",
        None: "",
    }
    assert_maps(spark, text.clean_description, expected)


def test_squeeze_normalizes_all_whitespace(spark):
    assert_maps(
        spark, text.squeeze, {" a \t b\x0bc\r\n": "a b c", "a b": "a b", "\t": ""}
    )


def test_long_text_is_not_truncated(spark):
    long_text = "Ponies run! " * 50_000
    assert_maps(spark, stem_text, {long_text: "poni run " * 50_000})
    assert_maps(spark, text.clean_post, {"www" + "x" * 500_000 + " end": "  end"})


def test_typed_name_key(spark):
    expected = {
        " @ZeD\t": "zed",
        "@@zed": "@zed",
        "@ zed": " zed",
        "ÉZ": "Éz",
        None: "",
    }
    assert_maps(spark, text.typed_name_key, expected)


def test_stem_text_splits_on_non_alphanumeric_characters(spark):
    expected = {
        "Ponies_RUNNING, ok!": "poni run ok ",
        "cafés ½": "cafe s ½ ",
        None: "",
    }
    assert_maps(spark, stem_text, expected)


@pytest.mark.parametrize(
    ("stop_words_first", "tokens"),
    [(False, ["thi", "na", "v"]), (True, ["have", "na", "v"])],
)
def test_order_of_stemming_and_stop_word_removal(spark, stop_words_first, tokens):
    def tokenize(_):
        return tokenize_text("text", {"this", "have"}, stop_words_first)

    assert_maps(spark, tokenize, {"This having naïve": tokens, None: []})


def test_parse_count(spark):
    invalid_inputs = ["12.0", "1,204", "2147483648", "7\n", "٣", "+", "", None]
    expected = {
        " 7 ": 7,
        "+0": 0,
        "-2147483648": -(2**31),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, values.parse_count, expected)


def test_parse_rate(spark):
    invalid_inputs = ["nan", "inf", "1e999", "0,25", "1d", "0x1p1", ".", "", None]
    expected = {
        ".5": 0.5,
        "1. ": 1.0,
        "7.5e-05": 7.5e-05,
        "-2": -2.0,
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, values.parse_rate, expected)


def test_age_counts_calendar_days(spark):
    invalid_inputs = [
        "2019-02-29 10:00:00",
        "2020-01-01",
        "2020-01-01T10:00:00",
        "",
        None,
    ]
    expected = {
        "2024-01-01 23:59:59": 0,
        "2023-12-31 23:59:59": 1,
        "2024-01-03 00:00:00": -2,
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(
        spark, lambda col: values.age_days(values.parse_timestamp(col)), expected
    )


def test_score_at_threshold_is_classified_as_bot(spark):
    expected = {"0.5": "bot", "0.5000001": "human", None: "unknown"}
    assert_maps(spark, lambda col: values.verdict(col.cast("double")), expected)


@pytest.mark.parametrize(
    "function",
    [text.ascii_only, text.squeeze, text.clean_post, text.clean_description, stem_text],
)
def test_sql_functions_match_column_functions(spark, function):
    register_functions(spark)
    rng = Random(1)
    expected = evaluate(
        spark, function, {generate_edge_case_text(rng) for _ in range(500)}
    )
    assert_maps(spark, lambda _: F.expr(f"{function.__name__}(text)"), expected)


def test_sql_age_and_cosine(spark):
    register_functions(spark)
    row = spark.sql(
        """
        SELECT account_age_days(TIMESTAMP_NTZ '2020-01-01 23:00:00', :as_of),
               set_cosine(array('a', 'b', 'b'), array('b', 'c')),
               set_cosine(array('a'), array())
        """,
        args={"as_of": date(2020, 2, 1)},
    ).first()
    assert tuple(row) == (31, 0.5, 0.0)
