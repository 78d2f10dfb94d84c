"""Readers for stop words and stemming rules, two static lists inlined into Spark expressions."""

from collections import defaultdict

from pyspark.sql import SparkSession

from botsieve.concurrency import map_concurrently
from botsieve.domain import ENGLISH
from botsieve.functions.lancaster import Lexicon, SuffixRule
from botsieve.operators.language import StopWords
from botsieve.sources.tables import collect_bounded, read_table

MAX_STOP_WORDS = 100_000
MAX_STEM_RULES = 10_000


def read_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Read the stop words, grouped by language."""
    df = read_table(spark, data_dir, "stop_words")
    words_by_language = defaultdict(set)
    for row in collect_bounded(df, MAX_STOP_WORDS, "stop words"):
        words_by_language[row.lang].add(row.word)
    return {language: frozenset(words) for language, words in words_by_language.items()}


def read_english_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Read the English stop words."""
    return read_stop_words(spark, data_dir).get(ENGLISH, frozenset())


def read_stem_rules(spark: SparkSession, data_dir: str) -> tuple[SuffixRule, ...]:
    """Read the suffix rules in evaluation order."""
    rows = collect_bounded(
        read_table(spark, data_dir, "stem_rules"), MAX_STEM_RULES, "stem rules"
    )
    rows.sort(key=lambda row: row.rule_no)
    return tuple(
        SuffixRule(*(row[field] for field in SuffixRule._fields)) for row in rows
    )


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the English stop words and stemming rules into a ``Lexicon``."""
    readers = read_english_stop_words, read_stem_rules
    return Lexicon(
        *map_concurrently(spark, lambda reader: reader(spark, data_dir), readers)
    )
