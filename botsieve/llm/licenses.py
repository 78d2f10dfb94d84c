"""License detection using prioritised signature rules.

Text is tokenized into words, with ASCII letters lowercased. A rule runs only on texts that contain
all its keywords, so most texts skip the rule regexes entirely. A detection is suppressed if it is
contained in one of equal or higher priority, or overlaps one of higher priority. Base phrase
detections are never suppressed.

Uses only built-in Spark expressions in a single scan, without shuffling text. Null text is treated
as empty, and long text is not truncated. Rows are deduplicated by id and text, a null id is treated
like any other id, other columns are ignored, and empty input returns no rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.corpus import select_key_and_text
from botsieve.llm.license_rules import CONFIDENCE, RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_detections(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return unsuppressed detections: ``doc_id``, ``label``, ``start``, ``end``, ``confidence``.

    Positions are zero-based word offsets with exclusive ends. ``is_base`` flags base phrases.
    """
    retained_df = _resolve_detections(docs, rules).filter("stays")
    return retained_df.select(
        "key.doc_id", "label", "start", "end", "confidence", "is_base"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate license detections per document.

    Returns ``doc_id``, ``n_words``, the base phrase count ``n_base``, the start offsets of the
    first and last base phrases (``first_word``, ``last_word``), the sorted arrays ``base_labels``
    and ``labels``, and ``score``, the maximum confidence or 0 if nothing was detected.
    """

    def when_base(name: str) -> Column:
        return F.when(F.col("stays") & F.col("is_base"), F.col(name))

    def when_retained(name: str) -> Column:
        return F.when(F.col("stays"), F.col(name))

    aggregations = [
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count(when_base("start")).alias("n_base"),
        F.min(when_base("start")).alias("first_word"),
        F.max(when_base("start")).alias("last_word"),
        F.sort_array(F.collect_set(when_base("label"))).alias("base_labels"),
        F.sort_array(F.collect_set(when_retained("label"))).alias("labels"),
        F.coalesce(F.max(when_retained("confidence")), F.lit(0.0)).alias("score"),
    ]
    summaries = _resolve_detections(docs, rules).groupBy("key").agg(*aggregations)
    return summaries.select("key.doc_id", *summaries.columns[1:])


def _resolve_detections(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Resolve overlaps, flagging retained detections in ``stays``.

    Returns at least one row per document.
    """
    rule_window = Window.partitionBy("key", "rule_no").orderBy("place")
    end = F.when(
        F.col("size").isNotNull(), F.sum(F.col("gap") + F.col("size")).over(rule_window)
    )
    spans = (
        _find_matches(docs, rules)
        .withColumn("end", end)
        .withColumn("start", F.expr("end - size"))
    )

    # The forward window sorts enclosing spans before the spans they contain; rule order breaks ties.
    doc_window = Window.partitionBy("key")
    preceding = (Window.unboundedPreceding, -1)
    forward_window = doc_window.orderBy(
        "start", F.desc("end"), F.desc("priority"), "rule_no"
    )
    backward_window = doc_window.orderBy(F.desc("start"))
    start, end, priority = F.col("start"), F.col("end"), F.col("priority")

    def max_prev_end(min_level: int) -> Column:
        return F.max(F.when(priority >= min_level, end)).over(
            forward_window.rowsBetween(*preceding)
        )

    is_suppressed = F.lit(False)
    for level in CONFIDENCE:
        next_higher_start = F.min(F.when(priority > level, start)).over(backward_window)
        has_conflict = (
            (max_prev_end(level) >= end)
            | (max_prev_end(level + 1) > start)
            | (next_higher_start < end)
        )
        is_suppressed = F.when((priority == level) & has_conflict, True).otherwise(
            is_suppressed
        )
    is_reportable = end.isNotNull() & F.col("label").isNotNull()
    confidence_map = F.create_map(
        *(F.lit(part) for pair in CONFIDENCE.items() for part in pair)
    )
    is_retained = is_reportable & (F.col("is_base") | ~is_suppressed)
    return spans.withColumns(
        {"stays": is_retained, "confidence": confidence_map[priority]}
    )


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each match's rule, ``size`` in words, and ``gap`` from that rule's previous match."""
    keywords = sorted({word for rule in rules for word in rule.keywords})
    # Unicode lowercasing is much faster than ASCII-only lowercasing. It preserves the word count and
    # can only add keywords, so the exact form is needed only for texts that pass the prefilter.
    approx_words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    exact_words = F.regexp_extract_all(
        F.translate("text", _UPPER_CASE, _UPPER_CASE.lower()), F.lit(WORD_PATTERN), 0
    )

    def has_keywords(rule: Column) -> Column:
        return F.forall(
            rule["keywords"], lambda word: F.array_contains("keywords", word)
        )

    def count_spaces(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def match_rule(rule: Column) -> Column:
        fields = [
            rule[name].alias(name)
            for name in ("rule_no", "label", "priority", "is_base")
        ]
        matches = F.zip_with(
            F.split("line", rule["pattern"]),
            F.regexp_extract_all("line", rule["pattern"], 0),
            lambda gap, match: F.struct(
                *fields,
                count_spaces(gap).alias("gap"),
                count_spaces(match).alias("size"),
            ),
        )
        return F.when(F.regexp_like("line", rule["pattern"]), matches).otherwise(
            F.array()
        )

    line = F.concat(F.lit(" "), F.array_join(exact_words, " "), F.lit(" "))
    return (
        select_key_and_text(docs)
        .withColumn("words", approx_words)
        .withColumn(
            "keywords",
            F.array_intersect("words", F.split(F.lit(" ".join(keywords)), " ")),
        )
        .withColumn(
            "rules",
            F.when(
                F.size("keywords") > 0, F.filter(_rules_literal(rules), has_keywords)
            ),
        )
        .withColumn("line", F.when(F.size("rules") > 0, line))
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.flatten(F.transform("rules", match_rule)).alias("matches"),
        )
        .select("key", "n_words", F.posexplode_outer("matches").alias("place", "match"))
        .select("key", "n_words", "place", "match.*")
        .distinct()
        .repartition("key")
    )


def _rules_literal(rules: Sequence[Rule]) -> Column:
    """Build an array literal of rules. Each word in a line or match has one leading space."""
    rows = [
        rule._asdict() | {"rule_no": rule_no, "pattern": f" (?:{rule.pattern})(?= )"}
        for rule_no, rule in enumerate(rules)
    ]
    fields = "rule_no int, label string, priority int, is_base boolean, pattern string"
    return F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{fields}, keywords array<string>>>"
    )
