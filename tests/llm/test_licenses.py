"""Tests for the license scan and its rules."""

import re
from random import Random

from botsieve.llm import jobs
from botsieve.llm.license_rules import RULES, Rule
from botsieve.llm.licenses import WORD_PATTERN, license_detections, scan_licenses
from tests.llm.documents import create_documents, make_edge_case_rows, sort_rows
from tests.support import index_by_key, get_physical_plan

LABELS = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "CC BY, and elsewhere CC BY-ND": ["cc-by", "cc-by-nd"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This photograph is not in the public domain.": [],
    "Copyright (c) 2021. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Ein Haus mit Garten; submit license forms; MİT license; mit\xa0license": [],
}


def reference_detections(text: str | None, rules) -> list[tuple]:
    """Match every rule without its keyword prefilter, and resolve overlaps pairwise."""
    lowered = (text or "").encode().lower().decode()
    normalized = f" {' '.join(re.findall(WORD_PATTERN, lowered))} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_suppressed(start, end, rule_index, rule) -> bool:
        return any(
            (
                other_rule.priority > rule.priority
                and other_start < end
                and start < other_end
            )
            or (
                other_rule.priority == rule.priority
                and other_start <= start < end <= other_end
                and (other_end - other_start > end - start or other_index < rule_index)
            )
            for other_start, other_end, other_index, other_rule in detections
        )

    retained = (
        hit
        for hit in detections
        if hit[3].label and (hit[3].is_base or not is_suppressed(*hit))
    )
    return [(rule.label, start, end) for start, end, _, rule in retained]


def example(rule: Rule, rng: Random) -> str:
    """Generate text that matches a rule by randomly choosing among its pattern's alternatives."""
    text = re.sub(r"\{1,12\}|\+", "", rule.pattern)
    text = re.sub(r"\[(.)[^]]*\]", r"\1", text)
    text = re.sub(r"([^()])\?", lambda match: rng.choice([match[1], ""]), text)
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda match: rng.choice(match[1].split("|") + [""] * len(match[2])),
            text,
        )
    return rng.choice(text.split("|"))


def test_keyword_prefilter_has_no_false_negatives():
    rng = Random(1)
    assert len(RULES) > 300
    for rule in RULES * 20:
        text = example(rule, rng)
        assert re.fullmatch(rule.pattern, text) and set(rule.keywords) <= set(
            text.split()
        ), rule


def test_detections_match_reference(spark):
    rng = Random(2)
    rows = [
        (
            doc_id,
            "-".join(example(r, rng) for r in [rule, *rng.sample(RULES, 3)]).title(),
        )
        for doc_id, rule in enumerate(RULES)
    ]
    actual = license_detections(create_documents(spark, rows)).select(
        "doc_id", "label", "start", "end"
    )
    expected = [
        (doc_id, *hit)
        for doc_id, text in rows
        for hit in reference_detections(text, RULES)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_priority_and_containment_under_densely_overlapping_rules(spark):
    rng = Random(3)
    phrases = [" ".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(12)]
    rules = [
        Rule(str(i), rng.randint(1, 3), (p[0],), p, i == 0)
        for i, p in enumerate(phrases)
    ]
    rows = [(doc_id, " ".join(rng.choices("aabbc", k=30))) for doc_id in range(40)]
    actual = license_detections(create_documents(spark, rows), rules)
    expected = [
        (doc_id, *hit)
        for doc_id, text in rows
        for hit in reference_detections(text, rules)
    ]
    assert sort_rows(actual.select("doc_id", "label", "start", "end")) == sort_rows(
        expected
    )


def test_selects_most_specific_label(spark):
    actual = index_by_key(
        scan_licenses(create_documents(spark, enumerate(LABELS))), "doc_id", "labels"
    )
    assert actual == dict(enumerate(LABELS.values()))


def test_summarizes_edge_case_rows(spark):
    rows = [
        (1, "MIT License " * 20_000),
        *make_edge_case_rows("é MIT_license; general\npublic  LICENSE"),
    ]
    no_licenses = (0, None, None, [], [], 0.0)
    gpl_and_mit = (["gpl", "mit"], ["gpl", "mit"], 0.7)
    assert sort_rows(scan_licenses(create_documents(spark, rows))) == sort_rows(
        [
            (1, 40_000, 20_000, 0, 39_998, ["mit"], ["mit"], 0.7),
            *((doc_id, 0, *no_licenses) for doc_id in (901, 902, 903, None)),
            *((doc_id, 6, 2, 1, 3, *gpl_and_mit) for doc_id in (904, None)),
            (904, 80, *no_licenses),
            (-905, 120_006, 2, 120_001, 120_003, *gpl_and_mit),
        ]
    )
    assert scan_licenses(create_documents(spark, [])).isEmpty()


def test_job_uses_single_scan_without_python_udfs(spark, medium_dir):
    result = jobs.license_scan(spark, medium_dir)
    plan = get_physical_plan(result)
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|Pandas|Join", plan
    )
    rows = result.where("n_base > 0").collect()
    assert rows and all(
        set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in rows
    )
