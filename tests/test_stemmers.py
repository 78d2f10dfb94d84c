"""Word-level tests for the Porter and Lancaster stemmers."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from botsieve.functions.lancaster import SuffixRule, lancaster_stem
from botsieve.functions.porter import porter_stem
from tests.rows import STEM_RULES

# Example words from Porter's paper, each with its stem after all five steps.
PORTER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc digitizer:digit conformabli:conform radicalli:radic differentli:differ
    vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal
    sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form formalize:formal
    electriciti:electr electrical:electr hopeful:hope goodness:good revival:reviv allowance:allow
    inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens
    irritant:irrit replacement:replac adjustment:adjust dependent:depend adoption:adopt
    homologou:homolog communism:commun activate:activ angulariti:angular homologous:homolog
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control
    roll:roll generalizations:gener oscillators:oscil
"""


def test_porter_matches_paper_examples():
    expected = dict(pair.split(":") for pair in PORTER_EXAMPLES.split())
    assert {word: porter_stem(word) for word in expected} == expected


def test_porter_omits_later_algorithm_revisions():
    expected = {
        "possibly": "possibli",
        "apology": "apologi",
        "dying": "dy",
        "enjoy": "enjoi",
    }
    assert {word: porter_stem(word) for word in expected} == expected


def test_porter_handles_short_and_non_ascii_words():
    expected = {
        "is": "is",
        "this": "thi",
        "ies": "i",
        "ing": "ing",
        "éing": "éing",
        "90s": "90",
    }
    assert {word: porter_stem(word) for word in expected} == expected


@given(st.text("abeilnsydgté9", min_size=1))
def test_porter_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(porter_stem(word)) <= len(word)


@pytest.mark.parametrize(
    ("word", "expected"),
    [
        ("runnings", ("run", 3)),
        ("ponies", ("pony", 1)),
        ("glass", ("glass", 1)),
        ("teasing", ("teas", 1)),
        ("owing", ("ow", 1)),
        ("string", ("string", 0)),
        ("ties", ("tie", 1)),
        ("b2bs", ("b2bs", 0)),
        ("my_things", ("my_things", 0)),
    ],
)
def test_lancaster_rules(word, expected):
    assert lancaster_stem(word, STEM_RULES) == expected


def test_lancaster_raises_on_non_terminating_rules():
    with pytest.raises(ValueError, match="never finish"):
        lancaster_stem("loops", [SuffixRule("s", False, 1, "s", True)])
