"""Cleaning and splitting of text, all as built-in expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java patterns, in which \s is codes 9-13 and 32, and \w is ASCII letters, digits and "_".
NON_ASCII = r"\P{ASCII}+"
# Any run of white space but a single blank.
IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
LINK_OR_MENTION = r"(?:@|htt://|https?://|www)\S+"
UNICODE_WORD = r"[\p{L}\p{N}]+"
PUNCTUATION_OR_LINE_FEED = r"[^\w \t\x0B\f\r]"
HTTP_START = r"http\S+"
WWW_START = r"www\S+"
WHITESPACE_CHARACTERS = " \t\n\x0b\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_as_empty(text: Column | str) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_only(text: Column | str) -> Column:
    """Delete emoji and every other character outside ASCII. Null becomes empty."""
    return F.regexp_replace(null_as_empty(text), NON_ASCII, "")


def strip(text: Column | str) -> Column:
    """Remove outer white space of every kind; ``trim`` alone removes only blanks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARACTERS))


def squeeze(text: Column | str) -> Column:
    """Make each run of white space one blank, with none at the ends."""
    return F.trim(F.regexp_replace(text, IRREGULAR_WHITESPACE, " "))


def clean_post(text: Column | str) -> Column:
    """A post in lower-case ASCII, with blanks for punctuation and for the start of each link.

    Punctuation goes before links do, so the host and path of a link stay as words. Saved models
    were trained on such text; :func:`clean_post_links_first` removes links whole. Spacing is
    kept, because it tells apart posts that are otherwise equal.
    """
    cleaned = F.regexp_replace(
        strip(F.lower(ascii_only(text))), PUNCTUATION_OR_LINE_FEED, " "
    )
    return F.regexp_replace(F.regexp_replace(cleaned, HTTP_START, " "), WWW_START, " ")


def clean_post_links_first(text: Column | str) -> Column:
    """A post's lower-case ASCII words, one blank apart, without any piece of a link or mention."""
    unlinked = F.regexp_replace(F.lower(ascii_only(text)), LINK_OR_MENTION, " ")
    return F.trim(F.regexp_replace(unlinked, r"\W+", " "))


def count_links_and_mentions(text: Column | str) -> Column:
    """How many links and mentions :func:`clean_post_links_first` removes."""
    return F.regexp_count(F.lower(ascii_only(text)), F.lit(LINK_OR_MENTION))


def clean_description(text: Column | str) -> Column:
    """A profile description without emoji, links and mentions. Case and punctuation stay."""
    return squeeze(F.regexp_replace(ascii_only(text), LINK_OR_MENTION, ""))


def ascii_words(text: Column | str) -> Column:
    """The runs of ASCII letters, digits and underscores, such as the words of a cleaned post."""
    return F.regexp_extract_all(text, F.lit(r"\w+"), 0)


def unicode_words(text: Column | str) -> Column:
    """The lower-cased runs of letters and numbers of any script. Null has none."""
    return F.regexp_extract_all(F.lower(null_as_empty(text)), F.lit(UNICODE_WORD), 0)


def remove_words(words: Column | str, unwanted: Collection[str]) -> Column:
    """An array of words without the unwanted ones. Order and repeats stay."""
    return F.filter(words, lambda word: ~word.isin(sorted(unwanted)))


def keep_words(words: Column | str, wanted: Collection[str]) -> Column:
    """The wanted words of an array. Order and repeats stay."""
    return F.filter(words, lambda word: word.isin(sorted(wanted)))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else, which is how screen names compare."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def typed_name_key(typed_name: Column | str) -> Column:
    """A screen name as typed into a form, without outer white space, one ``@`` and case."""
    return ascii_lower(F.regexp_replace(strip(null_as_empty(typed_name)), r"\A@", ""))
