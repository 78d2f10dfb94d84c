"""Arrow UDFs for stemming.

Most words in a batch are duplicates, so each batch is dictionary-encoded and only its dictionary
is stemmed, using a per-task cache. Joining to a stem lookup table instead would shuffle every
word in the corpus twice, on join keys heavily skewed by word frequency.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from botsieve.functions import lancaster, porter
from botsieve.functions.lancaster import SuffixRule, lancaster_stem
from botsieve.functions.porter import porter_stem
from botsieve.functions.text import unicode_words

# Sized for frequent words. Names and URL fragments would fill a cache of any size.
STEM_CACHE_SIZE = 1 << 16

# Pickle the stemmers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(lancaster)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def porter_stems_udf() -> Callable[[Column | str], Column]:
    """Build a UDF equivalent to :func:`porter_stems` for SQL registration."""

    def stem_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = lru_cache(STEM_CACHE_SIZE)(porter_stem)
        for word_lists in batches:
            yield _stem_lists(word_lists, stemmer)

    return F.arrow_udf(stem_words, ArrayType(StringType()))


def porter_stems(words: Column | str) -> Column:
    """Return the Porter stem of each word in an array.

    A scalar UDF lets several columns share one Python worker. An iterator UDF needs one per column.
    """
    stemmer = None

    @F.arrow_udf(ArrayType(StringType()))
    def stem_words(word_lists: pa.Array) -> pa.Array:
        nonlocal stemmer
        stemmer = stemmer or lru_cache(STEM_CACHE_SIZE)(porter_stem)
        return _stem_lists(word_lists, stemmer)

    return stem_words(words)


def stem_text(text: Column | str) -> Column:
    """Tokenize the text and concatenate its Porter stems in order, each followed by a space."""
    return F.array_join(F.array_append(porter_stems(unicode_words(text)), ""), " ")


def lancaster_entry(word: Column | str, rules: Sequence[SuffixRule]) -> Column:
    """Return a struct of a word's Lancaster ``stem`` and the number of rules applied, ``n_rules``."""

    @F.arrow_udf("stem string, n_rules int")
    def stem_word(words: pa.Array) -> pa.Array:
        entries = [lancaster_stem(text, rules) for text in words.to_pylist()]
        return pa.array(
            entries, pa.struct({"stem": pa.string(), "n_rules": pa.int32()})
        )

    return stem_word(word)


def _stem_lists(word_lists: pa.Array, stemmer: Callable[[str], str]) -> pa.Array:
    words = word_lists.values.dictionary_encode()
    stems = pa.array(map(stemmer, words.dictionary.to_pylist()), pa.string())
    return pa.ListArray.from_arrays(word_lists.offsets, stems.take(words.indices))
