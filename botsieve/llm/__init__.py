"""Corpus preparation for language model training: filtering, search, tokenization and archives.

Nothing else in the library depends on this package. Its jobs are in :mod:`botsieve.llm.jobs`.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
