"""Prepare text corpora for language-model training: filter, deduplicate, score, mix, encode.

Nothing else in the library depends on this package. Each operator documents how it handles nulls,
empty texts and duplicate rows. For all operators, empty input produces empty output, texts are
processed in full regardless of length, and an input column with the same name as an output column
is overwritten. Other extra columns have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
