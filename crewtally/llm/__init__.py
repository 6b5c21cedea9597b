"""Training data preparation: filtering, deduplication, selection and tokenization.

Operators read ``doc_id`` and ``text``, or their documented vector or conversation columns. They
ignore all other columns regardless of name, treat null text as an empty string, and return an empty
result for empty input. Each operator documents how it handles null and duplicate ids.

Documents are never truncated, and each is loaded in full by a single task. Processing one can use
tens of times its size in memory, so executors must be sized for the longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
