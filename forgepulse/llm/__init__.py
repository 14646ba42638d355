"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, decontaminate, redact, format and tokenize documents. A document DataFrame
has a ``text`` column and, where rows need an identifier, an integer ``doc_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
