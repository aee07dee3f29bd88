"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need
the third-party packages in the `llm` extra but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
