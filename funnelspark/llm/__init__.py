"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, documents are rows with an integer `doc_id` and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
