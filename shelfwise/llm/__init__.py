"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of documents, pages or vectors;
``jobs`` applies them to the tables of one folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks are sent whole, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
