"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, sharding and token files.

Every operator takes a DataFrame of documents and works on whole texts. ``jobs`` applies
them to a folder of tables. Functions that run in Python workers are shipped with the
job, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
