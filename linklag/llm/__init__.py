"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents, pages,
conversations or embeddings; :mod:`linklag.llm.jobs` binds them to a folder of
input tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole, so these need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
