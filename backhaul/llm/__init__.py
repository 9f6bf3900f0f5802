"""Prepare text corpora for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer doc_id column and a text column. The rest of the
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
