"""Operators that prepare text and embeddings as training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to its
standard table with production parameters.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
