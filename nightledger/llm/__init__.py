"""Preparing text for training language models: scanning, filtering, deduplicating, mixing and packing a corpus.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
