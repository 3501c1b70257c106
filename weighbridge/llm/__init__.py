"""Text corpus preprocessing for language model training.

Each module implements one operator. ``queries`` applies them to the tables in a data directory, and
``corpus_pipeline.py`` in the repository root chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
