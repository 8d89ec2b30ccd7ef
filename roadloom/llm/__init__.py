"""Operators that turn crawled pages and documents into a training corpus for language models.

Unless documented otherwise, each operator returns one row per input row (including duplicates),
treats null text as empty, and returns an empty result for empty input. Extra columns pass through,
but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
