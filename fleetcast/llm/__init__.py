"""Operators that turn a raw text corpus into training data for language models.

Per-document operators append their output columns to the input DataFrame, replacing any columns
with the same names. All other columns pass through and never leave the JVM.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
