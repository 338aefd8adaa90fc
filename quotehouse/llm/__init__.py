"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
reads only the columns it specifies, so other columns may have any name, and empty input produces
an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value in task closures so it needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
