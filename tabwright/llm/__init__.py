"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the specified columns, so other columns may have any name. Ids are
integers, and each id identifies one text. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
