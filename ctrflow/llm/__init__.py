"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and one function of
(session, folder of tables) that runs it over a whole table. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
