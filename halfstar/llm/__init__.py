"""Operators that prepare a text corpus for training language models.

Inputs must have the columns in ``tables.SCHEMAS``; extra columns are ignored or passed through. A
word is a run of characters other than ASCII whitespace. Nothing else in halfstar imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
