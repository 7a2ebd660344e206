"""Operators for preparing text corpora: cleaning, deduplicating, labelling, tokenising.

Each module holds one operator on DataFrames; :mod:`snapfold.llm.jobs` applies
them to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules run in Python workers; ship them by value, so that
# the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
