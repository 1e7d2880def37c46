"""Preparation of text, page and vector corpora for model training.

Operators take DataFrames and return DataFrames; the packaged queries over a
folder of tables are in :mod:`martforge.llm.queries`.
"""

import sys

from pyspark import cloudpickle

# Ship the package's functions to Python workers by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
