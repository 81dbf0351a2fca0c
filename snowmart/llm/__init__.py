"""Operators that turn a document corpus into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`snowmart.llm.queries` applies them to a folder of tables. Nothing else in
the library imports this package. Tasks carry the package's functions with
them, so executors need numpy, pyarrow and the matching libraries, but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
