"""Operators that turn raw text into training data for language models.

No other part of the package depends on this subpackage. Its task code is pickled by value with each
job, so executors need the third-party libraries but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

from depotmart import errors

cloudpickle.register_pickle_by_value(errors)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
