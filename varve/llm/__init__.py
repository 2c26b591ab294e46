"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
