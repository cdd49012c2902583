"""Loading, modelling and analysis of monthly police records on Spark."""

import sys

from pyspark import cloudpickle

from beatbook.session import build_session
from beatbook.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

# Pickle the helpers that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
