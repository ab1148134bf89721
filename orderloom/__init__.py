"""Order analytics for online marketplaces, built on Apache Spark."""

import sys

from pyspark import cloudpickle

from orderloom.model import OrderModel
from orderloom.runtime import build_session
from orderloom.sources.raw import RawFolder

__all__ = ["OrderModel", "RawFolder", "build_session"]

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
