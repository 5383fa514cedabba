"""Weighted sentiment about organisations in forum posts, computed with Spark."""

import sys

from pyspark import cloudpickle

from crowdtone.settings import AdviceRule, Weighting

__all__ = ["AdviceRule", "Weighting"]

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
