"""Spark jobs that turn raw recitation audio into balanced, audited corpora."""

import sys

from pyspark import cloudpickle

from clipyard.settings import DEFAULTS, Settings

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks. The package then works in any session without being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULTS", "Settings"]
