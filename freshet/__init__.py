"""Flood-risk analytics on Spark: from rainfall sheets and flood reports to models and scores."""

import sys

from pyspark import cloudpickle

# Pickle the few Python worker helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
