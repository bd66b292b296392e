"""Equipment-health analytics on Apache Spark.

Batch jobs are in `upkeep.plans` and streaming jobs in `upkeep.streaming`. The DataFrame functions
they are built from are in `upkeep.operators`, `upkeep.detectors` and `upkeep.models`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
