"""driftloop: the monitoring and retraining loop of production models, as Spark jobs.

Every operator takes and returns Spark DataFrames. Jobs import a date window, prepare
features, check data quality and distribution drift against the snapshot behind the
production model, retrain on drift, compare challenger with champion and keep a
versioned model registry, for binary classification, many-series forecasting and
two-stage recommendation.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (grouped pandas functions, mapInPandas bodies)
# are shipped with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
