"""panelcast: panel analytics, modelling and scoring on Spark.

The library turns messy municipal source tables into an entity-by-period
panel, profiles it, builds features, trains and validates regressors, explains
and forecasts them, and scores housing projects.  Every operator takes and
returns Spark DataFrames so that the work stays distributed.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Functions that run on executors travel with their code, so the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
