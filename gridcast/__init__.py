"""gridcast: hourly electricity demand and price forecasting on Spark.

Every public operator is a ``DataFrame -> DataFrame`` function keyed by series
(``zone_id``: a grid zone, node or meter) and ordered by an hourly UTC
``timestamp``.  Jobs in :mod:`gridcast.plans` compose the operators into the
ingest, modelling, evaluation and decision pipelines.
"""

__version__ = "0.1.0"
