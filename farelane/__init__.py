"""farelane: a Spark-native batch and streaming pipeline for taxi trip feeds.

The library turns landed trip records into a query-ready star schema
(``dim_time``, ``dim_payment``, ``fact_trips``) and provides reports, sketches,
models and streaming jobs over the same valid trips.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from Spark's
own expressions, so Catalyst can push filters and projections into the scans.
"""

__version__ = "0.1.0"
