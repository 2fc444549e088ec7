"""tarmac: flight punctuality analytics on Apache Spark.

The library reads delivered on-time flight records (text cells as the carrier
files deliver them), cleans them with Spark's own expressions and answers the
dashboard's questions -- headline figures, worst routes, delay causes, airport
traffic and flight search -- plus the data-quality, versioning, network,
rotation, streaming and modelling jobs that grow around such a dashboard.

Every operator is a ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; nothing is collected to the driver except bounded
results.  ``tarmac.plans.jobs`` exposes one ``(spark, data_dir)`` function per
named job over a folder holding the ``flight_records``, ``airport_points`` and
``flight_searches`` tables.
"""

__version__ = "0.1.0"
