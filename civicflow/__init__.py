"""civicflow: a Spark-native batch and speed layer for city service-request data.

The package loads landed service-request exports into typed tables,
reconciles the old and the new reporting systems into yearly counts per
area, publishes keyed serving tables, and keeps latest-state and running
count tables current from a stream of JSON reports.

Sub-packages:

* ``functions`` - column expressions (reading text, keys, measure rules)
* ``sources`` - landed exports, declared layouts, the table store
* ``operators`` - DataFrame transformations
* ``plans`` - end-to-end batch jobs, each taking ``(spark, landed_dir)``
* ``streaming`` - report publishing, decoding and the streaming jobs
"""

__version__ = "0.1.0"
