"""Indoor air sensor data on Apache Spark.

``plans``, ``streaming`` and ``models`` contain the user-facing jobs. They are built from ``loads``
(store writes), ``operators`` (DataFrame transforms), ``functions`` (column expressions) and
``sources`` (tables, files and databases).
"""

__version__ = "0.1.0"
