"""Security and traffic analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``streaming`` long-running jobs, and ``plans`` predefined jobs that compute a result from a directory of input tables.
"""

__version__ = "0.1.0"
