"""Flight offer analytics and ticket ranking on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` the incremental jobs, and ``plans`` the runnable jobs that wire
them together.
"""

__version__ = "0.1.0"
