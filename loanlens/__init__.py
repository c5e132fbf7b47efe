"""loanlens: credit-risk feature, model and monitoring jobs on Apache Spark.

Every public job is a function of ``(spark, data_dir)`` that returns a lazy
``DataFrame``; the building blocks underneath are functions from DataFrame to
DataFrame, so they compose into larger plans that Catalyst optimises as a whole.
"""

__version__ = "0.1.0"
