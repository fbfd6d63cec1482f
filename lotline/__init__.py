"""Lotline turns raw property listings into model-ready train and test sets on Apache Spark.

``functions``  column expressions that parse prices, dates and CSV fields
``operators``  domain-agnostic DataFrame operators that handle skewed keys
``models``     regression models with distributed training on Spark
``sources``    readers, writers and persisted tables
``plans``      batch jobs, each a function of ``(spark, source)``
``streaming``  streaming jobs that consume the change feed and incoming files
"""

__version__ = "0.1.0"
