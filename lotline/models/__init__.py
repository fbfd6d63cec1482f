"""Distributed regression models on Spark.

Each task reduces its rows to partial aggregates whose size depends only on the number of
coefficients, and a shuffle merges them. Task functions are self-contained and require only NumPy
and Arrow, so this package does not need to be installed on the executors.
"""
