"""Batch jobs, organised by subject area.

Each job takes a Spark session and a source (the input table directory or an ``InputFiles``) and
returns a DataFrame. Jobs that write output also take a ``destination`` directory, which defaults
to a new one under ``spark.checkpoint.dir``.

Terminology:

- A price is *valid* if it is a finite decimal number greater than 0 after stripping ``$``, commas
  and surrounding spaces.
- A listing is *kept* if it has the required fields: a house size and both coordinates for its ZIP.
- A listing is *near a store* if it shares a ZIP with a store; no distance is calculated.
"""
