"""placestat: Spark jobs for statistics reported by place and category.

The library turns flat statistics exports (one observation per cause,
place, measure, metric, age group, sex and year) into validated star
schemas, resolves place names to three-letter codes, prepares classified
choropleth data and simplified boundaries, clusters places by their
standardised profiles, and computes the tables behind a three-page report.

Every function takes and returns Spark DataFrames; nothing is gathered on
the Spark driver beyond counts, pivot labels and cluster centres.

Sub-packages:

* ``sources``   -- table readers, the CSV export reader, boundary parsing and
  the stored tables of the warehouse.
* ``functions`` -- column expressions shared by many jobs (row rules,
  rounding, number formatting, name folding).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs with signature ``(spark, data_dir)`` that read
  the input tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the load and of the
  headline totals.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions that run on executors (pandas UDFs, mapInArrow and state
# functions) are shipped with the task, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
