"""Marketplace analytics on Spark.

Indicators, scorecards, segmentation and regression studies over the tables of an
online marketplace (orders, order lines, shoppers, merchants, products, payments,
reviews and map points), written as DataFrame and MLlib functions.

Layout:

* ``sources``   - declared schemas, typed loading and deduplication, CSV reports.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-to-DataFrame building blocks: prepared views,
  indicators, scorecards, k-means segmentation, sampling and linear regression.
* ``plans``     - one function per query, from a source folder to a DataFrame, and
  the report jobs that write CSV reports.
* ``streaming`` - running indicators over tables that arrive as a stream.
"""

__version__ = "0.1.0"
