"""Spark-native demand analytics: from raw sales-order exports to monthly
demand series, their statistics, features, forecasts and reports.

Every function takes and returns Spark DataFrames and processes all series
(products, product selections or analysis requests) in one job.
"""

__version__ = "0.2.0"
