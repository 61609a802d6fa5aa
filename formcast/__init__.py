"""formcast: match-log analytics and win forecasting on Apache Spark.

The library turns a scraped log of football matches (one row per team per
match) into current rows, form features and model inputs, trains and
backtests a random-forest win classifier with MLlib, reconciles the two
sides of each match, and scores requests in batch or as a stream.

Every operator is a function from DataFrames to DataFrames; nothing is
collected to the driver except bounded metadata (partition counts, model
parameters).
"""

__version__ = "0.2.0"
