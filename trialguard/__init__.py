"""Clinical-trial registry analytics on Spark.

Loads registry exports, summarises why trials stop, derives safety labels and
risk features, profiles data quality, tracks the registry's change feed, and
trains, evaluates and explains classifiers for rare safety stops, all as
DataFrame operations and MLlib pipelines.
"""

__version__ = "0.1.0"
