"""revscope: review analytics on Spark.

Prepares review rows joined to open businesses, cleans their text, publishes
ranking and distribution reports, and trains and evaluates a TF-IDF + naive
Bayes sentiment classifier. Every job is a lazy DataFrame plan; the caller owns
the SparkSession.
"""

__version__ = "0.5.0"
