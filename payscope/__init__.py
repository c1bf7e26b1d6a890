"""payscope: salary-survey analytics and regression on Apache Spark.

The library cleans raw salary submissions, maps free text to canonical
categories, profiles and summarises the data, builds model features, trains
and tunes MLlib regressors, and scores whole tables of profiles with expected
ranges, experience curves and ranked skill recommendations.

Every operator is a DataFrame transformation or an MLlib pipeline stage, so the
work runs wherever the SparkSession runs.
"""

__version__ = "0.1.0"
