"""pelican: trip, sensor, classifier, webhook and pipeline-record analytics on Spark.

Every job is a plain function from DataFrames (or table folders) to DataFrames, built from
Spark SQL expressions so that Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
