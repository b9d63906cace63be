"""flowcast: packet-trace analytics and traffic forecasting on Apache Spark.

Every operator is a function from DataFrames to a DataFrame. Series operators
take ``keys`` (default ``["run_id"]``) so one plan handles many runs at once.
"""

__version__ = "0.1.0"
