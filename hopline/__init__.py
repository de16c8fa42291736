"""hopline: layered batch analytics for a paged brewery directory on Spark.

API pages -> landing (raw JSON) -> bronze (Parquet) -> silver (cleaned,
partitioned by country) -> gold (breweries per place and type), plus reports
over the page log and the bronze history.  Every operator is a function of
DataFrames or paths on the caller's SparkSession.
"""

__version__ = "0.1.0"
