"""lakeforge: lakehouse, retrieval and fleet-analytics operators on Spark DataFrames."""

__version__ = "0.1.0"
