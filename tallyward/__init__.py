"""A billing warehouse for two hospitals, built on Spark with landing, bronze, silver and gold layers."""

__version__ = "0.1.0"
