"""A Spark lakehouse for auditing payments from manufacturers to healthcare recipients."""

__version__ = "0.1.0"
