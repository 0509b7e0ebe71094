"""Analytics over compute-cluster traces, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
