"""wardline: a bronze, silver and gold refresh of hospital admission documents on Apache Spark."""

__version__ = "0.1.0"
