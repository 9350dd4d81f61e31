"""Next-word prediction, article search and link analysis as PySpark jobs."""

__version__ = "0.1.0"
