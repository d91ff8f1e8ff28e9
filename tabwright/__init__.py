"""PySpark pipelines for cleaning raw tabular data, training models and scoring predictions."""

__version__ = "0.1.0"
