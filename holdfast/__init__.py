"""Customer retention analytics on Spark: ingestion, churn scoring, retraining and reporting."""

__version__ = "0.1.0"
