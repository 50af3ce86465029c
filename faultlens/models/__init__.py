"""Text classifiers trained with Spark ML on the log and failure tables."""
