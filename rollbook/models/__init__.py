"""Models fitted to the cleaned records. Every pass over the data runs in Spark."""
