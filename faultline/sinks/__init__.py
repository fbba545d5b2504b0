"""Table sinks: versioned directories, the Spark catalog and relational databases."""
