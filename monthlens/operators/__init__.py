"""DataFrame operators: editions, yearly metrics, outliers, correlation, merges, data quality."""
