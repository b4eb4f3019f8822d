"""Jobs that train Spark MLlib models on the tables. Model sizes are fixed, regardless of data volume."""
