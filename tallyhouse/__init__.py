"""A retail sales warehouse on Spark: load raw files into a star schema, validate it and build reports."""
