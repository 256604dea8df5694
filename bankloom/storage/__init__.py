"""Table storage backends: Parquet folders, the Spark catalog and relational databases."""
