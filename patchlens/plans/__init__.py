"""Jobs over a folder of raw tables, and the Parquet store they load."""
