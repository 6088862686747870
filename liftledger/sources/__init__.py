"""Reading and writing tables: typed Parquet inputs, CSV exchange and the day-partitioned store."""
