"""Jobs over a folder of Parquet tables; each public job takes (spark, folder)."""
