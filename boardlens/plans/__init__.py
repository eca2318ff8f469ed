"""Jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (record_feed, area_codes, listing_lines, index_pages). Jobs that
write files put them in a fresh folder under ``spark.checkpoint.dir``.
"""
