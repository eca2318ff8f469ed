"""Structured Streaming jobs over files landing in a folder.

Every job reads a landing folder of Parquet files with a fixed schema, keeps
its progress in a checkpoint folder, and writes a table. Stopping a job and
starting it again with the same checkpoint resumes where it stopped: the file
source log says which files were consumed, state stores keep running
aggregates, and every table write is idempotent per micro-batch.
"""
