"""Readers for landed data: Parquet tables, JSON payload schemas, raw
weather response files, timetable CSV files and zipped feeds, and the CSV
training export."""
