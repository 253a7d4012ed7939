"""Ready-made jobs over a folder of stored tables.

Every job takes ``(spark, folder)``: ``folder`` holds ``crashes.parquet``,
``station_days.parquet``, ``station_assignments.parquet`` and ``weather_batch_lines.parquet``.
Each returns the job's result as a DataFrame; jobs whose purpose is to maintain a stored table
write it under the session's checkpoint folder and return the written table.
"""
