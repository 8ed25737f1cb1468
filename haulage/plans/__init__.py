"""Spark jobs over the landing zone: the store listing, file lines, typed catalog records and
the transfer request and run logs. Each job has a DataFrame-level function and a wrapper
taking ``(spark, tables_dir)`` that loads the tables it reads."""
