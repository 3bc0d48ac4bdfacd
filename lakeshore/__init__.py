"""lakeshore: PySpark jobs for sales, activity, document, vehicle, staff, text,
trade, quote, price and clinical data.

Subpackages: ``sources`` (readers and sinks), ``functions`` (column
expressions), ``operators`` (reusable DataFrame operators), ``streaming``
(stream sources, windows, state and sinks) and ``plans`` (the jobs, one module
per data domain). Each job is a function ``(spark, tables_folder, **params)``
returning a DataFrame.
"""
