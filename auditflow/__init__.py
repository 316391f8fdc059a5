"""Database access auditing on Spark.

Ingests object-access trace events in batches or as a stream, checks and cuts
them to the raw audit table, keeps hourly counts per database, host, login and
application, expires old raw rows, and reports on activity without monitoring
noise.
"""
