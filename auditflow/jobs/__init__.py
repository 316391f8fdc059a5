"""Runnable jobs: each takes a Spark session and the folder of the audit tables.

Every job reads the stored tables (``trace_events``, ``trans_audit``,
``trans_summary``, ``database_catalog``, ``audit_params``) as Parquet with their
fixed schemas and returns a lazy DataFrame; nothing is collected.
"""
