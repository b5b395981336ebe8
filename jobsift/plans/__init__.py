"""Runnable jobs: each function takes a session and the folder holding the
tables (``{base}/{table}.parquet``) and returns the job's result DataFrame.

Jobs that must leave tables behind (ingest, exports, status log, triage)
write them below the session's shared work folder and return what they wrote.
"""
