"""DataFrame operators of the triage workflow: each takes and returns DataFrames."""
