"""jobsift: triage of job postings as Spark DataFrame jobs.

Captured postings and saved job pages become typed tables; reposts are flagged
by exact fingerprint and by embedding similarity; recorded model replies give
extracted attributes, scores and letters; a status log tracks applications;
listings, reports and exports are lazy DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
