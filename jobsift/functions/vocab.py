"""Fixed vocabularies and parameters of the triage workflow."""

# Application statuses an offer may hold.
STATUSES = ("new", "applied", "interview", "rejected", "no_response")

# Work arrangements the extraction step may report.
WORK_MODES = ("onsite", "hybrid", "remote", "unknown")

# Recommended actions: apply, apply with a light touch, skip.
ACTION_APPLY = "Postule"
ACTION_LIGHT = "Candidature légère"
ACTION_SKIP = "Passe"
APPLY_FROM = 8
LIGHT_FROM = 6

# Scores of the fallback track (priority 2) are capped at this value.
FALLBACK_PRIORITY = 2
FALLBACK_SCORE_CAP = 8

# Default cosine similarity at which two postings count as the same job.
SIMILARITY_THRESHOLD = 0.85

# Capture text format: header keys and the description marker.
HEADER_KEYS = ("TITRE", "ENTREPRISE", "LOCALISATION", "URL")
DESCRIPTION_MARKER = "\nDESCRIPTION:"
CAPTURE_PREFIX = "ODE_"
CAPTURE_SUFFIX = ".txt"
INBOX_FOLDER = "inbox/"

# Description written by the page capture when no site marker is found.
MARKER_NOT_FOUND = "[Repere non trouve]"

# Text block listed when an offer has no earlier match.
NO_MATCHES_TEXT = "None found in the database."

# Letter languages.
LETTER_LANGUAGES = ("fr", "en")

# Model stop reason of a complete reply.
END_TURN = "end_turn"
