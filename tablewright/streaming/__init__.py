"""Structured Streaming jobs: file ingest, running counts, the all-inputs
barrier, failure alerts, run-log ingest and request audits.  Every job writes
to a checkpointed sink, so a stopped job resumes without losing or repeating
rows."""
