"""End-to-end jobs.  Each job takes a session and the folder of its input
tables and returns its result as a DataFrame; jobs that publish files write
them under a fresh run folder in the shared work area first."""
