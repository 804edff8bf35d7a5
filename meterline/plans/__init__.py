"""End-to-end jobs and reports. Each takes a session and the folder holding the input
tables, plus its own parameters, and returns a DataFrame."""
