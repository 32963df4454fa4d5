"""End-to-end jobs and the named queries, each taking a session and a data folder."""
