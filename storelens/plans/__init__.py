"""End-to-end jobs: each reads tables from a data folder, runs operators and returns
(and, where the job's purpose is to produce a table, writes) the result."""
