"""Structured Streaming versions of the ingest and monthly-sales jobs.

Every stream keeps its progress in a checkpoint folder, so a restarted job resumes
after the last committed micro-batch.  Batch outputs are written to a folder named
after the batch id and replace it on a replay, so a batch that is re-run after a
failure writes the same rows again instead of adding them twice.
"""
