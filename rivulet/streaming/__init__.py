"""Structured Streaming jobs over the replay and the source tables.

Every job takes its source folder, a target folder and a checkpoint folder;
restarting on the same checkpoint resumes where the last run stopped. Sinks
write each micro-batch into a folder named after its batch id, replacing
that folder, so a batch replayed after a failure rewrites the same output:
no update is lost or repeated.
"""
