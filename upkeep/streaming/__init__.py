"""Streaming jobs.

Every job takes a session, the input table folder and an output folder, which also holds its checkpoint.
It processes the available data and returns its result table. When restarted with the same output folder,
it resumes from the checkpoint. A `TriggerConfig` with an interval keeps it running instead.
"""
