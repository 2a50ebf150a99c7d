"""Structured Streaming jobs.

Each ``start_*`` function starts a job on a live source. Each ``stream_*`` query replays a stored
table through such a job, across several runs sharing a checkpoint, and returns the job's output.
"""
