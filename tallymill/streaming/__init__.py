"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and an output folder and returns the running
query. Without an `interval`, the query processes all available data and stops. The checkpoint is
stored in the output folder, so restarting with the same folder resumes without losing or
duplicating rows. No job sets a watermark, so late data is never dropped.
"""
