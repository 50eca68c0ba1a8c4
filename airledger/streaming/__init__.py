"""Structured Streaming jobs that incrementally update tables in a store.

Each takes ``every``, a trigger interval such as ``"1 minute"``. Without it, the job processes the available data and
stops, which suits scheduled runs. None uses a watermark: rows can arrive days or weeks late and must still be counted.
"""
