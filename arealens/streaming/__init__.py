"""Structured Streaming jobs that incrementally update results as files and revisions arrive.

Each job stores its checkpoint and output tables in one directory. Restarting with the same
directory resumes from the checkpoint without losing or double-counting rows.
"""
