"""Streaming jobs. Each run processes the files that have arrived since the previous run and returns its table.

A job stores its tables and checkpoints in ``out_dir``; rerun it with the same directory to resume. There are
no watermarks, because late data is always accepted and a message may be redelivered at any time.
"""
