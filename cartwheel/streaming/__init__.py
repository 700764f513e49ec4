"""Structured Streaming: raw files applied as they arrive.

A landing folder receives one file per raw CSV file, each holding raw lines
(``file_name``, ``line_no`` and the fields as text). Streams read it with a
fixed schema and ``maxFilesPerTrigger=1``, so each micro-batch is one file
and progress lives in the query's checkpoint.
"""
