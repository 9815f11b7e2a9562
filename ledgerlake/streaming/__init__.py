"""Structured Streaming versions of the incremental jobs.

Every job reads its raw table as a file stream (new files in the tables folder become
micro-batches), keeps its progress in a streaming checkpoint below the shared
checkpoint folder, and makes each micro-batch's writes idempotent by keying them on the
micro-batch id, so a restart after a failure neither loses nor repeats input.
The ``*_stream`` functions run the stream until all present input is processed
(``availableNow``) and return the maintained table.
"""
