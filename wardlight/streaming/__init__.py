"""Structured Streaming jobs that keep tables up to date as files arrive.

Each job has three functions: ``start_*`` starts its streaming query, ``read_*`` reads its stored
output, and ``stream_*`` processes all available files and returns the table. A job stores its
checkpoint and its table under one ``target``, from which it resumes after a restart.

No job uses a watermark, because visits can arrive years late and none may be dropped.
"""
