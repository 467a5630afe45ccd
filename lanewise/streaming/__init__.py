"""Structured Streaming jobs.

Each job is a :class:`lanewise.streaming.job.LiveJob` that monitors an input directory. A companion
``*_query`` function replays an archived feed through the job and returns its output. The ``sql``
directory defines the same final results in plain DuckDB SQL.
"""
