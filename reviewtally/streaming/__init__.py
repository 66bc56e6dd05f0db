"""Structured Streaming jobs.

Each job has a `start_...` function, which takes a stream and an output folder and returns the running
query. The folder holds the job's tables, plus its checkpoint and state under `progress`. Restarting a job
on the same folder resumes it without data loss or duplicates. Each job needs its own folder.

A *trigger* is one Spark micro-batch. A *batch* is a window of arrival time, one second unless
stated otherwise. A trigger may contain multiple batches, and a batch may span multiple triggers.
"""
