"""Streaming equivalents of the batch jobs.

Each job reads source files as they arrive and keeps a table up to date. By default a stream
processes all available files and then stops, which suits scheduled runs. `files_per_batch` limits
the micro-batch size, and `every_seconds` keeps the stream running. When restarted on the same
warehouse, a stream resumes from its checkpoint without losing or duplicating data.

No job uses a watermark: the sources deliver rows months late and contain far-future placeholder
timestamps, and neither may cause rows to be dropped.
"""
