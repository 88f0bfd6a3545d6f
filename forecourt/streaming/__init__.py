"""Structured Streaming jobs that incrementally maintain output tables.

Price corrections can arrive a year late and files can be redelivered, so no job sets a watermark: late data is never
dropped and state never expires. Spark replays interrupted batches, so every job writes idempotently.
"""
