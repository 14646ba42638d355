"""Structured Streaming jobs that keep warehouse tables up to date.

No watermark is set, because reloads deliver events weeks late and none may be dropped. Running
counts and deduplication keys are kept in Spark's state store. Each micro-batch writes only new or
changed rows and is idempotent, so it can be replayed after a failure.
"""
