"""Structured Streaming versions of the incremental jobs.

Sources are landing folders read with declared schemas. Keyed results are kept
as *upsert logs*: every micro-batch writes its changed rows to its own
``batch_id=N`` folder (overwritten on replay, so a re-run batch is
idempotent), and readers take the newest row per key. Stream state (seen ids,
running maxima) lives in the query checkpoint, so a restarted query resumes
without loss or duplicates.
"""
