"""Structured Streaming jobs: the archive, the serving tables, running counts, metrics.

Every job runs one ``foreachBatch`` (or stateful) query with its own
checkpoint, so a restart resumes from its own position.  Sinks write each
micro-batch to a folder named after the batch id and replace that folder on a
replay, which makes a re-run batch harmless.
"""
