"""Structured Streaming jobs: ledger ingest, continuously maintained RFM, and request scoring.

Every job checkpoints its progress, so stopping and restarting resumes from the last
committed micro-batch: file sinks are exactly-once through their own commit log, and
``foreachBatch`` sinks overwrite a folder named by the batch id, so a replayed batch
replaces rather than duplicates its output.
"""
