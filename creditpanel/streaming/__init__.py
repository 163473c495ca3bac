"""Structured Streaming jobs: landing, running counts and profiles, score upserts,
metric refresh and incremental feature refresh.

Every job reads a folder of arriving parquet files with ``readStream``, keeps
its progress in a checkpoint folder, and writes each micro-batch to a folder
named by the batch id.  A replayed batch (after a failure or a restart)
rewrites its own folder, so outputs hold no loss and no duplicates.  Readers
only take folders whose write finished (``_SUCCESS``).
"""
