"""Structured Streaming jobs over folders where new Parquet files land.

Each job reads the landing folder as a file stream, processes every micro-batch with
``foreachBatch`` and writes to tables named by batch id, so that a batch replayed
after a restart overwrites its own output instead of adding to it.  Progress lives
in a checkpoint folder under the shared directory.
"""
