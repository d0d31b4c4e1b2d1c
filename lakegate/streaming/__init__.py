"""Structured Streaming jobs: the batch decisions and mutations, restartable.

Each job reads a folder of Parquet files as a stream (files are picked up
in arrival order), keeps its progress in a checkpoint folder and writes to
an output folder. Restarting with the same checkpoint resumes after the
last committed micro-batch: file sinks are exactly-once through their
commit log, and ``foreachBatch`` writers overwrite their own per-batch
folder, so a replayed batch writes the same rows again instead of adding
them twice.
"""
