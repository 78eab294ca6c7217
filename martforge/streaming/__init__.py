"""Structured Streaming versions of the history and mart jobs.

Both jobs read arriving Parquet files with ``readStream`` and keep their state
as stored tables written from ``foreachBatch``.  Every batch's output depends
only on the committed state of earlier batches, so a batch that is replayed
after a failure writes identical rows; see :mod:`martforge.streaming.batches`.
"""
