"""Streaming jobs. Each processes the files that arrived since its last run and returns its output table.

If ``every`` is set, for example to ``"1 minute"``, a job keeps running and polls for new files at that interval.

Duplicate and late rows can arrive with any delay, so no watermark is set and no late data is dropped. State
therefore grows with the number of distinct keys; it is kept in RocksDB, on executor disk rather than on the heap.
"""
