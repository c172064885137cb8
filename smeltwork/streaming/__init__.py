"""Structured Streaming jobs that update tables incrementally.

Each `start_*` function returns the running query. With `every=None`, the query processes all available
data and stops, which suits scheduled jobs; with an interval such as `"5 minutes"`, it keeps running.
On restart, it resumes from its checkpoint in the namespace.

Late-arriving rows update the tables and are never dropped, so no job sets a watermark. Per-row state
is kept on disk, in a table or in RocksDB, rather than on the executor heap.
"""
