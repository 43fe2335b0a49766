"""Structured Streaming jobs. Each returns a ``StreamJob`` for ``runner.start`` to run.

Every run resends days of historical data and responses can arrive days late, so by default no job drops
late data. Results are independent of input order and batch boundaries, and the RocksDB state store
grows with the number of distinct keys. If the maximum lateness is known, pass it as the job's
``horizon`` (watermark delay) to bound its state (see ``state.with_event_time``).
"""
