"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame (for instance from
``read_landing``), output and checkpoint folders, and returns the running
``StreamingQuery``. Sinks are written per micro-batch into a folder named
by the batch id, replacing that folder if the batch is run again after a
failure; together with the checkpoint this makes every sink exactly-once
across stops and restarts. ``read_*`` functions turn the sink folders back
into the result tables.
"""
