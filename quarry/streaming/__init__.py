"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads its folder with the table's declared schema, keeps its state
in a checkpoint folder, and can be stopped and restarted from that
checkpoint without losing or repeating input.  ``start_*`` functions return
the running query; pass ``available_now=True`` to process what has landed and
stop.
"""
