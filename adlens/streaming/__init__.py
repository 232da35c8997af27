"""Structured Streaming jobs over a folder where log (or geocoder response) files land.

Each job reads new files in arrival order, keeps its running state in Spark's checkpointed
state store or in a keyed table it upserts idempotently per micro-batch, and can be stopped
and restarted from its checkpoint without losing or double counting input rows.
"""
