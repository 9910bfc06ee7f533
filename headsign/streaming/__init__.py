"""Structured Streaming jobs that update the layers and monitors as data lands.

Late data is always processed, so no job uses a watermark. State that is bounded by the size of the
transit network lives in Spark's state store. State that grows over time lives in tables, where a
micro-batch accesses only the part that it needs.
"""
