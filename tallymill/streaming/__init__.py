"""Structured Streaming jobs that update tables incrementally as transfers arrive.

Rows can arrive weeks late and still affect payouts, so no job uses a watermark to drop them.
Per-app aggregates use Spark's state store. State that grows with the number of transfers is stored
in `state.StateTable`s, where each micro-batch looks up and updates only the keys it affects.
"""
