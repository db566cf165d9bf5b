"""Continuous readers on Structured Streaming.

Stateless feeds reuse the batch operators unchanged.  The running score and
the pressure detector keep per-match state across micro-batches with
``applyInPandasWithState``; each batch's rows of a match are sorted by log
order before they are applied, and the state is restored from the query's
checkpoint after a restart.
"""
