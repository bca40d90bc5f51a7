"""Streaming queries that keep warehouse tables up to date.

A bar may be restated years later, so lateness is unbounded and no watermark is set. State is stored
in the tables instead. Each micro-batch is merged idempotently, which makes
the result independent of arrival order, batch boundaries and restarts.
"""
