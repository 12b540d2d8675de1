"""Structured Streaming jobs that incrementally update warehouse tables from incoming files.

The streams do not use event-time watermarks, because late rows must not be dropped and device
clocks are unreliable. State is kept in the warehouse tables instead: each micro-batch is an
idempotent load that touches only the affected date partitions, so reprocessing a batch after a
restart has no effect.
"""
