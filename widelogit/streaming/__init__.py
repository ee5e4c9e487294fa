"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns a ``DataStreamWriter`` that
checkpoints to that directory; the caller sets a trigger and starts it. Results are independent of
restarts and, except for online training, of batch boundaries and arrival order.
"""
