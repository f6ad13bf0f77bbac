"""Structured Streaming jobs that update metrics incrementally.

The feeds may deliver duplicate and arbitrarily late changes, so no job uses a watermark. Each job
updates its result for the keys affected by a micro-batch, and the final result is independent of
how the input is batched.
"""
