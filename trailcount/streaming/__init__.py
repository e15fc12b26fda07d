"""Structured Streaming jobs over landed tables.

Each job reads a landing folder as a stream with a declared schema, keeps its
progress in a checkpoint under the shared folder, and merges every micro-batch
into its output table with an idempotent keyed merge, so a restart neither loses
nor repeats work and the final table equals the batch computation.
"""
