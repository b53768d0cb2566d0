"""Small per-file decoders, called inside Arrow-batched Spark tasks.

Each takes one file's bytes and returns plain Python values, raising on a
file it cannot read; the Spark operators turn exceptions into error rows.
"""
