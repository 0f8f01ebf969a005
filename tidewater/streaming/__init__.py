"""Change-log streams: reading captured row-change events, selecting and
decoding them, and keeping keyed replicas current in micro-batches."""
