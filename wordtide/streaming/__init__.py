"""Streaming jobs from a topic into tables. Each ``start_...`` returns its ``StreamingQuery``.

A watermark bounds state by dropping late rows; without one, state grows indefinitely. By default
these jobs avoid both problems: each micro-batch is aggregated independently and written to a table
that merges rows by key. Because the tables hold the state, rows can arrive arbitrarily late, and
results do not depend on arrival order, batch size or restarts.

Lexicons are loaded at job startup, so changes take effect on the next restart.
"""
