"""Skew-resistant DataFrame operations for data with hot keys.

Words, hashtags, accounts, files and reply threads are all heavily skewed. A plain window or
shuffle join on such a key sends all of its rows to one task; these functions produce identical
results without that bottleneck.
"""
