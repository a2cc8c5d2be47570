"""Analytics implemented as DataFrame transformations. Operators do not read or write tables.

Row-level operators pass through the columns they don't use, such as IDs and timestamps.
"""
