"""Analytical reports on a stored model.

Stored records may have duplicate keys, in which case the record with the highest position takes precedence.
"Latest" means the lexicographically greatest datetime string. A record's numeric value is its float value, falling
back to its int value, provided the result is finite.
"""
