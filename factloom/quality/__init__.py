"""Cleaning, validation and audits of entity, attribute and record tables.

Checks never drop rows. The `verdict` column holds the name of the first check a row fails, and later checks skip
rows that are already flagged. The clean tables, the quarantine and the report are all derived from this column.
"""
