"""DuckDB reference queries for the jobs in `chunking`, except those that read files embedded in replies.

DuckDB cannot open those files.
"""

_CHUNKS = """(
    SELECT *, row_number() OVER (ORDER BY row_pos) - 1 AS row_no, row_no // 30000 AS chunk_no FROM source_wide)"""

EXPORT_SOURCE_CHUNKS = f"""
    SELECT row_pos, row_no, chunk_no, name, period, revenue, staff, status, listed FROM {_CHUNKS}"""

RESUME_CHUNKED_TRANSFORM = f"""
    SELECT chunk_no, attribute_name, count(*) AS n_records, count(DISTINCT name) AS n_entities,
           min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
    FROM (
        SELECT chunk_no, name, row_pos,
               unnest(['revenue', 'staff', 'status', 'listed', 'tags', 'logo']) AS attribute_name,
               unnest([NOT isnan(revenue), staff IS NOT NULL, status IS NOT NULL, listed IS NOT NULL,
                       tags IS NOT NULL, logo IS NOT NULL]) AS is_filled
        FROM {_CHUNKS})
    WHERE is_filled GROUP BY ALL"""
