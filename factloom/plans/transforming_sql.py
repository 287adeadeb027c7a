"""DuckDB reference queries defining the expected output of the jobs in `transforming`."""

from factloom.plans.terms_sql import READINGS, uuid5_sql, is_valid_datetime_sql

_FILING_FACTS = f"""
    SELECT period AS datetime, name AS entity_name, * EXCLUDE (period, name) FROM (
        SELECT period, name, 'revenue' AS attribute_name, 'float' AS kind, revenue AS v_float
        FROM source_wide WHERE NOT isnan(revenue)
        UNION ALL BY NAME
        SELECT period, name, 'staff' AS attribute_name, 'int' AS kind, staff AS v_int
        FROM source_wide WHERE staff IS NOT NULL
        UNION ALL BY NAME
        SELECT period, name, 'status' AS attribute_name, 'str' AS kind, status AS v_str
        FROM source_wide WHERE status IS NOT NULL
        UNION ALL BY NAME
        SELECT period, name, 'listed' AS attribute_name, 'bool' AS kind, listed AS v_bool
        FROM source_wide WHERE listed IS NOT NULL
        UNION ALL BY NAME
        SELECT period, name, 'logo' AS attribute_name, 'bytes' AS kind, hex(logo) AS v_bytes
        FROM source_wide WHERE logo IS NOT NULL
        UNION ALL BY NAME
        SELECT period, name, 'tags' AS attribute_name, 'list' AS kind, to_json(tags)::VARCHAR AS v_list
        FROM source_wide WHERE tags IS NOT NULL)
    WHERE {is_valid_datetime_sql("period")}"""

_READING_FACTS = f"""
    SELECT datetime, entity_name, attribute_name, kind, v_float, v_int, v_str, v_bool, v_list
    FROM {READINGS} WHERE kind IS NOT NULL"""

_SITE_FACTS = """
    SELECT strftime(surveyed_on, '%Y-%m-%d') AS datetime, site_no AS entity_name, attribute_name, 'float' AS kind,
           v_float
    FROM (
        SELECT surveyed_on, site_no, 'area' AS attribute_name, area::DOUBLE AS v_float FROM source_sites
        UNION ALL SELECT surveyed_on, site_no, 'lat', place.lat FROM source_sites
        UNION ALL SELECT surveyed_on, site_no, 'lon', place.lon FROM source_sites
        UNION ALL SELECT surveyed_on, site_no, lower(gauge.name), gauge.reading
                  FROM (SELECT *, unnest(gauges) AS gauge FROM source_sites))
    WHERE NOT isnan(v_float)"""


def _model_records_sql(facts_sql: str) -> str:
    return f"""
        SELECT datetime, {uuid5_sql("'entity'", "entity_name")} AS entity_uuid, entity_name,
               {uuid5_sql("'attribute'", "attribute_name")} AS attribute_uuid, * EXCLUDE (datetime, entity_name)
        FROM ({facts_sql})
        WHERE datetime IS NOT NULL AND entity_name IS NOT NULL AND attribute_name IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY datetime, entity_name, attribute_name) = 1"""


TRANSFORM_WIDE = _model_records_sql(_FILING_FACTS)

TRANSFORM_LONG = _model_records_sql(_READING_FACTS)

TRANSFORM_CUSTOM = _model_records_sql(_SITE_FACTS)

TRANSFORM_SOURCES = _model_records_sql(
    f"""
    ({_FILING_FACTS})
    UNION ALL BY NAME ({_READING_FACTS})
    UNION ALL BY NAME (SELECT * REPLACE (entity_name::VARCHAR AS entity_name) FROM ({_SITE_FACTS}))"""
)

TRANSFORM_AND_QUERY = """
    WITH first_of_day AS (
        SELECT strftime(o_orderdate, '%Y-%m-%d') AS datetime, c_name AS entity_name, o_totalprice, o_orderstatus
        FROM orders JOIN customer ON o_custkey = c_custkey
        QUALIFY row_number() OVER (PARTITION BY c_name, o_orderdate::DATE ORDER BY o_orderkey) = 1
    )
    SELECT * FROM (
        SELECT datetime, entity_name, 'total_price' AS attribute_name, 'float' AS kind, o_totalprice AS v_float,
               NULL::VARCHAR AS v_str
        FROM first_of_day WHERE NOT isnan(o_totalprice)
        UNION ALL
        SELECT datetime, entity_name, 'order_status', 'str', NULL, o_orderstatus
        FROM first_of_day WHERE o_orderstatus IS NOT NULL)
    WHERE entity_name IN ('Customer#000000001', 'Customer#000000002', 'Customer#000000003')
      AND datetime > '1996' AND datetime < '1999-07'"""

GENERATE_IDS = f"""
    WITH mentions AS (
        SELECT 'entity' AS table_name, name, 'wide' AS source FROM source_wide
        UNION SELECT 'entity', entity, 'long' FROM source_long
        UNION SELECT 'entity', site_no::VARCHAR, 'sites' FROM source_sites
        UNION SELECT 'attribute', unnest(['revenue', 'staff', 'status', 'listed', 'tags', 'logo']), 'wide'
        UNION SELECT 'attribute', lower(attribute), 'long' FROM source_long
        UNION SELECT 'attribute', lower(unnest(gauges).name), 'sites' FROM source_sites
    ), first_filings AS (
        SELECT 'entity' AS table_name, name, description FROM source_wide
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_pos) = 1
    )
    SELECT table_name, name, {uuid5_sql("table_name", "name")} AS uuid, coalesce(min(description), '') AS description,
           count(*)::INT AS n_sources
    FROM mentions LEFT JOIN first_filings USING (table_name, name)
    WHERE name IS NOT NULL GROUP BY table_name, name"""
