"""DuckDB reference queries defining the expected output of the jobs in `querying`."""

from factloom.plans.terms_sql import VALUE_COLUMNS, id_lookup_sql, uuid5_sql

QUERY_STAR_JOIN = f"""
    SELECT datetime, entity_name, attribute_name, {VALUE_COLUMNS}
    FROM model_records JOIN model_entities USING (entity_uuid) JOIN model_attributes USING (attribute_uuid)"""

QUERY_ALL_ENTITIES = "SELECT entity_name, entity_description FROM model_entities"

QUERY_ALL_ATTRIBUTES = (
    "SELECT attribute_name, attribute_description FROM model_attributes"
)

QUERY_ALL_VALUES = f"SELECT {VALUE_COLUMNS} FROM model_records"

QUERY_BY_ENTITY_NAME = f"""{QUERY_STAR_JOIN} WHERE entity_uuid IN {id_lookup_sql("entity", "Zorvane Quillet Grid")}"""

QUERY_BY_ENTITY_LIST = f"""
    {QUERY_STAR_JOIN} WHERE entity_uuid IN {id_lookup_sql("entity", "Ulmavik Drenn Mills", "Péllorin Vasq Freight")}"""

QUERY_BY_ATTRIBUTE_NAME = f"""{QUERY_STAR_JOIN} WHERE attribute_uuid IN {id_lookup_sql("attribute", "revenue")}"""

QUERY_BY_ATTRIBUTE_LIST = f"""
    {QUERY_STAR_JOIN}
    WHERE attribute_uuid IN {id_lookup_sql("attribute", "tags", "logo", "listed", "rating", "serial_no", "note")}"""

QUERY_BY_IDS = f"""
    {QUERY_STAR_JOIN}
    WHERE entity_uuid = '2f8b04d7-c9a3-4e51-b6f0-18a7d35e92cb'
      AND attribute_uuid = 'cad9bc35-8fc3-4606-8577-7981b13103b8'"""

QUERY_DATE_RANGE = (
    f"{QUERY_STAR_JOIN} WHERE datetime > '2023' AND datetime < '2024-03-15'"
)

QUERY_COMBINED = f"""
    {QUERY_STAR_JOIN}
    WHERE entity_uuid IN {id_lookup_sql("entity", "Zorvane Quillet Grid", "Ulmavik Drenn Mills")}
      AND attribute_uuid IN {id_lookup_sql("attribute", "revenue", "status", "power_draw", "door_open")}
      AND datetime > '2021' AND datetime < '2024-07'"""

DESCRIBE_ENTITY = f"""
    SELECT attribute_name, {VALUE_COLUMNS} FROM model_records JOIN model_attributes USING (attribute_uuid)
    WHERE entity_uuid = '7c1e5a90-3b6d-4f28-9a41-d0e2b7c4f615'"""

DESCRIBE_ATTRIBUTE = f"""
    SELECT entity_name, {VALUE_COLUMNS} FROM model_records JOIN model_entities USING (entity_uuid)
    WHERE attribute_uuid = '73e284e2-b352-4181-89fe-5f2e6080ad0e'"""

ENTITIES_WITH_ATTRIBUTE = f"""
    SELECT * FROM model_entities WHERE entity_uuid IN (
        SELECT entity_uuid FROM model_records WHERE attribute_uuid IN {id_lookup_sql("attribute", "share_price")})"""


def _terms(dimension: str) -> str:
    return f"""(
        SELECT term, count(DISTINCT request_id) AS n_requests
        FROM (SELECT request_id, unnest({dimension}_terms) AS term FROM query_requests)
        WHERE term IS NOT NULL GROUP BY term)"""


LOOKUP_ENTITY_IDS = f"""
    SELECT term, arg_min(entity_uuid, entity_pos) AS entity_uuid, n_requests
    FROM {_terms("entity")} LEFT JOIN model_entities ON entity_name = term GROUP BY ALL"""

LOOKUP_ATTRIBUTE_IDS = f"""
    SELECT term, arg_min(attribute_uuid, attribute_pos) AS attribute_uuid, count(attribute_pos) AS n_matches,
           n_requests
    FROM {_terms("attribute")} LEFT JOIN model_attributes ON attribute_name = term GROUP BY ALL"""

LOOKUP_NUMERIC_ENTITIES = rf"""
    SELECT term, as_number,
           CASE WHEN as_number IN (SELECT site_no FROM source_sites) THEN {uuid5_sql("'entity'", "as_number")} END
               AS entity_uuid
    FROM (SELECT term,
                 try_cast(regexp_extract(term, '\A[[:space:]]*([+-]?[0-9]+)[[:space:]]*\z', 1) AS BIGINT) AS as_number
          FROM {_terms("entity")})"""


def _selected_ids(dimension: str, dimension_table: str) -> str:
    return f"""{dimension}_ids AS (
        SELECT DISTINCT request_id, arg_min({dimension}_uuid, {dimension}_pos) AS {dimension}_id
        FROM (SELECT request_id, unnest({dimension}_terms) AS term FROM query_requests)
        LEFT JOIN {dimension_table} ON {dimension}_name = term GROUP BY request_id, term)"""


ANSWER_QUERY_REQUESTS = f"""
    WITH {_selected_ids("entity", "model_entities")}, {_selected_ids("attribute", "model_attributes")},
    accepted AS (
        FROM query_requests
        WHERE request_id NOT IN (SELECT request_id FROM entity_ids WHERE entity_id IS NULL)
          AND request_id NOT IN (SELECT request_id FROM attribute_ids WHERE attribute_id IS NULL)),
    candidates AS (
        SELECT q.*, r.* FROM accepted q JOIN entity_ids USING (request_id)
        JOIN model_records r ON entity_uuid = entity_id
        UNION ALL SELECT q.*, r.* FROM accepted q JOIN model_records r ON entity_terms IS NULL)
    SELECT c.request_id, datetime, entity_name, attribute_name, {VALUE_COLUMNS}
    FROM candidates c JOIN model_entities USING (entity_uuid) JOIN model_attributes USING (attribute_uuid)
    LEFT JOIN attribute_ids a ON a.request_id = c.request_id AND attribute_id = c.attribute_uuid
    WHERE (attribute_terms IS NULL OR attribute_id IS NOT NULL)
      AND (after_date IS NULL OR datetime > after_date) AND (before_date IS NULL OR datetime < before_date)"""

SAVE_AND_REOPEN_MODEL = f"""
    SELECT record_pos, datetime, entity_uuid, entity_name, attribute_uuid, attribute_name, {VALUE_COLUMNS}
    FROM model_records
    LEFT JOIN (SELECT entity_uuid, arg_min(entity_name, entity_pos) AS entity_name
               FROM model_entities GROUP BY ALL) USING (entity_uuid)
    LEFT JOIN (SELECT attribute_uuid, arg_min(attribute_name, attribute_pos) AS attribute_name
               FROM model_attributes GROUP BY ALL) USING (attribute_uuid)"""
