"""DuckDB reference queries for the jobs in `maintaining`."""

from factloom.plans.terms_sql import (
    DEDUPLICATED_RECORDS,
    HAS_NULL_KEY,
    IS_ALLOWED,
    IS_MISSING,
    VALUE_COLUMNS,
    canonical_uuid_sql,
    union_dimensions_sql,
    is_valid_datetime_sql,
)
from factloom.plans.transforming_sql import TRANSFORM_SOURCES

_KEY = "datetime, entity_uuid, attribute_uuid"
_CELL = "struct_pack(kind, v_float, v_int, v_str, v_bool, v_bytes, v_list) AS cell"

_VALID_RECORDS = f"""(
    FROM (SELECT * REPLACE ({canonical_uuid_sql("entity_uuid")} AS entity_uuid,
                            {canonical_uuid_sql("attribute_uuid")} AS attribute_uuid) FROM raw_records)
    WHERE NOT {HAS_NULL_KEY} AND {is_valid_datetime_sql("datetime")} AND NOT {IS_MISSING} AND {IS_ALLOWED})"""

DIFF_DELIVERY_AGAINST_MODEL = f"""
    WITH compared AS (
        SELECT d.record_pos,
               CASE WHEN s.record_pos IS NULL THEN 'new'
                    WHEN d.record_value IS NOT DISTINCT FROM s.record_value THEN 'same'
                    ELSE 'restated' END AS outcome
        FROM {_VALID_RECORDS} d LEFT JOIN {DEDUPLICATED_RECORDS} s USING ({_KEY}))
    SELECT source_id, count(*) FILTER (outcome IS NULL) AS n_unusable, count(*) FILTER (outcome = 'new') AS n_new,
           count(*) FILTER (outcome = 'same') AS n_same, count(*) FILTER (outcome = 'restated') AS n_restated,
           min(datetime) FILTER (outcome = 'restated') AS oldest_restated
    FROM raw_records LEFT JOIN compared USING (record_pos) GROUP BY source_id"""

SOURCE_CONFLICTS = f"""
    SELECT {_KEY}, count(*) AS n_rows, count(DISTINCT source_id) AS n_sources,
           count(DISTINCT record_value) AS n_values, arg_min(source_id, record_pos) AS first_source_id,
           arg_max(source_id, record_pos) AS last_source_id
    FROM {_VALID_RECORDS} GROUP BY ALL HAVING n_sources > 1 AND n_values > 1"""

MERGE_MODEL_DIMENSIONS = union_dimensions_sql(
    f"""
    WITH delivered AS (
        SELECT @dim_pos AS pos, {canonical_uuid_sql("@dim_uuid")} AS uuid, @fold(@dim_name) AS name,
               coalesce(@dim_description, '') AS description
        FROM raw_@dims),
    new_ids AS (
        FROM delivered WHERE uuid IS NOT NULL AND name IS NOT NULL AND uuid NOT IN (SELECT @dim_uuid FROM model_@dims)
        QUALIFY pos = min(pos) OVER (PARTITION BY uuid))
    SELECT '@dim' AS table_name, 'inserted' AS origin, * FROM new_ids
    WHERE name NOT IN (SELECT @dim_name FROM model_@dims) QUALIFY pos = min(pos) OVER (PARTITION BY name)
    UNION ALL SELECT '@dim', 'stored', @dim_pos, @dim_uuid, @dim_name, @dim_description FROM model_@dims"""
)

UPSERT_MODEL_RECORDS = f"""
    WITH accepted AS (
        FROM {_VALID_RECORDS}
        WHERE entity_uuid IN (SELECT entity_uuid FROM model_entities)
          AND attribute_uuid IN (SELECT attribute_uuid FROM model_attributes)
        QUALIFY record_pos = max(record_pos) OVER (PARTITION BY {_KEY})),
    merged AS (
        SELECT {_KEY}, coalesce(d.record_value, s.record_value) AS record_value,
               CASE WHEN s.record_pos IS NULL THEN 'inserted'
                    WHEN d.record_pos IS NOT NULL AND d.record_value IS DISTINCT FROM s.record_value THEN 'updated'
                    ELSE 'kept' END AS action
        FROM accepted d FULL JOIN {DEDUPLICATED_RECORDS} s USING ({_KEY}))
    SELECT {_KEY}, action, {VALUE_COLUMNS} FROM merged"""

EXTEND_STORED_MODEL = f"""
    WITH entity_ids AS (SELECT entity_name, arg_min(entity_uuid, entity_pos) AS id FROM model_entities GROUP BY ALL),
    attribute_ids AS (
        SELECT attribute_name, arg_min(attribute_uuid, attribute_pos) AS id FROM model_attributes GROUP BY ALL),
    delivered AS (
        FROM (SELECT t.* REPLACE (coalesce(e.id, entity_uuid) AS entity_uuid,
                                  coalesce(a.id, attribute_uuid) AS attribute_uuid)
              FROM ({TRANSFORM_SOURCES}) t
              LEFT JOIN entity_ids e USING (entity_name) LEFT JOIN attribute_ids a USING (attribute_name))
        QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1),
    merged AS (
        SELECT {_KEY}, entity_name, attribute_name, coalesce(d.cell, s.cell) AS cell,
               CASE WHEN s.cell IS NULL THEN 'inserted'
                    WHEN d.cell IS NOT NULL AND d.cell IS DISTINCT FROM s.cell THEN 'updated'
                    ELSE 'kept' END AS action
        FROM (SELECT *, {_CELL} FROM delivered) d
        FULL JOIN (SELECT *, {_CELL} FROM (SELECT {_KEY}, {VALUE_COLUMNS} FROM {DEDUPLICATED_RECORDS})) s USING ({_KEY}))
    SELECT datetime, entity_uuid, coalesce(e.name, entity_name) AS entity_name,
           attribute_uuid, coalesce(a.name, attribute_name) AS attribute_name, action, cell.*
    FROM merged
    LEFT JOIN (SELECT entity_uuid, arg_min(entity_name, entity_pos) AS name FROM model_entities GROUP BY ALL) e
        USING (entity_uuid)
    LEFT JOIN (SELECT attribute_uuid, arg_min(attribute_name, attribute_pos) AS name
               FROM model_attributes GROUP BY ALL) a USING (attribute_uuid)"""

RESOLVE_ENTITY_ALIASES = f"""
    WITH RECURSIVE listed AS (
        SELECT {canonical_uuid_sql("entity_uuid")} AS id, entity_name AS name, min(entity_pos) AS pos
        FROM raw_entities WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
    reachable(start, id) AS (
        SELECT id, id FROM listed
        UNION
        SELECT start, other.id FROM reachable JOIN listed one USING (id) JOIN listed other USING (name))
    SELECT start AS entity_uuid, arg_min(id, pos) AS survivor_uuid, arg_min(name, pos) AS survivor_name,
           count(DISTINCT id) AS n_ids, count(DISTINCT name) AS n_names
    FROM reachable JOIN listed USING (id) GROUP BY start"""

REPOINT_ALIAS_RECORDS = f"""
    SELECT datetime, survivor_uuid AS entity_uuid, attribute_uuid, min(r.record_pos) AS record_pos,
           arg_min(r.entity_uuid, r.record_pos) AS original_uuid, count(*) AS n_rows
    FROM {_VALID_RECORDS} r JOIN ({RESOLVE_ENTITY_ALIASES}) USING (entity_uuid)
    GROUP BY datetime, survivor_uuid, attribute_uuid"""
