"""DuckDB batch queries defining the expected output of the jobs in `streaming` once all input is processed."""

from factloom.plans.terms_sql import (
    HAS_NULL_KEY,
    IS_ALLOWED,
    IS_MISSING,
    READINGS,
    canonical_uuid_sql,
    uuid5_sql,
    is_valid_datetime_sql,
)

STREAM_VALIDATE_RECORDS = f"""
    SELECT record_pos, source_id, entity_id AS entity_uuid, attribute_id AS attribute_uuid,
           CASE WHEN has_null_key THEN 'key_null'
                WHEN {IS_MISSING} THEN 'value_missing'
                WHEN NOT {is_valid_datetime_sql("datetime")} THEN 'datetime_malformed'
                WHEN entity_id IS NULL OR attribute_id IS NULL THEN 'uuid_malformed'
                WHEN NOT {IS_ALLOWED} THEN 'value_type'
                WHEN entity_id NOT IN (SELECT entity_uuid FROM model_entities) THEN 'orphan_entity'
                WHEN attribute_id NOT IN (SELECT attribute_uuid FROM model_attributes) THEN 'orphan_attribute'
                ELSE 'accepted' END AS verdict
    FROM (SELECT *, {HAS_NULL_KEY} AS has_null_key, {canonical_uuid_sql("entity_uuid")} AS entity_id,
                 {canonical_uuid_sql("attribute_uuid")} AS attribute_id
          FROM raw_records)"""

STREAM_UPSERT_READINGS = f"""
    SELECT datetime, entity_name, attribute_name, reading_id, kind, v_float, v_int, v_str, v_bool, v_list
    FROM {READINGS}
    WHERE kind IS NOT NULL AND datetime IS NOT NULL AND entity_name IS NOT NULL AND attribute_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY datetime, entity_name, attribute_name ORDER BY received_at DESC, reading_id DESC) = 1"""

STREAM_REGISTER_ENTITIES = f"""
    SELECT entity AS entity_name, {uuid5_sql("'entity'", "entity")} AS entity_uuid,
           strftime(min(received_at), '%Y-%m-%d %H:%M:%S') AS first_received_at,
           count(DISTINCT reading_id) AS n_readings
    FROM source_long WHERE entity IS NOT NULL AND entity NOT IN (SELECT entity_name FROM model_entities)
    GROUP BY entity"""

STREAM_LATEST_VALUES = f"""
    SELECT entity_name, attribute_name, datetime, reading_id, value_json
    FROM {READINGS}
    WHERE kind IS NOT NULL AND datetime IS NOT NULL AND entity_name IS NOT NULL AND attribute_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_name, attribute_name ORDER BY observed_at DESC, received_at DESC, reading_id DESC) = 1"""

STREAM_DAILY_STATS = f"""
    SELECT attribute_name, datetime[1:10] AS day, count(*) AS n_readings,
           count(*) FILTER (received_at > observed_at + INTERVAL 24 HOUR) AS n_late, count(number) AS n_numbers,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (SELECT *, CASE WHEN isfinite(coalesce(v_float, v_int)) THEN coalesce(v_float, v_int) END AS number
          FROM {READINGS})
    WHERE attribute_name IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL"""
