"""DuckDB SQL queries that define the expected output of the jobs in `validating`."""

from factloom.plans.terms_sql import (
    ALLOWED_KINDS,
    HAS_NULL_KEY,
    IS_ALLOWED,
    IS_MISSING,
    VALUE_COLUMNS,
    canonical_uuid_sql,
    union_dimensions_sql,
    is_valid_datetime_sql,
)


def _dimension_ctes(table: str, raw_table: str, name_func: str, scope: str) -> str:
    return f"""
        {table}_filled AS (FROM {raw_table} WHERE {table}_uuid IS NOT NULL AND {table}_name IS NOT NULL),
        {table}_by_id AS (
            SELECT *, min({table}_pos) OVER (PARTITION BY {scope}, {table}_uuid) AS id_pos FROM {table}_filled),
        {table}_by_name AS (
            SELECT *, min({table}_pos) OVER (PARTITION BY {scope}, {table}_name) AS name_pos,
                   {canonical_uuid_sql(f"{table}_uuid")} AS id
            FROM {table}_by_id WHERE {table}_pos = id_pos),
        {table}_clean AS (
            SELECT {scope} AS scope, source_id, {table}_pos, id AS {table}_uuid,
                   {name_func}({table}_name) AS {table}_name, coalesce({table}_description, '') AS {table}_description
            FROM {table}_by_name WHERE {table}_pos = name_pos AND id IS NOT NULL)"""


def _cleaning_ctes(scope: str) -> str:
    """Build the CTEs for all cleaning steps, validating rows within each partition of the `scope` expression."""
    return f"""
        WITH {_dimension_ctes("entity", "raw_entities", "", scope)},
        {_dimension_ctes("attribute", "raw_attributes", "lower", scope)},
        record_counted AS (
            SELECT *, count(*) OVER (PARTITION BY {scope}, datetime, entity_uuid, attribute_uuid) AS n_copies
            FROM raw_records WHERE NOT {HAS_NULL_KEY} AND NOT {IS_MISSING}),
        record_timed AS (
            SELECT {scope} AS scope, source_id, record_pos, datetime, {canonical_uuid_sql("entity_uuid")} AS entity_uuid,
                   {canonical_uuid_sql("attribute_uuid")} AS attribute_uuid, record_value
            FROM record_counted WHERE n_copies = 1 AND {is_valid_datetime_sql("datetime")}),
        record_clean AS (FROM record_timed WHERE NOT {HAS_NULL_KEY} AND {IS_ALLOWED}),
        record_with_entity AS (FROM record_clean SEMI JOIN entity_clean USING (scope, entity_uuid)),
        record_linked AS (FROM record_with_entity SEMI JOIN attribute_clean USING (scope, attribute_uuid))"""


_CLEANING_CTES = _cleaning_ctes("true")

_CHECKS = """checks(step, check_name, is_error) AS (VALUES
    (1, 'entity_uuid_null', true), (2, 'entity_name_null', true), (3, 'entity_uuid_repeated', false),
    (4, 'entity_name_repeated', false), (5, 'entity_uuid_malformed', true), (6, 'attribute_uuid_null', true),
    (7, 'attribute_name_null', true), (8, 'attribute_uuid_repeated', false), (9, 'attribute_name_repeated', false),
    (10, 'attribute_uuid_malformed', true), (11, 'record_key_null', true), (12, 'record_value_missing', false),
    (13, 'record_key_repeated', true), (14, 'record_datetime_malformed', true), (15, 'record_uuid_malformed', true),
    (16, 'record_value_type', true), (17, 'orphan_entity', true), (18, 'orphan_attribute', true),
    (19, 'unused_entity', true), (20, 'unused_attribute', false))"""

_DIMENSION_VIOLATIONS = union_dimensions_sql(
    """
    SELECT source_id, '@dim_uuid_null' AS check_name FROM raw_@dims WHERE @dim_uuid IS NULL
    UNION ALL SELECT source_id, '@dim_name_null' FROM raw_@dims WHERE @dim_uuid IS NOT NULL AND @dim_name IS NULL
    UNION ALL SELECT source_id, '@dim_uuid_repeated' FROM @dim_by_id WHERE @dim_pos > id_pos
    UNION ALL SELECT source_id, '@dim_name_repeated' FROM @dim_by_name WHERE @dim_pos > name_pos
    UNION ALL SELECT source_id, '@dim_uuid_malformed' FROM @dim_by_name WHERE @dim_pos = name_pos AND id IS NULL
    UNION ALL SELECT source_id, 'unused_@dim' FROM @dim_clean ANTI JOIN record_linked USING (scope, @dim_uuid)"""
)

_VIOLATIONS = f"""offenders AS (
    {_DIMENSION_VIOLATIONS}
    UNION ALL SELECT source_id, 'record_key_null' FROM raw_records WHERE {HAS_NULL_KEY}
    UNION ALL SELECT source_id, 'record_value_missing' FROM raw_records WHERE NOT {HAS_NULL_KEY} AND {IS_MISSING}
    UNION ALL SELECT source_id, 'record_key_repeated' FROM record_counted WHERE n_copies > 1
    UNION ALL SELECT source_id, 'record_datetime_malformed' FROM record_counted
              WHERE n_copies = 1 AND NOT {is_valid_datetime_sql("datetime")}
    UNION ALL SELECT source_id, 'record_uuid_malformed' FROM record_timed WHERE {HAS_NULL_KEY}
    UNION ALL SELECT source_id, 'record_value_type' FROM record_timed WHERE NOT {HAS_NULL_KEY} AND NOT {IS_ALLOWED}
    UNION ALL SELECT source_id, 'orphan_entity' FROM record_clean ANTI JOIN record_with_entity USING (record_pos)
    UNION ALL SELECT source_id, 'orphan_attribute'
              FROM record_with_entity ANTI JOIN record_linked USING (record_pos))"""

VALIDATE_OUTPUT = f"""
    {_CLEANING_CTES}, {_CHECKS}, {_VIOLATIONS},
    counted AS (
        SELECT step, check_name, is_error, count(source_id) AS n_rows
        FROM checks LEFT JOIN offenders USING (check_name) GROUP BY ALL)
    SELECT *, step IS NOT DISTINCT FROM (SELECT min(step) FROM counted WHERE is_error AND n_rows > 0) AS first_error
    FROM counted"""

VALIDATE_EACH_SOURCE = f"""
    {_cleaning_ctes("source_id")}, {_CHECKS}, {_VIOLATIONS},
    sources AS (
        SELECT source_id AS source FROM raw_entities
        UNION SELECT source_id FROM raw_attributes UNION SELECT source_id FROM raw_records),
    failures AS (
        SELECT source_id AS source, arg_min(check_name, step) AS first_error
        FROM offenders JOIN checks USING (check_name) WHERE is_error GROUP BY ALL)
    SELECT source AS source_id, first_error FROM failures
    UNION ALL BY NAME
    SELECT source AS source_id,
           (SELECT count(*) FROM entity_clean WHERE scope = source) AS n_entities,
           (SELECT count(*) FROM attribute_clean WHERE scope = source) AS n_attributes,
           (SELECT count(*) FROM record_clean WHERE scope = source) AS n_records,
           (SELECT count(*) FROM offenders o WHERE o.source_id = source AND check_name = 'unused_attribute')
               AS n_unused_attributes
    FROM sources ANTI JOIN failures USING (source)"""

PUBLISH_CLEAN_MODEL = f"""
    {_CLEANING_CTES}
    SELECT record_pos, entity_pos, attribute_pos, datetime, entity_name, attribute_name, {VALUE_COLUMNS}
    FROM record_clean JOIN entity_clean USING (entity_uuid) JOIN attribute_clean USING (attribute_uuid)"""

CLEAN_ENTITIES = (
    f"{_CLEANING_CTES} SELECT * EXCLUDE (scope, source_id) FROM entity_clean"
)

CLEAN_ATTRIBUTES = (
    f"{_CLEANING_CTES} SELECT * EXCLUDE (scope, source_id) FROM attribute_clean"
)

CLEAN_RECORDS = f"""
    {_CLEANING_CTES} SELECT record_pos, datetime, entity_uuid, attribute_uuid, {VALUE_COLUMNS} FROM record_clean"""

DUPLICATE_REPORT = _CLEANING_CTES + union_dimensions_sql(
    """
    SELECT '@dim' AS table_name, @dim_pos AS pos, 'uuid' AS reason, @dim_uuid AS repeated_value, id_pos AS kept_pos
    FROM @dim_by_id WHERE @dim_pos > id_pos
    UNION ALL SELECT '@dim', @dim_pos, 'name', @dim_name, name_pos FROM @dim_by_name WHERE @dim_pos > name_pos"""
)

CHECK_NULL_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {table}_pos AS pos, '{column}' AS column_name, source_id
        FROM {raw_table} WHERE {column} IS NULL"""
    for table, raw_table, columns in (
        ("entity", "raw_entities", ("entity_uuid", "entity_name")),
        ("attribute", "raw_attributes", ("attribute_uuid", "attribute_name")),
        ("record", "raw_records", ("datetime", "entity_uuid", "attribute_uuid")),
    )
    for column in columns
)

CHECK_RECORD_UNIQUE = f"""
    SELECT datetime, entity_uuid, attribute_uuid, count(*) AS n_rows, count(DISTINCT source_id) AS n_sources,
           min(record_pos) AS first_pos, max(record_pos) AS last_pos
    FROM raw_records WHERE NOT {HAS_NULL_KEY} AND NOT {IS_MISSING} GROUP BY ALL HAVING count(*) > 1"""

CHECK_DATETIME_FORMAT = f"""
    SELECT record_pos, source_id, datetime FROM raw_records
    WHERE NOT {HAS_NULL_KEY} AND NOT {IS_MISSING} AND NOT {is_valid_datetime_sql("datetime")}"""

CHECK_VALUE_TYPES = f"""
    SELECT source_id, value_type,
           CASE WHEN value_type = 'missing' THEN 'dropped'
                WHEN value_type IN {ALLOWED_KINDS} THEN 'allowed' ELSE 'error' END AS verdict,
           count(*) AS n_rows, min(record_pos) AS first_pos
    FROM (SELECT *, if({IS_MISSING}, 'missing', coalesce(record_value.kind, 'unknown')) AS value_type
          FROM raw_records)
    GROUP BY ALL"""

NORMALIZE_UUIDS = f"""
    SELECT raw_id, {canonical_uuid_sql("raw_id")} AS canonical_id, count(*) AS n_uses
    FROM (SELECT entity_uuid AS raw_id FROM raw_entities UNION ALL SELECT attribute_uuid FROM raw_attributes
          UNION ALL SELECT entity_uuid FROM raw_records UNION ALL SELECT attribute_uuid FROM raw_records)
    WHERE raw_id IS NOT NULL GROUP BY raw_id"""

ORPHAN_RECORDS = _CLEANING_CTES + union_dimensions_sql(f"""
    SELECT record_pos, '@dim' AS missing_from, source_id, @dim_uuid AS uuid,
           EXISTS (FROM raw_@dims d WHERE {canonical_uuid_sql("d.@dim_uuid")} = r.@dim_uuid) AS was_delivered
    FROM record_clean r ANTI JOIN @dim_clean USING (@dim_uuid)""")

UNUSED_DIMENSION_ROWS = _CLEANING_CTES + union_dimensions_sql("""
    SELECT '@dim' AS table_name, @dim_pos AS pos, @dim_uuid AS uuid, @dim_name AS name,
           if('@dim' = 'entity', 'error', 'warning') AS severity
    FROM @dim_clean ANTI JOIN record_clean USING (@dim_uuid)""")

MODEL_COLLISIONS = " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, min({pos_col}) AS first_pos, concat_ws('|', {key_cols}) AS collided,
               count(*) AS n_rows, max({pos_col}) AS last_pos
        FROM {model_table} GROUP BY {key_cols} HAVING count(*) > 1"""
    for check_name, model_table, pos_col, key_cols in (
        ("entity_uuid", "model_entities", "entity_pos", "entity_uuid"),
        ("attribute_uuid", "model_attributes", "attribute_pos", "attribute_uuid"),
        ("attribute_name", "model_attributes", "attribute_pos", "attribute_name"),
        (
            "record_key",
            "model_records",
            "record_pos",
            "datetime, entity_uuid, attribute_uuid",
        ),
    )
)
