"""The model's terms in DuckDB's SQL, shared by the statements of what each job returns.

These statements are written for plainness, not for scale: they use whole-group windows, recursion and theta joins
where the jobs avoid them. That makes them an independent check.
"""

ALLOWED_KINDS = "('float', 'int', 'str', 'bool', 'bytes', 'list')"
IS_MISSING = "(record_value IS NULL OR coalesce(isnan(record_value.v_float), false))"
IS_ALLOWED = f"coalesce(record_value.kind IN {ALLOWED_KINDS}, false)"
HAS_NULL_KEY = "(datetime IS NULL OR entity_uuid IS NULL OR attribute_uuid IS NULL)"
IS_YEAR = "regexp_full_match(datetime, '[0-9]{4}')"
JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

VALUE_COLUMNS = """record_value.kind AS kind, record_value.v_float AS v_float, record_value.v_int AS v_int,
    record_value.v_str AS v_str, record_value.v_bool AS v_bool, hex(record_value.v_bytes) AS v_bytes,
    record_value.v_list AS v_list"""

NUMBER = """CASE WHEN isfinite(coalesce(record_value.v_float, record_value.v_int::DOUBLE))
    THEN coalesce(record_value.v_float, record_value.v_int::DOUBLE) END"""

DEDUPLICATED_RECORDS = """(SELECT * FROM model_records
    QUALIFY row_number() OVER (PARTITION BY datetime, entity_uuid, attribute_uuid ORDER BY record_pos DESC) = 1)"""

# The feed without its copies, with each JSON value typed. `kind` is null unless a model accepts the value.
READINGS = f"""(
    SELECT *, CASE WHEN kind = 'float' THEN bare::DOUBLE END AS v_float,
           CASE WHEN kind = 'int' THEN bare::BIGINT END AS v_int,
           CASE WHEN kind = 'str' THEN json_extract_string(bare, '$') END AS v_str,
           CASE WHEN kind = 'bool' THEN bare = 'true' END AS v_bool,
           CASE WHEN kind = 'list' THEN value_json END AS v_list
    FROM (
        SELECT *, entity AS entity_name, lower(attribute) AS attribute_name,
               strftime(observed_at, '%Y-%m-%d %H:%M:%S') AS datetime,
               trim(value_json, ' ' || chr(9) || chr(10) || chr(13)) AS bare,
               CASE WHEN regexp_full_match(bare, '-?(0|[1-9][0-9]*)') AND try_cast(bare AS BIGINT) IS NOT NULL
                        THEN 'int'
                    WHEN regexp_full_match(bare, '{JSON_NUMBER}') THEN 'float'
                    WHEN bare IN ('true', 'false') THEN 'bool'
                    WHEN json_valid(bare) AND bare LIKE '"%' THEN 'str'
                    WHEN json_valid(bare) AND bare LIKE '[%' THEN 'list' END AS kind
        FROM (SELECT DISTINCT * FROM source_long)))"""


def is_valid_datetime_sql(time: str) -> str:
    shapes = r"\d{4}|\d{4}-\d\d|\d{4}-\d\d-\d\d|\d{4}-\d\d-\d\d \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"regexp_full_match({time}, '{shapes}')"


def canonical_uuid_sql(spelling: str) -> str:
    digits = f"replace(trim(replace(replace({spelling}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9a-fA-F]{{32}}') THEN {digits}::UUID::VARCHAR END"


def uuid5_sql(table: str, name: str) -> str:
    """The version 5 UUID, in the OID namespace, of two SQL expressions joined by a colon."""
    digest = f"sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode({table} || ':' || {name}::VARCHAR))"
    variant = f"translate({digest}[17], '0123456789abcdef', '89ab89ab89ab89ab')"
    return f"({digest}[1:12] || '5' || {digest}[14:16] || {variant} || {digest}[18:32])::UUID::VARCHAR"


def id_lookup_sql(table: str, *names: str) -> str:
    """A subquery for the id that each name means in the stored `entity` or `attribute` table."""
    stored = {"entity": "model_entities", "attribute": "model_attributes"}[table]
    listed = ", ".join(f"'{name}'" for name in names)
    return f"""(SELECT arg_min({table}_uuid, {table}_pos) FROM {stored}
        WHERE {table}_name IN ({listed}) GROUP BY {table}_name)"""


def latest_record_sql(attribute: str, condition: str = "true") -> str:
    """A subquery for each entity's latest stored record of an attribute."""
    return f"""(SELECT * FROM model_records WHERE attribute_uuid IN {id_lookup_sql("attribute", attribute)} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY entity_uuid ORDER BY datetime DESC, record_pos DESC) = 1)"""


def union_dimensions_sql(statement: str) -> str:
    """The union of a statement for entities and for attributes.

    In it, `@dim` stands for `entity` or `attribute`, `@dims` for the plural, and `@fold` for the function that
    normalises a name.
    """
    return " UNION ALL ".join(
        "("
        + statement.replace("@dims", plural)
        .replace("@dim", table)
        .replace("@fold", fold)
        + ")"
        for table, plural, fold in (
            ("entity", "entities", ""),
            ("attribute", "attributes", "lower"),
        )
    )
