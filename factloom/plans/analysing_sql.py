"""DuckDB reference queries for the jobs in `analysing`. Approximate jobs have no exact SQL equivalent."""

from factloom.plans.terms_sql import (
    DEDUPLICATED_RECORDS,
    IS_YEAR,
    NUMBER,
    VALUE_COLUMNS,
    id_lookup_sql,
    latest_record_sql,
    is_valid_datetime_sql,
)

_SERIES_KEY = "entity_uuid, attribute_uuid"
_IS_LATEST = f"row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY datetime DESC, record_pos DESC) = 1"
_ALL_NUMERIC_RECORDS = (
    f"(SELECT *, {NUMBER} AS value FROM model_records WHERE value IS NOT NULL)"
)
_CURRENT_NUMERIC_RECORDS = (
    f"(SELECT *, {NUMBER} AS value FROM {DEDUPLICATED_RECORDS} WHERE value IS NOT NULL)"
)
_YEARLY_VALUES = f"(SELECT {_SERIES_KEY}, try_cast(datetime AS INT) AS year, value FROM {_CURRENT_NUMERIC_RECORDS} WHERE {IS_YEAR})"

LATEST_VALUES = f"""
    SELECT {_SERIES_KEY}, datetime, count(*) OVER (PARTITION BY {_SERIES_KEY}) AS n_records, {VALUE_COLUMNS}
    FROM model_records QUALIFY {_IS_LATEST}"""

_BEFORE_CUTOFF = "datetime < '2023-07'"

ENTITY_SNAPSHOT_AS_OF = f"""
    SELECT entity_name, entity_uuid, r.record_value.v_float AS revenue, n.record_value.v_int AS staff,
           s.record_value.v_str AS status, l.record_value.v_bool AS listed, t.record_value.v_list AS tags,
           greatest(r.datetime, n.datetime, s.datetime, l.datetime, t.datetime) AS newest_datetime
    FROM model_entities
    LEFT JOIN {latest_record_sql("revenue", _BEFORE_CUTOFF)} r USING (entity_uuid)
    LEFT JOIN {latest_record_sql("staff", _BEFORE_CUTOFF)} n USING (entity_uuid)
    LEFT JOIN {latest_record_sql("status", _BEFORE_CUTOFF)} s USING (entity_uuid)
    LEFT JOIN {latest_record_sql("listed", _BEFORE_CUTOFF)} l USING (entity_uuid)
    LEFT JOIN {latest_record_sql("tags", _BEFORE_CUTOFF)} t USING (entity_uuid)"""

SCREEN_ENTITIES = f"""
    SELECT entity_name, entity_uuid, r.record_value.v_float AS revenue, n.record_value.v_int AS staff
    FROM model_entities
    JOIN {latest_record_sql("revenue")} r USING (entity_uuid)
    JOIN {latest_record_sql("staff")} n USING (entity_uuid)
    JOIN {latest_record_sql("status")} s USING (entity_uuid)
    LEFT JOIN {latest_record_sql("listed")} l USING (entity_uuid)
    WHERE isfinite(revenue) AND revenue >= 1000000 AND staff < 250 AND s.record_value.v_str = 'open'
      AND l.record_value.v_bool IS NOT TRUE"""

_PANEL_COLUMNS = ", ".join(
    f"max({NUMBER}) FILTER (attribute_uuid IN {id_lookup_sql('attribute', name)}) AS {name}"
    for name in ("revenue", "costs", "assets", "staff")
)

PIVOT_RECORDS_TO_WIDE = f"""
    SELECT entity_uuid, datetime, {_PANEL_COLUMNS} FROM {DEDUPLICATED_RECORDS}
    WHERE attribute_uuid IN {id_lookup_sql("attribute", "revenue", "costs", "assets", "staff")}
    GROUP BY entity_uuid, datetime"""

TOP_ENTITIES_PER_ATTRIBUTE = f"""
    SELECT attribute_uuid,
           (row_number() OVER (PARTITION BY attribute_uuid ORDER BY value DESC, entity_uuid))::INT AS place,
           entity_uuid, entity_name, datetime, value
    FROM (FROM {_ALL_NUMERIC_RECORDS} QUALIFY {_IS_LATEST})
    LEFT JOIN (SELECT entity_uuid, arg_min(entity_name, entity_pos) AS entity_name
               FROM model_entities GROUP BY ALL) USING (entity_uuid)
    QUALIFY place <= 10"""

VALUE_CHANGE_HISTORY = f"""
    WITH marked AS (
        SELECT *, record_value IS DISTINCT FROM lag(record_value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY datetime)
               AS changes
        FROM {DEDUPLICATED_RECORDS}),
    runs AS (
        SELECT {_SERIES_KEY}, run, record_value, min(datetime) AS valid_from, count(*) AS n_records
        FROM (SELECT *, sum(changes::INT) OVER (PARTITION BY {_SERIES_KEY} ORDER BY datetime) AS run FROM marked)
        GROUP BY ALL)
    SELECT {_SERIES_KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {_SERIES_KEY} ORDER BY run) AS valid_to,
           n_records, {VALUE_COLUMNS}
    FROM runs"""

RESOLVE_PERIODS = f"""
    WITH times AS (
        SELECT datetime, count(*) AS n_records,
               CASE WHEN {is_valid_datetime_sql("datetime")} THEN CASE length(datetime)
                    WHEN 4 THEN 'year' WHEN 7 THEN 'month' WHEN 10 THEN 'day' WHEN 16 THEN 'minute' ELSE 'second'
               END END AS time_precision,
               try_strptime(datetime || substr('0000-01-01 00:00:00', length(datetime) + 1), '%Y-%m-%d %H:%M:%S')
                   AS start
        FROM model_records GROUP BY datetime)
    SELECT datetime, time_precision, coalesce(time_precision IS NOT NULL AND year(start) >= 1, false) AS is_real,
           CASE WHEN is_real THEN start::VARCHAR END AS first_second,
           CASE WHEN is_real THEN (start + ('1 ' || time_precision)::INTERVAL - INTERVAL 1 SECOND)::VARCHAR END
               AS last_second,
           n_records
    FROM times"""

MONTHLY_ROLLUP = f"""
    SELECT {_SERIES_KEY}, datetime[1:7] AS month, count(*) AS n_values, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, arg_max(value, datetime) AS closing_value
    FROM {_CURRENT_NUMERIC_RECORDS} WHERE {is_valid_datetime_sql("datetime")} AND length(datetime) >= 7 GROUP BY ALL"""

FILL_MONTHLY_GAPS = f"""
    WITH observations AS (
        SELECT entity_uuid, try_cast(datetime || '-01' AS TIMESTAMP) AS observed, record_value.v_int AS units_made
        FROM {DEDUPLICATED_RECORDS}
        WHERE attribute_uuid IN {id_lookup_sql("attribute", "units_made")} AND record_value.v_int IS NOT NULL
          AND regexp_full_match(datetime, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
    months AS (
        SELECT entity_uuid, unnest(generate_series(min(observed), max(observed), INTERVAL 1 MONTH)) AS start
        FROM observations GROUP BY entity_uuid)
    SELECT m.entity_uuid, strftime(start, '%Y-%m') AS month, units_made,
           date_diff('month', observed, start)::INT AS months_stale
    FROM months m ASOF JOIN observations o ON m.entity_uuid = o.entity_uuid AND start >= observed"""

YEARLY_GROWTH = f"""
    SELECT this.*, before.value AS previous_value,
           (this.value - before.value) / nullif(abs(before.value), 0) AS growth
    FROM {_YEARLY_VALUES} this LEFT JOIN {_YEARLY_VALUES} before
      ON this.entity_uuid = before.entity_uuid AND this.attribute_uuid = before.attribute_uuid
     AND this.year = before.year + 1"""

ALIGN_SERIES_AS_OF = f"""
    SELECT p.record_pos, p.entity_uuid, p.datetime, p.record_value.v_float AS power_draw,
           t.datetime AS temperature_datetime, t.record_value.v_float AS temperature
    FROM (FROM model_records WHERE attribute_uuid IN {id_lookup_sql("attribute", "power_draw")}) p
    ASOF LEFT JOIN (FROM {DEDUPLICATED_RECORDS} WHERE attribute_uuid IN {id_lookup_sql("attribute", "temperature")}) t
      ON p.entity_uuid = t.entity_uuid AND p.datetime >= t.datetime"""

VALUE_OUTLIERS = f"""
    WITH medians AS (
        SELECT {_SERIES_KEY}, list(value ORDER BY value)[(count(*) + 1) // 2] AS series_median
        FROM {_ALL_NUMERIC_RECORDS} GROUP BY {_SERIES_KEY} HAVING count(*) >= 5),
    distances AS (
        SELECT *, abs(value - series_median) AS distance FROM {_ALL_NUMERIC_RECORDS} JOIN medians USING ({_SERIES_KEY})),
    deviations AS (
        SELECT {_SERIES_KEY}, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS series_mad
        FROM distances GROUP BY {_SERIES_KEY})
    SELECT record_pos, {_SERIES_KEY}, datetime, value, series_median, series_mad
    FROM distances JOIN deviations USING ({_SERIES_KEY}) WHERE series_mad > 0 AND distance > 10 * series_mad"""

PROFILE_ATTRIBUTES = f"""
    SELECT attribute_pos, attribute_name, count(record_pos) AS n_records, count(DISTINCT entity_uuid) AS n_entities,
           count(DISTINCT record_value) AS n_values,
           coalesce(array_to_string(list_sort(list_distinct(list(record_value.kind))), ','), '') AS kinds,
           min(datetime) AS first_datetime, max(datetime) AS last_datetime,
           min({NUMBER}) AS min_number, max({NUMBER}) AS max_number
    FROM model_attributes LEFT JOIN model_records USING (attribute_uuid) GROUP BY attribute_pos, attribute_name"""

ENTITY_COVERAGE = """
    SELECT entity_name, entity_uuid, count(record_pos) AS n_records, count(DISTINCT attribute_uuid) AS n_attributes,
           n_attributes - count(DISTINCT attribute_uuid) FILTER (datetime >= '2023') AS n_stale,
           min(datetime) AS first_datetime, max(datetime) AS last_datetime
    FROM model_entities LEFT JOIN model_records USING (entity_uuid) GROUP BY entity_pos, entity_name, entity_uuid"""

TOTALS_BY_CATEGORY = f"""
    SELECT coalesce(s.record_value.v_str, 'unknown') AS sector, year, count(*) AS n_entities,
           sum(value) AS total_revenue, median(value) AS median_revenue
    FROM {_YEARLY_VALUES} r LEFT JOIN {latest_record_sql("sector")} s USING (entity_uuid)
    WHERE r.attribute_uuid IN {id_lookup_sql("attribute", "revenue")} GROUP BY ALL"""

COUNT_LIST_ELEMENTS = """
    SELECT attribute_uuid, json_extract_string(item, '$') AS element, count(*) AS n_occurrences,
           count(DISTINCT record_pos) AS n_records, count(DISTINCT entity_uuid) AS n_entities
    FROM (SELECT *, unnest(json_extract(try_cast(record_value.v_list AS JSON), '$[*]')) AS item
          FROM model_records WHERE record_value.kind = 'list')
    WHERE json_type(item) = 'VARCHAR' GROUP BY ALL"""

ATTRIBUTE_COOCCURRENCE = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY attribute_uuid) AS n_holders
        FROM (SELECT DISTINCT {_SERIES_KEY} FROM model_records))
    SELECT a.attribute_uuid AS attribute_a, b.attribute_uuid AS attribute_b, count(*) AS n_both,
           count(*) / (min(a.n_holders) + min(b.n_holders) - count(*)) AS jaccard
    FROM held a JOIN held b ON a.entity_uuid = b.entity_uuid AND a.attribute_uuid < b.attribute_uuid GROUP BY ALL"""

ENTITY_HIERARCHY_ROOTS = f"""
    WITH RECURSIVE ids AS (SELECT DISTINCT entity_uuid FROM model_entities),
    links AS (
        SELECT r.entity_uuid AS child, arg_min(e.entity_uuid, entity_pos) AS parent
        FROM {latest_record_sql("parent")} r JOIN model_entities e ON entity_name = record_value.v_str GROUP BY ALL),
    below_a_root(entity_uuid, root_uuid, depth) AS (
        SELECT entity_uuid, entity_uuid, 0 FROM ids WHERE entity_uuid NOT IN (SELECT child FROM links)
        UNION ALL
        SELECT child, root_uuid, depth + 1 FROM below_a_root JOIN links ON parent = entity_uuid)
    SELECT entity_uuid, root_uuid, depth, root_uuid IS NULL AS cyclic
    FROM ids LEFT JOIN below_a_root USING (entity_uuid)"""
