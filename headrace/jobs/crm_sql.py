"""DuckDB reference queries over the landing tables that define the expected output of the CRM jobs."""

SEQUENCED_CHANGES = """(
    SELECT * FROM (
        SELECT *, archived IS TRUE AS is_delete,
               CASE WHEN archived THEN coalesce(archived_at, updated_at) ELSE updated_at END AS seq
        FROM crm_changes)
    WHERE record_id IS NOT NULL AND seq IS NOT NULL)"""

_ORDER_BY_LATEST = "ORDER BY seq DESC, is_delete DESC, change_no DESC"
_IS_LIVE = f"row_number() OVER (PARTITION BY object_type, record_id {_ORDER_BY_LATEST}) = 1 AND NOT is_delete"

LIVE_OBJECTS = f"(SELECT * FROM {SEQUENCED_CHANGES} QUALIFY {_IS_LIVE})"

OBJECTS_AT_MID_MONTH = f"""
SELECT object_type, record_id, change_no, created_at, updated_at, properties, associations
FROM {SEQUENCED_CHANGES} WHERE seq < TIMESTAMPTZ '2025-03-16 00:00:00+00' QUALIFY {_IS_LIVE}"""


def _property_sql(name: str) -> str:
    return f"nullif(try_cast(properties AS JSON) ->> {name}, '')"


def _parse_decimal_sql(expr: str, precision: int) -> str:
    is_number = (
        rf"regexp_full_match({expr}, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')"
    )
    return f"CASE WHEN {is_number} THEN try_cast({expr} AS DECIMAL({precision}, 2)) END"


def _parse_boolean_sql(expr: str) -> str:
    return f"lower({expr}) NOT IN ('false', 'f', 'no', 'n', '0')"


def _linked_ids_sql(target_type: str) -> str:
    links = f"json_extract(try_cast(associations AS JSON), {target_type})"
    return f"""CASE json_type({links})
        WHEN 'OBJECT' THEN [e ->> 'id' FOR e IN json_extract({links}, '$.results[*]')]
        WHEN 'ARRAY' THEN [if(json_type(e) = 'OBJECT', e ->> 'id', e ->> '$') FOR e IN json_extract({links}, '$[*]')]
        END"""


def _linked_ids_csv_sql(target_type: str) -> str:
    return f"coalesce(array_to_string([coalesce(id, '') FOR id IN {_linked_ids_sql(target_type)}], ','), '')"


TYPED_DEALS = f"""
SELECT record_id, updated_at, {_property_sql("'dealname'")} AS dealname, {_property_sql("'dealstage'")} AS dealstage,
       {_parse_decimal_sql(_property_sql("'amount'"), 18)} AS amount, {_property_sql("'closedate'")} AS closedate,
       {_parse_boolean_sql(_property_sql("'is_closed'"))} AS is_closed, {_linked_ids_csv_sql("'contacts'")} AS contact_ids,
       {_linked_ids_csv_sql("'companies'")} AS company_ids, {_linked_ids_csv_sql("'tickets'")} AS ticket_ids
FROM {LIVE_OBJECTS} WHERE object_type = 'deals'"""

TYPED_PROPERTIES = f"""
WITH fields AS (
    SELECT table_name AS object_type, field_name,
           CASE lower(field_type) WHEN 'number' THEN 'decimal' WHEN 'bool' THEN 'boolean' ELSE 'string' END
               AS value_type
    FROM field_descriptors WHERE source_name = 'crm'
    QUALIFY row_number() OVER (PARTITION BY table_name, field_name ORDER BY descriptor_no DESC) = 1),
cells AS (
    SELECT DISTINCT change_no, field_name, object_type, record_id, value_type, {_property_sql("field_name")} AS cell
    FROM crm_changes JOIN fields USING (object_type) WHERE archived IS NOT TRUE)
SELECT * EXCLUDE (cell),
       CASE value_type WHEN 'string' THEN cell END AS text_value,
       CASE value_type WHEN 'decimal' THEN {_parse_decimal_sql("cell", 18)} END AS number_value,
       CASE value_type WHEN 'boolean' THEN {_parse_boolean_sql("cell")} END AS bool_value
FROM cells"""

DESCRIBED_OBJECTS = f"""
WITH spellings AS (
    SELECT table_name AS object_type, field_name,
           row_number() OVER (PARTITION BY table_name, lower(field_name) ORDER BY max(descriptor_no)) AS spelling
    FROM field_descriptors WHERE source_name = 'crm' GROUP BY table_name, field_name)
SELECT object_type, record_id, change_no, updated_at, json_group_object(
    concat(field_name, '_' || nullif(spelling, 1)),
    coalesce(to_json(text_value), to_json(number_value), to_json(bool_value)))::VARCHAR AS properties_json
FROM {LIVE_OBJECTS} JOIN ({TYPED_PROPERTIES}) USING (object_type, record_id, change_no)
JOIN spellings USING (object_type, field_name)
GROUP BY object_type, record_id, change_no, updated_at"""

ASSOCIATION_LINKS = f"""
WITH live AS {LIVE_OBJECTS},
kinds AS (SELECT *, unnest(json_keys(try_cast(associations AS JSON))) AS target_type FROM live),
links AS (
    SELECT DISTINCT object_type, record_id, target_type, unnest({_linked_ids_sql("target_type")}) AS target_id FROM kinds)
SELECT *, EXISTS (SELECT 1 FROM live t WHERE t.object_type = target_type AND t.record_id = target_id) AS target_live
FROM links WHERE target_id IS NOT NULL"""

DAILY_DEAL_STAGES = f"""
WITH days AS (SELECT DATE '2025-03-01' + n::INT AS as_of_date FROM range(30) t(n)),
states AS (
    SELECT * FROM days JOIN {SEQUENCED_CHANGES} ON (seq AT TIME ZONE 'UTC')::DATE <= as_of_date
    WHERE object_type = 'deals'
    QUALIFY row_number() OVER (PARTITION BY as_of_date, record_id {_ORDER_BY_LATEST}) = 1)
SELECT as_of_date, coalesce({_property_sql("'dealstage'")}, '(none)') AS dealstage, count(*) AS deal_count,
       coalesce(sum({_parse_decimal_sql(_property_sql("'amount'"), 28)}), 0)::DECIMAL(28, 2) AS total_amount
FROM states WHERE NOT is_delete GROUP BY ALL"""
