"""DuckDB reference query over the landing tables for the table catalog derived from field descriptors."""

DESCRIBED_TABLES = """
WITH fields AS (
    SELECT * FROM field_descriptors WHERE source_name IN ('hr', 'sales')
    QUALIFY row_number() OVER (PARTITION BY source_name, table_name, field_name ORDER BY descriptor_no DESC) = 1),
tables AS (
    SELECT source_name, table_name, count(*) AS field_count, list(field_name) AS names,
           string_agg(field_name, ',' ORDER BY key_position, field_name) FILTER (key_position IS NOT NULL) AS keys,
           source_name = 'sales' AND table_name = 'Attachments' AS appends,
           if(source_name = 'hr', ['lastModifiedDateTime', 'lastModifiedDate', 'lastModifiedOn'], ['Modified_Time'])
               AS candidates
    FROM fields GROUP BY source_name, table_name)
SELECT source_name, table_name, field_count, coalesce(keys, '') AS primary_keys,
       if(appends, NULL, [name FOR name IN candidates IF list_contains(names, name)][1]) AS cursor_field,
       CASE WHEN appends THEN 'append' WHEN cursor_field IS NULL THEN 'snapshot' ELSE 'cdc' END AS ingestion_type
FROM tables"""
