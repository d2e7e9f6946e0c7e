"""DuckDB reference queries over the landing tables for the catalog jobs with their default arguments."""

_IS_LATEST = "row_number() OVER (PARTITION BY package_id ORDER BY metadata_modified DESC, fetch_no DESC) = 1"
_LATEST_PACKAGES = f"""(
    SELECT *, state IS DISTINCT FROM 'deleted' AS is_live, [t.name FOR t IN tags] AS tag_names,
           [g.name FOR g IN package_groups] AS group_names, [r.format FOR r IN resources] AS formats
    FROM catalog_packages WHERE package_id IS NOT NULL AND metadata_modified IS NOT NULL QUALIFY {_IS_LATEST})"""

BACKFILLED_PACKAGES = f"""
SELECT package_id, fetch_no, metadata_modified,
       date_trunc('day', metadata_modified AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS slice_start,
       least(slice_start + INTERVAL 24 HOURS, TIMESTAMPTZ '2025-03-31 06:00:00+00') AS slice_end,
       name, title, state, organization.name AS organization_name, coalesce(len(resources), 0)::INT AS resource_count,
       coalesce(len(tags), 0)::INT AS tag_count, coalesce(len(package_groups), 0)::INT AS group_count
FROM catalog_packages
WHERE package_id IS NOT NULL AND state IS DISTINCT FROM 'deleted'
  AND metadata_modified >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND metadata_modified < TIMESTAMPTZ '2025-03-31 06:00:00+00'
QUALIFY {_IS_LATEST}"""

PACKAGE_FILES = """
WITH entries AS (
    SELECT package_id AS parent_id, metadata_modified, fetch_no, unnest(resources) AS r,
           generate_subscripts(resources, 1)::INT - 1 AS position
    FROM catalog_packages WHERE metadata_modified IS NOT NULL AND state IS DISTINCT FROM 'deleted')
SELECT r.id AS resource_id, coalesce(nullif(r.package_id, ''), parent_id) AS package_id,
       metadata_modified AS package_metadata_modified, position, r.name, r.format, r.url, r.size
FROM entries WHERE r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY metadata_modified DESC, fetch_no DESC, position DESC) = 1"""

EMBEDDED_ENTITIES = """
WITH copies AS (
    SELECT 'organizations' AS dimension, fetch_no, 1 AS position, organization.* FROM catalog_packages
    UNION ALL BY NAME
    SELECT 'groups' AS dimension, fetch_no, generate_subscripts(package_groups, 1) AS position,
           unnest(package_groups, recursive := true)
    FROM catalog_packages
    UNION ALL BY NAME
    SELECT 'tags' AS dimension, fetch_no, generate_subscripts(tags, 1) AS position, unnest(tags, recursive := true)
    FROM catalog_packages)
SELECT dimension, id, name, title, description, state, fetch_no AS first_fetch_no FROM copies WHERE id != ''
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY fetch_no, position) = 1"""

ENRICHED_ORGANIZATIONS = f"""
WITH listed AS (
    SELECT try_cast(payload AS JSON) AS j, j ->> 'id' AS id FROM api_records
    WHERE feed = 'catalog_organizations' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1),
embedded AS (SELECT * FROM ({EMBEDDED_ENTITIES}) WHERE dimension = 'organizations')
SELECT l.id, e.id IS NOT NULL AS matched, coalesce(j ->> 'name', e.name) AS name,
       coalesce(e.title, j ->> 'title') AS title, coalesce(e.description, j ->> 'description') AS description,
       coalesce(e.state, j ->> 'state') AS state, try_cast(j ->> 'num_followers' AS BIGINT) AS num_followers
FROM listed l LEFT JOIN embedded e ON e.id = l.id"""

PACKAGE_EXTRAS = f"""
WITH entries AS (
    SELECT package_id, generate_subscripts(extras, 1)::INT - 1 AS position, unnest(extras, recursive := true)
    FROM {_LATEST_PACKAGES} WHERE is_live)
SELECT * FROM entries WHERE key IS NOT NULL"""

FACET_COUNTS = f"""
WITH live AS (SELECT * FROM {_LATEST_PACKAGES} WHERE is_live),
held AS (
    SELECT package_id, 'organization' AS facet, organization.name AS value FROM live
    UNION SELECT package_id, 'tags', unnest(tag_names) FROM live
    UNION SELECT package_id, 'groups', unnest(group_names) FROM live
    UNION SELECT package_id, 'res_format', unnest(formats) FROM live)
SELECT facet, value, count(*) AS package_count FROM held WHERE value != '' GROUP BY ALL"""

FILTERED_PACKAGES = f"""
WITH judged AS (
    SELECT package_id, name, title, state,
           is_live AND organization.name = 'central-office' AS publisher,
           organization.name = 'central-office' AS publisher_with_deleted,
           is_live AND list_has_all(tag_names, ['water', 'energy']) AS both_tags,
           is_live AND list_contains(group_names, 'environment') AND list_contains(formats, 'CSV') AS group_and_format,
           is_live AND name LIKE 'set-%7' AS name_pattern,
           is_live AND regexp_matches(concat_ws(' ', title, notes), '[cC][eE][nN][sS][uU][sS]') AS free_text
    FROM {_LATEST_PACKAGES})
SELECT filter_name, package_id, name, title, state
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (package_id, name, title, state)) INTO NAME filter_name VALUE passes)
WHERE passes"""
