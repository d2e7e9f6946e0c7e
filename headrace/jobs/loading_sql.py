"""DuckDB reference queries over the landing tables that define the expected output of the loading jobs."""

from headrace.jobs.chat_sql import CURRENT_DIRECTORY
from headrace.jobs.crm_sql import LIVE_OBJECTS, SEQUENCED_CHANGES

_OBJECT_COLUMNS = "object_type, record_id, change_no, created_at, updated_at, properties, associations"
_UPSERTS = f"(SELECT * FROM {SEQUENCED_CHANGES} WHERE NOT is_delete)"


def _version_history_sql(changes: str) -> str:
    return f"""
    WITH counting AS (
        SELECT * FROM {changes}
        QUALIFY row_number() OVER (
            PARTITION BY object_type, record_id, seq ORDER BY is_delete DESC, change_no DESC) = 1),
    edges AS (
        SELECT * FROM counting WINDOW w AS (PARTITION BY object_type, record_id ORDER BY seq)
        QUALIFY is_delete OR lag(is_delete, 1, true) OVER w
            OR properties IS DISTINCT FROM lag(properties) OVER w
            OR associations IS DISTINCT FROM lag(associations) OVER w)
    SELECT object_type, record_id, seq AS valid_from, lead(seq) OVER w AS valid_to, valid_to IS NULL AS is_current,
           change_no, properties, associations
    FROM edges WINDOW w AS (PARTITION BY object_type, record_id ORDER BY seq) QUALIFY NOT is_delete"""


LATEST_UPSERTS = f"""
SELECT {_OBJECT_COLUMNS} FROM {_UPSERTS}
QUALIFY row_number() OVER (PARTITION BY object_type, record_id ORDER BY seq DESC, change_no DESC) = 1"""

CURRENT_OBJECTS = f"SELECT {_OBJECT_COLUMNS} FROM {LIVE_OBJECTS}"
UPSERT_HISTORY = _version_history_sql(_UPSERTS)
OBJECT_HISTORY = _version_history_sql(SEQUENCED_CHANGES)

MIXED_TABLE_ROWS = f"""
SELECT 'contacts' AS destination, record_id AS record_key, change_no AS source_no
FROM {LIVE_OBJECTS} WHERE object_type = 'contacts'
UNION ALL
SELECT 'calls', record_id, max(change_no) FROM crm_changes
WHERE object_type = 'calls' AND archived IS NOT TRUE AND record_id IS NOT NULL GROUP BY record_id
UNION ALL
SELECT 'deals_history', record_id, change_no FROM ({OBJECT_HISTORY}) WHERE object_type = 'deals'
UNION ALL
SELECT 'tickets_log', record_id, change_no FROM crm_changes WHERE object_type = 'tickets' AND archived IS NOT TRUE
UNION ALL
SELECT 'members', entity_id, row_no FROM {CURRENT_DIRECTORY} WHERE entity = 'members'"""

_LISTINGS = """
WITH snapshots AS (
    SELECT snapshot_no, lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no
    FROM directory_snapshots GROUP BY snapshot_no),
listed AS (
    SELECT *, to_json((team_id, display_name, email, member_roles, visibility, created_at)) AS content
    FROM directory_snapshots JOIN snapshots USING (snapshot_no)
    WHERE entity_id IS NOT NULL
      AND row_no IN (SELECT max(row_no) FROM directory_snapshots GROUP BY snapshot_no, entity, entity_id))"""

DIRECTORY_CHANGES = f"""{_LISTINGS}
SELECT n.snapshot_no, n.entity, n.entity_id,
       CASE WHEN o.content IS NULL THEN 'inserted' WHEN o.content = n.content THEN 'unchanged' ELSE 'updated' END
           AS change_type,
       n.team_id, n.display_name, n.email, n.visibility
FROM listed n LEFT JOIN listed o ON (o.next_no, o.entity, o.entity_id) = (n.snapshot_no, n.entity, n.entity_id)
UNION ALL
SELECT o.next_no, o.entity, o.entity_id, 'deleted', o.team_id, o.display_name, o.email, o.visibility
FROM listed o ANTI JOIN listed n ON (o.next_no, o.entity, o.entity_id) = (n.snapshot_no, n.entity, n.entity_id)
WHERE o.next_no IS NOT NULL"""

DIRECTORY_HISTORY = f"""{_LISTINGS},
marked AS (
    SELECT *, (lag(next_no) OVER w = snapshot_no AND lag(content) OVER w = content) IS NOT TRUE AS opens
    FROM listed WINDOW w AS (PARTITION BY entity, entity_id ORDER BY snapshot_no)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY entity, entity_id ORDER BY snapshot_no) AS run FROM marked)
SELECT entity, entity_id, min(snapshot_no) AS valid_from, last(next_no ORDER BY snapshot_no) AS valid_to,
       valid_to IS NULL AS is_current, first(row_no ORDER BY snapshot_no) AS row_no,
       team_id, display_name, email, visibility
FROM runs GROUP BY entity, entity_id, run, team_id, display_name, email, visibility"""

APPENDED_EVENTS = """
SELECT event_no, fetched_at, property_id, visitor_id, event_time, event_name, page_path, country, revenue
FROM web_events"""
