"""DuckDB reference queries over the landing tables that define the expected output of the incremental jobs.

The queries assume the jobs run with their default arguments.
"""

_FIRST_RUN = "TIMESTAMPTZ '2025-03-16 00:00:00+00'"
_RUN_START = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"

CHANGES_SINCE_CURSOR = f"""
SELECT DISTINCT change_no, object_type, record_id, updated_at, properties,
       max(updated_at) OVER (PARTITION BY object_type) AS next_cursor
FROM crm_changes
WHERE archived IS NOT TRUE AND updated_at <= {_RUN_START}
  AND updated_at > CASE WHEN object_type IN ('contacts', 'deals') THEN TIMESTAMPTZ '2025-03-10 00:00:00+00'
                        ELSE TIMESTAMPTZ '2025-03-01 00:00:00+00' END"""

OLDEST_PENDING_READINGS = """
WITH pending AS (
    SELECT DISTINCT reading_no, tag_webid, sample_time, raw_value FROM sensor_readings
    WHERE tag_webid IS NOT NULL AND sample_time > TIMESTAMPTZ '2025-03-29 06:00:00+00'),
taken AS (SELECT * FROM pending QUALIFY rank() OVER (PARTITION BY tag_webid ORDER BY sample_time) <= 200)
SELECT *, max(sample_time) OVER w AS next_cursor, count(*) OVER w AS batch_size
FROM taken WINDOW w AS (PARTITION BY tag_webid)"""

REFRESHED_OBJECTS = f"""
WITH changes AS (
    SELECT *, fetched_at <= {_FIRST_RUN} AS was_loaded,
           max(if(was_loaded, least(updated_at, {_FIRST_RUN}), NULL)) OVER (PARTITION BY object_type) AS saved
    FROM crm_changes WHERE archived IS NOT TRUE AND record_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT object_type, record_id, change_no, updated_at, properties,
       CASE WHEN was_loaded THEN 'kept'
            WHEN bool_or(was_loaded) OVER (PARTITION BY object_type, record_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM changes WHERE was_loaded OR saved IS NULL OR updated_at >= saved - INTERVAL 6 HOURS
QUALIFY row_number() OVER (PARTITION BY object_type, record_id ORDER BY updated_at DESC, change_no DESC) = 1"""

CATCH_UP_BATCHES = f"""
WITH backlog AS (
    SELECT DISTINCT change_no, object_type, record_id, updated_at,
           min(updated_at) OVER (PARTITION BY object_type) AS oldest
    FROM crm_changes WHERE archived IS NOT TRUE AND updated_at < {_RUN_START}),
placed AS (
    SELECT *, oldest + to_hours((epoch_us(updated_at) - epoch_us(oldest)) // 3600000000) AS window_start FROM backlog)
SELECT object_type, window_start, least(window_start + INTERVAL 1 HOUR, {_RUN_START}) AS window_end,
       row_number() OVER (PARTITION BY object_type ORDER BY window_start) AS batch_no,
       count(*) AS row_count, count(DISTINCT record_id) AS record_count, max(updated_at) AS max_cursor
FROM placed GROUP BY object_type, window_start"""

CHANNEL_CURSORS = f"""
WITH deliveries AS (
    SELECT DISTINCT delivery_no, team_id, channel_id, fetched_at, modified_at,
           max(if(fetched_at <= {_FIRST_RUN}, modified_at, NULL)) OVER (PARTITION BY team_id, channel_id) AS old_cursor,
           EXISTS (
               SELECT 1 FROM directory_snapshots
               WHERE entity = 'channels' AND entity_id = channel_id
                 AND snapshot_no = (SELECT max(snapshot_no) FROM directory_snapshots)) AS listed
    FROM chat_messages),
judged AS (
    SELECT *, listed AND fetched_at > {_FIRST_RUN} AND (modified_at < old_cursor) IS NOT TRUE AS is_read
    FROM deliveries)
SELECT team_id, channel_id, old_cursor, greatest(old_cursor, max(modified_at) FILTER (is_read)) AS new_cursor,
       count(*) FILTER (is_read) AS row_count,
       CASE WHEN NOT listed THEN 'failed' WHEN new_cursor IS DISTINCT FROM old_cursor THEN 'advanced' ELSE 'idle' END
           AS status
FROM judged GROUP BY team_id, channel_id, old_cursor, listed"""
