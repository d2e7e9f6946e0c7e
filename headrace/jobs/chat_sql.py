"""DuckDB reference queries over the landing tables for the chat jobs."""

ACTIVE_MESSAGES = """(
    SELECT *, if(parent_message_id IS NULL, 'messages', 'message_replies') AS table_name,
           if(removed, fetched_at, modified_at) AS seq
    FROM chat_messages WHERE message_id IS NOT NULL AND seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, removed IS TRUE DESC, delivery_no DESC) = 1
        AND removed IS NOT TRUE)"""

CURRENT_DIRECTORY = """(
    SELECT * FROM directory_snapshots
    WHERE snapshot_no = (SELECT max(snapshot_no) FROM directory_snapshots) AND entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY row_no DESC) = 1)"""

_ALL_ROWS = f"""(
    SELECT entity AS table_name, entity_id AS record_id, created_at AS sort_time, left(display_name, 100) AS preview
    FROM {CURRENT_DIRECTORY} WHERE entity IN ('teams', 'channels', 'members')
    UNION ALL
    SELECT table_name, message_id, modified_at, left(body.content, 100) FROM {ACTIVE_MESSAGES})"""

CURRENT_MESSAGES = f"""
SELECT message_id, table_name, team_id, channel_id, parent_message_id, created_at, modified_at, importance, subject,
       sender.user_id AS sender_id, body.content AS content, coalesce(len(reactions), 0)::INT AS reaction_count,
       to_json(reactions)::VARCHAR AS reactions_json
FROM {ACTIVE_MESSAGES}"""

MESSAGE_HISTORY = """
WITH changes AS (
    SELECT message_id, delivery_no, subject, body.content AS content, removed IS TRUE AS is_delete,
           if(removed, fetched_at, modified_at) AS valid_from
    FROM chat_messages WHERE message_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id, valid_from ORDER BY is_delete DESC, delivery_no DESC) = 1),
edges AS (
    SELECT * FROM changes WINDOW w AS (PARTITION BY message_id ORDER BY valid_from)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER w
        OR subject IS DISTINCT FROM lag(subject) OVER w OR content IS DISTINCT FROM lag(content) OVER w)
SELECT * EXCLUDE (is_delete), lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM edges WINDOW w AS (PARTITION BY message_id ORDER BY valid_from) QUALIFY NOT is_delete"""

BUSIEST_CHANNELS = f"""
WITH named AS (
    SELECT t.display_name AS team_name, c.display_name AS channel_name, count(*) AS message_count,
           max(m.modified_at) AS latest_message, min(m.created_at) AS oldest_message
    FROM {ACTIVE_MESSAGES} m
    LEFT JOIN {CURRENT_DIRECTORY} t ON t.entity = 'teams' AND t.entity_id = m.team_id
    LEFT JOIN {CURRENT_DIRECTORY} c ON c.entity = 'channels' AND c.entity_id = m.channel_id
    WHERE m.parent_message_id IS NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY message_count DESC, team_name NULLS FIRST, channel_name NULLS FIRST)::INT AS place, *
FROM named QUALIFY place <= 20"""

BUSIEST_THREADS = f"""
WITH live AS {ACTIVE_MESSAGES},
threads AS (
    SELECT m.message_id, m.subject, left(m.body.content, 80) AS preview, m.created_at, count(*) AS reply_count,
           max(r.modified_at) AS latest_reply
    FROM live m JOIN live r ON r.parent_message_id = m.message_id
    WHERE m.parent_message_id IS NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY reply_count DESC, latest_reply DESC, message_id)::INT AS place, *
FROM threads QUALIFY place <= 10"""

LATEST_ROWS = f"""
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY sort_time DESC NULLS LAST, record_id)::INT AS place,
       record_id, sort_time, preview
FROM {_ALL_ROWS} QUALIFY place <= 10"""

ROW_COUNTS = f"""
SELECT table_name, count(record_id) AS row_count
FROM (VALUES ('teams'), ('channels'), ('members'), ('messages'), ('message_replies')) t(table_name)
LEFT JOIN {_ALL_ROWS} USING (table_name) GROUP BY ALL"""
