"""DuckDB reference queries over the landing tables: expected output of the source read jobs."""

WEEKLY_BATCHES = """
WITH numbered AS (
    SELECT *, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS origin,
           ceil((epoch_us(fetched_at) - epoch_us(origin)) / 604800e6)::BIGINT AS week
    FROM api_records)
SELECT record_no, origin + to_hours(168 * (week - 1)) AS batch_start, origin + to_hours(168 * week) AS batch_end,
       feed, scope_id, payload
FROM numbered"""
