"""DuckDB reference queries over the landing tables: expected historian job output for 29 and 30 March 2025."""

_START = "TIMESTAMPTZ '2025-03-29 00:00:00+00'"
_END = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"
_HOURLY_RANGES = f"(SELECT {_START} + to_hours(n) AS opens, {_START} + to_hours(n + 1) AS closes FROM range(48) t(n))"
_NUMERIC_VALUE = r"""CASE WHEN regexp_full_match(raw_value, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
    AND isfinite(try_cast(raw_value AS DOUBLE)) THEN try_cast(raw_value AS DOUBLE) END"""

SAMPLES = f"""(
    SELECT tag_webid, sample_time, {_NUMERIC_VALUE} AS value FROM sensor_readings
    WHERE tag_webid IS NOT NULL AND sample_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag_webid, sample_time ORDER BY reading_no DESC) = 1
        AND good IS NOT FALSE AND value IS NOT NULL)"""

_SAMPLE_INTERVALS = f"""(
    SELECT *, lead(sample_time) OVER w AS next_time, lead(value) OVER w AS next_value,
           (epoch_us(next_time) - epoch_us(sample_time)) / 1e6 AS seconds
    FROM {SAMPLES} WINDOW w AS (PARTITION BY tag_webid ORDER BY sample_time))"""

_OBJECTS = """(
    SELECT * FROM plant_objects WHERE webid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, webid ORDER BY object_no DESC) = 1)"""

_FRAME_POINTS = f"""(
    SELECT f.webid AS frame_webid, p.webid AS tag_webid, f.start_time, f.end_time
    FROM {_OBJECTS} f JOIN {_OBJECTS} p USING (parent_webid)
    WHERE f.kind = 'event_frame' AND p.kind = 'point' AND f.start_time IS NOT NULL)"""


def _interpolate_sql(time_col: str) -> str:
    return f"value + coalesce((next_value - value) * (epoch_us({time_col}) - epoch_us(sample_time)) / 1e6 / seconds, 0)"


TYPED_READINGS = f"""
SELECT reading_no, tag_webid, sample_time, {_NUMERIC_VALUE} AS value, coalesce(good, true) AS good,
       coalesce(questionable, false) AS questionable, coalesce(substituted, false) AS substituted,
       coalesce(annotated, false) AS annotated, coalesce(units, '') AS units
FROM sensor_readings WHERE tag_webid != '' AND sample_time IS NOT NULL"""

LATEST_READINGS = f"""
SELECT tag_webid, sample_time, reading_no, {_NUMERIC_VALUE} AS value, coalesce(good, true) AS good,
       coalesce(questionable, false) AS questionable, coalesce(units, '') AS units
FROM sensor_readings WHERE tag_webid IS NOT NULL AND sample_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag_webid ORDER BY sample_time DESC, reading_no DESC) = 1"""

MINUTE_AVERAGES = f"""
SELECT tag_webid, date_trunc('minute', sample_time) AS minute_start, count(*) AS sample_count, avg(value) AS average
FROM {SAMPLES} GROUP BY ALL"""

QUARTER_HOUR_STATISTICS = f"""
SELECT tag_webid, time_bucket(INTERVAL 15 MINUTES, sample_time) AS interval_start, sum(value) AS total,
       avg(value) AS average, min(value) AS minimum, max(value) AS maximum, count(*) AS count
FROM {SAMPLES} GROUP BY ALL"""

INTERPOLATED_MINUTES = f"""
WITH grid AS (
    SELECT tag_webid, unnest(generate_series({_START}, {_END}, INTERVAL 1 MINUTE)) AS grid_time
    FROM (SELECT DISTINCT tag_webid FROM {SAMPLES}))
SELECT g.tag_webid, grid_time, {_interpolate_sql("grid_time")} AS value
FROM grid g ASOF LEFT JOIN {_SAMPLE_INTERVALS} s ON s.tag_webid = g.tag_webid AND grid_time >= sample_time"""

PLOT_POINTS = f"""
SELECT tag_webid, sample_time, ((epoch_us(sample_time) - epoch_us({_START})) // 576000000)::INT AS bucket, value
FROM {SAMPLES} WHERE sample_time >= {_START} AND sample_time < {_END}
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY tag_webid, bucket ORDER BY sample_time),
    row_number() OVER (PARTITION BY tag_webid, bucket ORDER BY sample_time DESC),
    row_number() OVER (PARTITION BY tag_webid, bucket ORDER BY value, sample_time),
    row_number() OVER (PARTITION BY tag_webid, bucket ORDER BY value DESC, sample_time))"""

SERIES_SUMMARIES = f"""
WITH totals AS (
    SELECT tag_webid, [
        ('EventWeighted', 'Total', sum(value)), ('EventWeighted', 'Average', avg(value)),
        ('EventWeighted', 'Minimum', min(value)), ('EventWeighted', 'Maximum', max(value)),
        ('EventWeighted', 'Count', count(*)::DOUBLE), ('TimeWeighted', 'Total', coalesce(sum(value * seconds), 0)),
        ('TimeWeighted', 'Average', sum(value * seconds) / sum(seconds))] AS summaries
    FROM {_SAMPLE_INTERVALS} GROUP BY tag_webid)
SELECT tag_webid, s[1] AS basis, s[2] AS summary_type, s[3] AS value
FROM (SELECT tag_webid, unnest(summaries) AS s FROM totals)"""

HOURLY_TIME_WEIGHTED = f"""
WITH pieces AS (
    SELECT tag_webid, opens, value,
           (epoch_us(least(next_time, closes)) - epoch_us(greatest(sample_time, opens))) / 1e6 AS held
    FROM {_SAMPLE_INTERVALS} JOIN {_HOURLY_RANGES} ON sample_time < closes AND coalesce(next_time, {_END}) > opens)
SELECT tag_webid, opens AS period_start, sum(held) AS covered_seconds, sum(value * held) AS total,
       total / covered_seconds AS average
FROM pieces GROUP BY tag_webid, opens"""

VALUES_AT_FRAME_STARTS = f"""
SELECT p.tag_webid, query_time, sample_time, value AS recorded_value, {_interpolate_sql("query_time")} AS interpolated_value
FROM (SELECT DISTINCT tag_webid, start_time AS query_time FROM {_FRAME_POINTS}) p
ASOF LEFT JOIN {_SAMPLE_INTERVALS} s ON s.tag_webid = p.tag_webid AND query_time >= sample_time"""

FRAME_SUMMARIES = f"""
SELECT frame_webid, p.tag_webid, count(value) AS sample_count, min(value) AS minimum, max(value) AS maximum,
       avg(value) AS average
FROM {_FRAME_POINTS} p LEFT JOIN {SAMPLES} s
  ON s.tag_webid = p.tag_webid AND sample_time >= start_time AND sample_time < coalesce(end_time, 'infinity')
GROUP BY ALL"""

FRAMES_IN_HOURS = f"""
SELECT webid AS frame_webid, opens AS range_start,
       (start_time < closes AND (end_time IS NULL OR end_time > opens)) IS TRUE AS overlapped,
       (start_time >= opens AND start_time < closes) IS TRUE AS starts_inside,
       (end_time > opens AND end_time <= closes) IS TRUE AS ends_inside, template_name, start_time, end_time
FROM {_OBJECTS} JOIN {_HOURLY_RANGES} ON least(start_time, end_time) <= closes
WHERE kind = 'event_frame' AND (overlapped OR starts_inside OR ends_inside)"""

FRAMES_DURING_DOWNTIMES = f"""
WITH frames AS (SELECT * FROM {_OBJECTS} WHERE kind = 'event_frame'),
ranges AS (
    SELECT webid AS range_webid, parent_webid AS element_webid, start_time AS range_start, end_time AS range_end,
           coalesce(end_time, TIMESTAMPTZ 'infinity') AS closes
    FROM frames WHERE template_name = 'Downtime' AND start_time IS NOT NULL AND parent_webid != ''),
candidates AS (
    SELECT *, unnest(list_distinct(list_append(referenced_webids, parent_webid))) AS element_webid FROM frames)
SELECT range_webid, webid AS frame_webid, search_mode, element_webid, range_start, range_end,
       template_name, start_time, end_time
FROM ranges JOIN candidates USING (element_webid),
     (VALUES ('Overlapped'), ('StartInclusive'), ('EndInclusive')) modes(search_mode)
WHERE CASE search_mode
    WHEN 'Overlapped' THEN start_time < closes AND (end_time IS NULL OR end_time > range_start)
    WHEN 'StartInclusive' THEN start_time >= range_start AND start_time < closes
    ELSE end_time > range_start AND end_time <= closes END"""

FRAME_REFERENCES = """
WITH frames AS (SELECT * FROM plant_objects WHERE kind = 'event_frame' AND webid != ''),
named AS (
    SELECT *, parent_webid AS element_webid, 'primary' AS relationship_type FROM frames
    UNION ALL
    SELECT *, unnest([e FOR e IN referenced_webids IF e IS DISTINCT FROM parent_webid]), 'referenced' FROM frames)
SELECT object_no, webid AS frame_webid, element_webid, relationship_type, template_name, start_time, end_time
FROM named WHERE element_webid != ''"""

ASSET_TREES = rf"""
WITH RECURSIVE elements AS (
    SELECT webid, coalesce(parent_webid, '') AS parent_webid, coalesce(name, '') AS name,
           coalesce(template_name, '') AS template_name
    FROM {_OBJECTS} WHERE kind = 'element'),
tree AS (
    SELECT webid AS element_webid, parent_webid, webid AS root_webid, 0 AS depth, name, template_name, name AS path
    FROM elements WHERE parent_webid = ''
    UNION ALL
    SELECT e.webid, e.parent_webid, root_webid, depth + 1, e.name, e.template_name, path || '\' || e.name
    FROM elements e JOIN tree ON e.parent_webid = element_webid AND e.parent_webid != '')
SELECT * FROM tree"""

SUBTREE_SUMMARIES = f"""
WITH RECURSIVE rooted AS ({ASSET_TREES}),
owners AS (
    SELECT p.webid AS tag_webid, coalesce(trim(p.units, ' '), '') AS units, r.element_webid, r.parent_webid
    FROM {_OBJECTS} p JOIN rooted r ON r.element_webid = p.parent_webid WHERE p.kind = 'point'
    UNION ALL
    SELECT tag_webid, units, r.element_webid, r.parent_webid
    FROM owners o JOIN rooted r ON r.element_webid = o.parent_webid AND o.parent_webid != '')
SELECT element_webid, units, count(DISTINCT tag_webid) AS point_count, count(value) AS sample_count,
       min(value) AS minimum, max(value) AS maximum, avg(value) AS average
FROM owners LEFT JOIN {SAMPLES} USING (tag_webid) GROUP BY ALL"""

POINT_TYPES = f"""
SELECT coalesce(nullif(split_part(trim(description, ' '), ' ', 1), ''), 'Unknown') AS point_type,
       coalesce(trim(units, ' '), '') AS engineering_units, count(*) AS count_points,
       row_number() OVER (ORDER BY count_points DESC, point_type, engineering_units)::INT AS place
FROM {_OBJECTS} WHERE kind = 'point' GROUP BY point_type, engineering_units"""
