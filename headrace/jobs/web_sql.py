"""DuckDB reference queries over the landing tables: expected output of the web report jobs with default arguments."""

_EVENTS = """
WITH hits AS (
    SELECT event_no, property_id, visitor_id, event_time, (event_time AT TIME ZONE 'UTC')::DATE AS report_date,
           coalesce(COLUMNS('event_name|page_.*|traffic_.*|channel_group|country|user_language'), '(not set)'),
           coalesce(COLUMNS('device_category|browser|operating_system'), '(not set)'),
           is_key_event, audiences, item_list, coalesce(revenue, 0) AS revenue, coalesce(ad_cost, 0) AS ad_cost
    FROM web_events WHERE event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_no) = 1)"""

_SESSIONS = f"""{_EVENTS},
cut AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000) IS NOT TRUE AS opens,
           report_date = min(report_date) OVER w AS is_new
    FROM hits WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY property_id, visitor_id ORDER BY event_time, event_no)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY property_id, visitor_id, event_time, event_no) AS session_no FROM cut),
totals AS (
    SELECT session_no, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds,
           count(*) FILTER (event_name = 'page_view') AS views, count(*) FILTER (is_key_event) AS keys,
           sum(revenue) AS earned, seconds >= 10 OR views >= 2 OR keys > 0 AS engaged,
           coalesce(first(page_path ORDER BY event_time, event_no) FILTER (event_name = 'page_view'), '(not set)')
               AS landing_page
    FROM numbered GROUP BY session_no),
visits AS (SELECT * FROM numbered JOIN totals USING (session_no) WHERE opens)"""

_TRAFFIC = "count(*) AS sessions, count(DISTINCT visitor_id) AS active_users"
_NEW_USERS = "count(DISTINCT visitor_id) FILTER (is_new) AS new_users"
_ENGAGEMENT = "avg(engaged::INT) AS engagement_rate"

SHOPPING_BY_DEVICE = f"""{_EVENTS}
SELECT property_id, report_date, country, device_category, count(*) AS event_count,
       count(*) FILTER (event_name = 'page_view') AS page_views, count(DISTINCT visitor_id) AS active_users,
       sum(revenue) AS total_revenue
FROM hits
WHERE report_date BETWEEN '2025-03-01' AND '2025-03-30' AND event_name IN ('page_view', 'view_item', 'purchase')
  AND NOT starts_with(lower(page_path), '/help')
GROUP BY ALL HAVING event_count >= 2"""

EVENTS_BY_NAME = f"""{_EVENTS}
SELECT property_id, report_date, event_name, count(*) AS event_count, count(DISTINCT visitor_id) AS active_users
FROM hits GROUP BY ALL"""

ADVERTISING_CHANNELS = f"""{_EVENTS}
SELECT property_id, report_date, channel_group, count(*) FILTER (is_key_event) AS key_events, sum(ad_cost) AS ad_cost,
       sum(revenue) AS total_revenue
FROM hits GROUP BY ALL"""

EXACT_ACTIVE_USERS = f"""{_EVENTS}
SELECT property_id, coalesce(report_date::VARCHAR, '(all)') AS period, coalesce(hits.country, '(all)') AS country,
       count(*) AS event_count, count(DISTINCT visitor_id) AS active_users
FROM hits WHERE visitor_id IS NOT NULL GROUP BY property_id, CUBE (report_date, hits.country)"""

ITEMS_AND_PROMOTIONS = f"""{_EVENTS},
items AS (
    SELECT *, coalesce(item.quantity, 1) AS units
    FROM (SELECT property_id, report_date, event_name, unnest(item_list) AS item FROM hits) WHERE item IS NOT NULL),
labelled AS (
    SELECT *, 'ecommerce_purchases' AS report, item.item_id AS id, item.item_name AS name FROM items
    UNION ALL
    SELECT *, 'promotions_performance', '(all)', item.promotion_name FROM items)
SELECT report, property_id, report_date, coalesce(id, '(not set)') AS item_id, coalesce(name, '(not set)') AS label,
       sum(if(event_name = 'view_item', units, 0))::BIGINT AS items_viewed,
       sum(if(event_name = 'add_to_cart', units, 0))::BIGINT AS items_added_to_cart,
       sum(if(event_name = 'purchase', units, 0))::BIGINT AS items_purchased,
       sum(if(event_name = 'view_promotion', units, 0))::BIGINT AS items_viewed_in_promotion,
       sum(if(event_name = 'select_promotion', units, 0))::BIGINT AS items_clicked_in_promotion,
       sum(if(event_name = 'purchase', units * coalesce(item.price, 0), 0)) AS item_revenue
FROM labelled GROUP BY ALL"""

GEOGRAPHY = f"""{_SESSIONS},
labelled AS (
    SELECT *, 'demographic_details' AS report FROM visits
    UNION ALL
    SELECT * REPLACE ('(all)' AS user_language), 'traffic_by_country' FROM visits)
SELECT report, property_id, report_date, country, user_language, {_TRAFFIC}, {_NEW_USERS},
       count(*) FILTER (engaged) AS engaged_sessions, sum(views)::BIGINT AS page_views
FROM labelled GROUP BY ALL"""

TECHNOLOGY = f"""{_SESSIONS},
labelled AS (
    SELECT *, 'device_breakdown' AS report, device_category AS platform FROM visits
    UNION ALL
    SELECT *, 'tech_details', operating_system FROM visits)
SELECT report, property_id, report_date, browser, platform, {_TRAFFIC}, {_ENGAGEMENT} FROM labelled GROUP BY ALL"""

USER_ACQUISITION = f"""{_SESSIONS}
SELECT property_id, report_date, traffic_source, traffic_medium, {_TRAFFIC}, {_NEW_USERS}, {_ENGAGEMENT}
FROM visits GROUP BY ALL"""

LANDING_PAGES = f"""{_SESSIONS}
SELECT property_id, report_date, landing_page, {_TRAFFIC}, {_NEW_USERS}, sum(keys)::BIGINT AS key_events,
       sum(earned) AS total_revenue
FROM visits GROUP BY ALL"""

USER_RETENTION = f"""{_SESSIONS}
SELECT property_id, report_date, if(is_new, 'new', 'returning') AS new_vs_returning, {_TRAFFIC}, {_ENGAGEMENT}
FROM visits GROUP BY ALL"""

AUDIENCES = f"""{_SESSIONS},
members AS (
    SELECT *, unnest(if(list_unique(audiences) > 0, list_distinct(audiences), ['(not set)'])) AS audience_name
    FROM visits)
SELECT property_id, report_date, audience_name, {_TRAFFIC}, sum(keys)::BIGINT AS key_events FROM members GROUP BY ALL"""

PAGE_PERFORMANCE = f"""{_SESSIONS},
viewed AS (
    SELECT session_no, page_path, page_title, count(*) AS times
    FROM numbered WHERE event_name = 'page_view' GROUP BY ALL)
SELECT property_id, report_date, p.page_path, p.page_title, sum(times)::BIGINT AS page_views,
       avg(seconds) AS average_session_duration, avg((NOT engaged)::INT) AS bounce_rate
FROM viewed p JOIN visits USING (session_no) GROUP BY ALL"""
