"""DuckDB cross-checks of the channel queries, and exact baselines for validating the approximate queries."""

from feedmart.plans.inputs_sql import MESSAGES

_DATED_MESSAGES_CTE = f"""{MESSAGES},
dated AS (SELECT * FROM messages WHERE channel_username IS NOT NULL AND date_fk IS NOT NULL)"""

_PHOTO_ID_EXPR = r"nullif(regexp_extract(image_path, '_([0-9]+)\.(jpg|png)$', 1), '')"

CHANNEL_FRESHNESS = """
WITH days AS (
    SELECT channel_username AS channel_name, timezone('UTC', message_timestamp)::DATE AS d, count(*) AS n,
           max(message_timestamp) AS latest
    FROM raw_messages WHERE message_timestamp IS NOT NULL GROUP BY ALL
),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY channel_name ORDER BY d) AS gap FROM days)
SELECT channel_name, coalesce(sum(n), 0)::BIGINT AS messages, count(d) AS active_days, max(latest) AS last_message_at,
       (DATE '2026-02-01' - max(d))::INTEGER AS days_silent, max(gap)::INTEGER AS longest_gap_days
FROM (SELECT DISTINCT channel_name FROM tracked_channels) LEFT JOIN gaps USING (channel_name) GROUP BY channel_name
"""

ACTIVITY_ROLLUP = f"""
WITH {_DATED_MESSAGES_CTE},
periods AS (
    SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain,
           unnest([date_fk::VARCHAR, strftime(date_fk, '%Y-%m'), year(date_fk) || '-Q' || quarter(date_fk),
                   year(date_fk)::VARCHAR]) AS period
    FROM dated
)
SELECT grain, period, channel_username, count(*) AS total_messages, sum(message_views)::BIGINT AS total_views,
       count(*) FILTER (has_image_attachment) AS messages_with_images, count(DISTINCT sender_id) AS senders,
       avg(message_length) AS avg_message_length
FROM periods GROUP BY GROUPING SETS ((grain, period, channel_username), (grain, period))
"""

ACTIVITY_DAILY_TREND = f"""
WITH {_DATED_MESSAGES_CTE},
days AS (
    SELECT channel_username, unnest(generate_series(min(date_fk), max(date_fk), INTERVAL 1 DAY))::DATE AS date_fk
    FROM dated GROUP BY channel_username
),
counted AS (
    SELECT channel_username, date_fk, count(message_id) AS messages
    FROM days LEFT JOIN dated USING (channel_username, date_fk) GROUP BY ALL
)
SELECT *, (sum(messages) OVER (channel ROWS 6 PRECEDING))::BIGINT AS messages_7d,
       (sum(messages) OVER (channel ROWS 13 PRECEDING))::BIGINT - messages_7d AS previous_7d,
       (sum(messages) OVER channel)::BIGINT AS running_messages
FROM counted WINDOW channel AS (PARTITION BY channel_username ORDER BY date_fk)
"""

POSTING_HOURS_PROFILE = f"""
WITH {MESSAGES},
clocked AS (
    SELECT *, timezone('UTC', message_timestamp) + INTERVAL 3 HOUR AS clock,
           dayofweek(clock)::INTEGER AS day_of_week, hour(clock)::INTEGER AS hour_of_day
    FROM messages WHERE channel_username IS NOT NULL AND message_timestamp IS NOT NULL
)
SELECT channel_username, day_of_week, hour_of_day, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_username) AS share, avg(message_views) AS avg_views
FROM clocked GROUP BY channel_username, day_of_week, hour_of_day
"""

CHANNEL_VISUAL_CONTENT = f"""
WITH {MESSAGES},
attached AS (
    SELECT message_id, count(*) AS n, count(*) FILTER (image_path IN (SELECT image_path FROM raw_detections)) AS scored
    FROM raw_images GROUP BY message_id
)
SELECT channel_username, count(*) AS messages, count(*) FILTER (has_image_attachment) AS photo_messages,
       photo_messages / count(*) AS photo_share, coalesce(sum(n), 0)::BIGINT AS images,
       coalesce(sum(scored), 0)::BIGINT AS scored_images,
       avg(message_views) FILTER (has_image_attachment) AS avg_views_photo,
       avg(message_views) FILTER (NOT has_image_attachment) AS avg_views_other
FROM messages LEFT JOIN attached USING (message_id) WHERE channel_username IS NOT NULL GROUP BY channel_username
"""

_PHOTO_USES_CTE = f"""
uses AS (
    SELECT channel_username AS channel, {_PHOTO_ID_EXPR} AS photo, min(image_date) AS first_day
    FROM raw_images WHERE channel_username IS NOT NULL GROUP BY ALL
)"""

CHANNEL_GROUPS_BY_SHARED_PHOTOS = f"""
WITH RECURSIVE {_PHOTO_USES_CTE},
stars AS (SELECT DISTINCT channel AS a, min(channel) OVER (PARTITION BY photo) AS b FROM uses WHERE photo IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(channel, origin) AS (
    SELECT channel, channel FROM uses UNION SELECT b, origin FROM reached JOIN links ON a = channel WHERE origin < b
)
SELECT channel AS channel_username, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY channel
"""

_PAGE_RANK_STEP = """
ranks_{next} AS MATERIALIZED (
    SELECT channel, 0.85 * coalesce(received, 0) + (
               SELECT (0.15 + 0.85 * coalesce(sum(score) FILTER (channel NOT IN (SELECT channel FROM links)), 0))
                      / count(*)
               FROM ranks_{last}) AS score
    FROM ranks_0 LEFT JOIN (
        SELECT origin AS channel, sum(score * share) AS received
        FROM ranks_{last} JOIN links USING (channel) GROUP BY origin
    ) USING (channel)
)"""

CHANNEL_INFLUENCE_RANK = f"""
WITH {_PHOTO_USES_CTE},
copies AS (
    SELECT channel, first_value(channel) OVER (PARTITION BY photo ORDER BY first_day, channel) AS origin
    FROM uses WHERE photo IS NOT NULL AND first_day IS NOT NULL
),
links AS MATERIALIZED (
    SELECT channel, origin, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
    FROM copies WHERE channel <> origin GROUP BY channel, origin
),
ranks_0 AS MATERIALIZED (
    SELECT channel, 1 / count(*) OVER () AS score FROM uses WHERE first_day IS NOT NULL GROUP BY channel
),
{",".join(_PAGE_RANK_STEP.format(last=step, next=step + 1) for step in range(20))}
SELECT channel AS channel_username, (SELECT count(*) FROM links WHERE origin = r.channel) AS copiers, score AS influence
FROM ranks_20 r
"""

EXACT_DISTINCT_SENDERS = f"""
WITH {MESSAGES}
SELECT channel_username, year_month, count(*) AS messages, count(DISTINCT sender_id) AS senders
FROM (SELECT *, unnest([strftime(utc_day, '%Y-%m'), 'all']) AS year_month FROM messages)
WHERE channel_username IS NOT NULL AND utc_day IS NOT NULL GROUP BY ALL
"""
