"""DuckDB reference SQL for the product and keyword queries."""

from feedmart.plans.inputs_sql import DETECTION_FACTS, MESSAGES, WORDS_EXPR

_DETECTION_MESSAGES_CTE = f"""{DETECTION_FACTS},
pictured AS (
    SELECT image_path, detected_object_class, m.* FROM fct_image_detections JOIN messages m USING (message_id)
    WHERE detected_object_class IS NOT NULL
)"""

TOP_PRODUCTS_PER_CHANNEL = f"""
WITH {_DETECTION_MESSAGES_CTE}
SELECT channel_username, detected_object_class,
       (row_number() OVER (channel ORDER BY count(*) DESC, detected_object_class))::INTEGER AS product_rank,
       count(*) AS detection_count, count(*) / sum(count(*)) OVER channel AS share
FROM pictured WHERE channel_username IS NOT NULL GROUP BY channel_username, detected_object_class
WINDOW channel AS (PARTITION BY channel_username) QUALIFY product_rank <= 10
"""

PRODUCT_MONTHLY_TREND = f"""
WITH {_DETECTION_MESSAGES_CTE},
months AS (
    SELECT detected_object_class, date_trunc('month', date_fk) AS first_day, count(*) AS n
    FROM pictured WHERE date_fk IS NOT NULL GROUP BY ALL
)
SELECT m.detected_object_class, strftime(m.first_day, '%Y-%m') AS year_month, m.n AS detection_count,
       m.n / sum(m.n) OVER (PARTITION BY m.first_day) AS share, m.n - coalesce(p.n, 0) AS count_change
FROM months m LEFT JOIN months p
  ON p.detected_object_class = m.detected_object_class AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""

PRODUCT_PAIRS = f"""
WITH {_DETECTION_MESSAGES_CTE},
shown AS (
    SELECT image_path, detected_object_class AS name, count(*) OVER (PARTITION BY detected_object_class) AS n
    FROM pictured
)
SELECT a.name AS class_a, b.name AS class_b, count(*) AS images, a.n AS images_a, b.n AS images_b,
       count(*) * (SELECT count(DISTINCT image_path) FROM shown) / (a.n * b.n) AS lift
FROM shown a JOIN shown b ON a.image_path = b.image_path AND a.name < b.name GROUP BY a.name, b.name, a.n, b.n
"""

VIEWS_BY_PRODUCT = f"""
WITH {_DETECTION_MESSAGES_CTE}
SELECT detected_object_class, count(*) AS messages, count(DISTINCT channel_username) AS channels,
       sum(message_views)::BIGINT AS total_views, median(message_views::DOUBLE) AS median_views
FROM (SELECT DISTINCT detected_object_class, message_id, channel_username, message_views FROM pictured) GROUP BY ALL
"""

TOP_MESSAGES_PER_CHANNEL = f"""
WITH {_DETECTION_MESSAGES_CTE},
shown AS (
    SELECT message_id, string_agg(DISTINCT detected_object_class, ',' ORDER BY detected_object_class) AS classes
    FROM pictured GROUP BY message_id
)
SELECT channel_username,
       (row_number() OVER (PARTITION BY channel_username ORDER BY message_views DESC, message_id DESC))::INTEGER
           AS view_rank,
       message_id, message_views, message_text, coalesce(classes, '') AS classes
FROM messages LEFT JOIN shown USING (message_id) WHERE channel_username IS NOT NULL QUALIFY view_rank <= 10
"""

KEYWORD_MONTHLY_TREND = f"""
WITH {MESSAGES},
keywords AS (
    SELECT DISTINCT lower(argument) AS keyword FROM report_requests
    WHERE report_name = 'search_messages' AND length(argument) >= 2
)
SELECT keyword, strftime(date_fk, '%Y-%m') AS year_month, count(*) AS messages,
       count(DISTINCT channel_username) AS channels, sum(message_views)::BIGINT AS total_views
FROM keywords JOIN messages ON contains(lower(message_text), keyword)
WHERE channel_username IS NOT NULL AND date_fk IS NOT NULL GROUP BY ALL
"""

KEYWORD_PRICES_BY_CHANNEL = rf"""
WITH {MESSAGES},
quotes AS (
    SELECT *, regexp_extract(lower(message_text), '([0-9][0-9,]*(\.[0-9]+)?) *birr', 1) AS amount,
           try_cast(replace(amount, ',', '') AS DOUBLE) AS price
    FROM messages WHERE channel_username IS NOT NULL AND contains(lower(message_text), 'zorvexin')
)
SELECT channel_username, count(*) AS mentions, count(price) AS priced, min(price) AS min_price,
       median(price) AS median_price, max(price) AS max_price,
       first(price ORDER BY message_timestamp DESC NULLS LAST, message_id DESC)
           FILTER (price IS NOT NULL) AS latest_price
FROM quotes GROUP BY channel_username
"""

FREQUENT_WORDS = f"""
WITH {MESSAGES}
SELECT word, count(*) AS messages FROM (SELECT unnest(list_distinct({WORDS_EXPR})) AS word FROM messages)
GROUP BY word HAVING 100 * count(*) >= (SELECT count(*) FROM messages)
"""
