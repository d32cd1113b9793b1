"""DuckDB reference queries for the reports and full-text search."""

from feedmart.plans.inputs_sql import DETECTION_FACTS, MESSAGES, WORDS_EXPR

_ACTIVITY_CTE = f"""{MESSAGES},
activity AS (
    SELECT channel_username, date_fk, count(*) AS total_messages, sum(message_views)::BIGINT AS total_views,
           count(*) FILTER (has_image_attachment) AS messages_with_images, avg(message_length) AS avg_message_length
    FROM messages WHERE channel_username IS NOT NULL AND date_fk IS NOT NULL GROUP BY ALL
)"""

_RANKING_CTE = f"""{DETECTION_FACTS},
ranking AS (
    SELECT detected_object_class, count(*) AS detection_count,
           (row_number() OVER (ORDER BY count(*) DESC, detected_object_class))::INTEGER AS product_rank
    FROM fct_image_detections WHERE detected_object_class IS NOT NULL GROUP BY detected_object_class
)"""

_REQUESTS_CTE = r"""
requests AS (
    SELECT *,
           CASE WHEN report_name NOT IN ('top_products', 'channel_activity', 'search_messages') THEN 'unknown_report'
                WHEN report_name <> 'top_products'
                     AND (coalesce(argument, '') = '' OR (length(argument) - length(rtrim(argument, '\'))) % 2 = 1)
                  OR report_name = 'search_messages' AND length(argument) < 2 THEN 'bad_argument'
                WHEN report_name = 'top_products' AND row_limit NOT BETWEEN 1 AND 100
                  OR report_name = 'search_messages' AND row_limit NOT BETWEEN 1 AND 500 THEN 'bad_limit'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' AND report_name = 'top_products' THEN coalesce(row_limit, 10)
                WHEN status = 'ok' AND report_name = 'search_messages' THEN coalesce(row_limit, 100)
           END AS effective_limit
    FROM report_requests
)"""

_MATCHES_CTE = rf"""{MESSAGES}, {_REQUESTS_CTE},
searches AS MATERIALIZED (SELECT * FROM requests WHERE report_name = 'search_messages' AND status <> 'bad_argument'),
found AS (
    SELECT * FROM searches JOIN messages ON lower(message_text) LIKE '%' || lower(argument) || '%' ESCAPE '\'
    WHERE channel_username IS NOT NULL
)"""

_NEWEST_FIRST = "ORDER BY message_timestamp DESC NULLS FIRST, message_id DESC"
_SEARCH_COLUMNS = "message_id, channel_username, message_text, message_views, message_timestamp AS full_message_timestamp"

PRODUCT_RANKING = f"WITH {_RANKING_CTE} SELECT * FROM ranking"

TOP_PRODUCTS = f"""
WITH {_RANKING_CTE} SELECT detected_object_class, detection_count FROM ranking ORDER BY product_rank LIMIT 10
"""

ALL_CHANNEL_ACTIVITY = f"WITH {_ACTIVITY_CTE} SELECT * FROM activity"

CHANNEL_ACTIVITY = f"""
{ALL_CHANNEL_ACTIVITY} WHERE lower(channel_username) LIKE 'orvane_meds' ORDER BY date_fk, channel_username
"""

SEARCH_MESSAGES = f"""
WITH {MESSAGES} SELECT {_SEARCH_COLUMNS} FROM messages
WHERE channel_username IS NOT NULL AND lower(message_text) LIKE '%zorvexin%birr%' {_NEWEST_FIRST} LIMIT 100
"""

SEARCH_MESSAGES_LITERAL = f"""
WITH {MESSAGES} SELECT {_SEARCH_COLUMNS} FROM messages
WHERE channel_username IS NOT NULL AND contains(lower(message_text), '50% off') {_NEWEST_FIRST} LIMIT 500
"""

VALIDATE_REPORT_REQUESTS = (
    f"WITH {_REQUESTS_CTE} SELECT request_id, status, effective_limit FROM requests"
)

BATCH_SEARCH_MESSAGES = f"""
WITH {_MATCHES_CTE}
SELECT request_id, (row_number() OVER (PARTITION BY request_id {_NEWEST_FIRST}))::INTEGER AS result_rank, {_SEARCH_COLUMNS}
FROM found QUALIFY result_rank <= effective_limit
"""

KEYWORD_ALERTS = f"WITH {_MATCHES_CTE} SELECT request_id, message_id, channel_username, message_timestamp FROM found"

BATCH_CHANNEL_ACTIVITY = rf"""
WITH {_ACTIVITY_CTE}, {_REQUESTS_CTE},
asked AS MATERIALIZED (SELECT * FROM requests WHERE report_name = 'channel_activity' AND status = 'ok')
SELECT request_id, activity.* FROM asked JOIN activity ON lower(channel_username) LIKE lower(argument) ESCAPE '\'
"""

BATCH_TOP_PRODUCTS = f"""
WITH {_RANKING_CTE}, {_REQUESTS_CTE}
SELECT request_id, product_rank, detected_object_class, detection_count
FROM requests JOIN ranking ON product_rank <= effective_limit WHERE report_name = 'top_products'
"""

BUILD_SEARCH_INDEX = f"""
WITH {MESSAGES}
SELECT word, count(DISTINCT message_id) AS messages, count(*) AS occurrences,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM (SELECT message_id, unnest({WORDS_EXPR}) AS word FROM messages WHERE channel_username IS NOT NULL) GROUP BY word
"""

RANKED_MESSAGE_SEARCH = f"""
WITH {MESSAGES},
texts AS (
    SELECT message_id, channel_username, {WORDS_EXPR} AS words, len(words) AS size
    FROM messages WHERE channel_username IS NOT NULL AND size > 0
),
hits AS (
    SELECT message_id, channel_username, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT *, unnest(words) AS word FROM texts) WHERE word IN ('zorvexin', 'delivery', 'free')
    GROUP BY message_id, channel_username, size, word
),
scored AS (
    SELECT message_id, channel_username,
           sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM texts)))) AS score
    FROM hits GROUP BY message_id, channel_username
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, message_id DESC))::INTEGER AS result_rank, *
FROM scored ORDER BY result_rank LIMIT 100
"""

INDEXED_MESSAGE_SEARCH = RANKED_MESSAGE_SEARCH

SERVE_REPORTS_FROM_MARTS = f"""
WITH answers AS (
    SELECT * RENAME (product_rank AS row_no) FROM ({BATCH_TOP_PRODUCTS})
    UNION ALL BY NAME
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY date_fk, channel_username))::INTEGER AS row_no
    FROM ({BATCH_CHANNEL_ACTIVITY})
    UNION ALL BY NAME
    SELECT * RENAME (result_rank AS row_no) FROM ({BATCH_SEARCH_MESSAGES})
)
SELECT request_id, coalesce(row_no, 0) AS row_no, report_name,
       CASE WHEN message_id IS NOT NULL AND full_message_timestamp IS NULL THEN 'bad_record'
            WHEN row_no IS NULL AND status = 'ok' AND report_name <> 'top_products' THEN 'not_found'
            ELSE status END AS status,
       answers.* EXCLUDE (request_id, row_no)
FROM report_requests JOIN ({VALIDATE_REPORT_REQUESTS}) USING (request_id) LEFT JOIN answers USING (request_id)
"""
