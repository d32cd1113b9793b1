"""DuckDB reference SQL for the feed and landing queries."""

from feedmart.plans.inputs_sql import MESSAGE_FILES

POSTS = """
posts AS (
    SELECT *, coalesce(nullif(channel_handle, ''), channel_id::VARCHAR) AS channel,
           strftime(timezone('UTC', posted_at), '%Y-%m-%d') AS date_dir,
           photo_saved AND photo_id IS NOT NULL AND photo IS NOT NULL AS saved,
           'data/raw/images/' || date_dir || '/' || channel
               || '/message_' || id || '_' || photo_id || '.jpg' AS image_path
    FROM feed_posts
),
tracked AS (SELECT * FROM posts WHERE channel IN (SELECT channel_name FROM tracked_channels))"""

LAND_CHANNEL_FEED = f"""
WITH {POSTS}
SELECT date_dir, channel, id, strftime(timezone('UTC', posted_at), '%Y-%m-%dT%H:%M:%S+00:00') AS date, text, sender_id,
       CASE WHEN saved THEN 'photo' END AS media_type, CASE WHEN saved THEN image_path END AS file_path
FROM tracked
QUALIFY row_number() OVER (PARTITION BY date_dir, channel, id ORDER BY scraped_at DESC, channel_id DESC) = 1
"""

LAND_PHOTOS = f"""
WITH {POSTS}
SELECT image_path, CASE WHEN saved THEN 'saved' ELSE 'failed' END AS status,
       CASE WHEN saved THEN octet_length(photo) END AS byte_count, CASE WHEN saved THEN sha256(photo) END AS sha256
FROM tracked WHERE photo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY saved DESC, scraped_at DESC, channel_id DESC) = 1
"""

LANDING_SUMMARY = f"""
WITH {POSTS},
runs AS (SELECT max(scraped_at) AS run FROM feed_posts GROUP BY timezone('UTC', scraped_at)::DATE),
expected AS (
    SELECT DISTINCT channel_name AS channel, unnest((SELECT list(run) FROM runs)) AS scrape_date FROM tracked_channels
)
SELECT timezone('UTC', scrape_date)::DATE AS run_date, channel, scrape_date,
       (SELECT count(DISTINCT (channel_id, id)) FROM posts p
        WHERE p.channel = e.channel AND p.scraped_at = e.scrape_date) AS messages_downloaded
FROM expected e
"""

NEWEST_POSTS_PER_CHANNEL = f"""
WITH {POSTS},
latest AS (SELECT DISTINCT ON (channel_id, id) * FROM posts ORDER BY scraped_at DESC)
SELECT channel_id, id, (row_number() OVER (PARTITION BY channel_id ORDER BY id DESC))::INTEGER AS recency_rank,
       channel, posted_at, text
FROM latest QUALIFY recency_rank <= 20
"""

CURRENT_POSTS = f"""
WITH {POSTS}
SELECT DISTINCT ON (channel_id, id) channel_id, id, channel, posted_at, text, photo_id,
       min(scraped_at) OVER (PARTITION BY channel_id, id) AS first_scraped_at, scraped_at AS last_scraped_at
FROM posts ORDER BY scraped_at DESC
"""

MESSAGE_EDIT_HISTORY = """
WITH fetches AS (SELECT DISTINCT channel_id, id, scraped_at, text, photo_id FROM feed_posts),
marked AS (
    SELECT *, row_number() OVER post = 1 OR text IS DISTINCT FROM lag(text) OVER post
              OR photo_id IS DISTINCT FROM lag(photo_id) OVER post AS changed
    FROM fetches WINDOW post AS (PARTITION BY channel_id, id ORDER BY scraped_at)
),
numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY channel_id, id ORDER BY scraped_at))::INTEGER AS version_no
    FROM marked
)
SELECT channel_id, id, version_no, text, photo_id, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY channel_id, id ORDER BY version_no) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY channel_id, id, version_no, text, photo_id
"""

CHANNEL_RENAMES = f"""
WITH {POSTS}
SELECT channel_id, channel, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
       count(DISTINCT id) AS posts, channel IN (SELECT channel_name FROM tracked_channels) AS is_tracked
FROM posts WHERE channel_id IN (SELECT channel_id FROM posts GROUP BY channel_id HAVING count(DISTINCT channel) > 1)
GROUP BY channel_id, channel
"""

COMPACT_MESSAGE_LAKE = f"""
WITH {MESSAGE_FILES}
SELECT date_dir, channel_username AS channel, count(*) AS documents, sum(strlen(file_text))::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM files WHERE is_message GROUP BY ALL
"""
