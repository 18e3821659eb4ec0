"""Reference SQL (DuckDB dialect) stating what the jobs of ``jobs.py`` return.

Each constant is run by the tests against the stored tables registered as views
under their own names, and its rows are compared with the job's rows. The SQL
is written from the definitions of the results, not from the Spark plans.
"""

# Text values read as missing, besides the empty string.
MISSING = (
    "('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR {col} IN {MISSING})"


RAW = """raw AS (
    SELECT 'youtube' AS platform, username AS user_name, comment, CAST(NULL AS BIGINT) AS comment_likes
    FROM youtube_comments
    UNION ALL
    SELECT 'tiktok', user_name, comment, comment_likes FROM tiktok_comments
)"""

TYPED = f"""typed AS (
    SELECT platform, user_name, CASE WHEN {_missing('comment')} THEN NULL ELSE comment END AS comment, comment_likes
    FROM raw
)"""

COMPLETE = f"""complete AS (
    SELECT * FROM raw
    WHERE NOT {_missing('user_name')} AND NOT {_missing('comment')}
      AND NOT (platform = 'tiktok' AND comment_likes IS NULL)
)"""

ACTIVE = """counts AS (
    SELECT platform, user_name, count(*) AS n FROM complete GROUP BY platform, user_name
),
active AS (
    SELECT complete.* FROM complete JOIN counts USING (platform, user_name) WHERE counts.n >= 10
)"""

DROP_NULL_ROWS = f"WITH {RAW}, {COMPLETE} SELECT * FROM complete"

KEEP_ACTIVE_CREATORS = f"WITH {RAW}, {COMPLETE}, {ACTIVE} SELECT * FROM active"

LOW_VOLUME_AUDIT = f"""WITH {RAW}, {COMPLETE}, {ACTIVE}
SELECT platform, user_name, n AS comment_count,
       CAST(sum(n) OVER (PARTITION BY platform) AS BIGINT) AS group_total
FROM counts WHERE n <= 8"""

NULL_PROFILE = f"""
SELECT 'youtube' AS platform, 'username' AS column_name, count(*) FILTER (WHERE {_missing('username')}) AS null_count, count(*) AS row_count FROM youtube_comments
UNION ALL
SELECT 'youtube', 'comment', count(*) FILTER (WHERE {_missing('comment')}), count(*) FROM youtube_comments
UNION ALL
SELECT 'tiktok', 'user_name', count(*) FILTER (WHERE {_missing('user_name')}), count(*) FROM tiktok_comments
UNION ALL
SELECT 'tiktok', 'comment', count(*) FILTER (WHERE {_missing('comment')}), count(*) FROM tiktok_comments
UNION ALL
SELECT 'tiktok', 'comment_likes', count(*) FILTER (WHERE comment_likes IS NULL), count(*) FROM tiktok_comments
"""

DISTINCT_CREATORS = f"""WITH {RAW}, names AS (SELECT DISTINCT platform, user_name FROM raw)
SELECT platform, user_name, count(*) OVER (PARTITION BY platform) AS n_creators FROM names"""

COMMENTS_PER_CREATOR = f"""WITH {RAW}
SELECT platform, user_name, count(*) AS comment_count FROM raw
WHERE user_name IS NOT NULL GROUP BY platform, user_name"""

DUPLICATE_ROW_COUNT = """WITH groups AS (
    SELECT platform, count(*) AS k FROM labelled_comments
    GROUP BY user_name, platform, comment, comment_likes, predicted_sentiment, confidence, prediction_source
)
SELECT platform, CAST(sum(k - 1) AS BIGINT) AS duplicate_rows, CAST(sum(k) AS BIGINT) AS total_rows
FROM groups GROUP BY platform"""

READ_ROSTER = "SELECT username FROM roster"

READ_COMMENT_EXPORTS = f"WITH {RAW}, {TYPED} SELECT * FROM typed"

READ_LABELLED = f"""SELECT user_name, platform,
    CASE WHEN {_missing('comment')} THEN NULL ELSE comment END AS comment,
    comment_likes,
    CASE WHEN {_missing('predicted_sentiment')} THEN NULL ELSE predicted_sentiment END AS predicted_sentiment,
    confidence, prediction_source
FROM labelled_comments"""

SENTIMENT_VALUE = """SELECT *, CAST(CASE predicted_sentiment WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0
    WHEN 'Negative' THEN -1 END AS INTEGER) AS sentiment_value
FROM labelled_comments"""

LABEL_DISTRIBUTION = """WITH t AS (
    SELECT platform, count(*) AS total,
           count(*) FILTER (WHERE predicted_sentiment = 'Positive') AS p,
           count(*) FILTER (WHERE predicted_sentiment = 'Negative') AS n,
           count(*) FILTER (WHERE predicted_sentiment = 'Neutral') AS u
    FROM labelled_comments GROUP BY platform
), l AS (
    SELECT platform, 'Positive' AS label, p AS c, total FROM t
    UNION ALL SELECT platform, 'Negative', n, total FROM t
    UNION ALL SELECT platform, 'Neutral', u, total FROM t
)
SELECT platform, label, CAST(c AS BIGINT) AS label_count, CAST(printf('%.1f', c / total * 100) AS DOUBLE) AS pct FROM l"""

SOURCE_BREAKDOWN = """WITH c AS (
    SELECT platform, prediction_source, count(*) AS n FROM labelled_comments GROUP BY platform, prediction_source
)
SELECT platform, prediction_source, CAST(n AS BIGINT) AS source_count,
       CAST(printf('%.1f', n / sum(n) OVER (PARTITION BY platform) * 100) AS DOUBLE) AS pct
FROM c"""

LIKES_BY_SENTIMENT = """SELECT predicted_sentiment, count(*) AS comments,
       CAST(coalesce(sum(comment_likes), 0) AS BIGINT) AS total_likes, avg(comment_likes) AS mean_likes
FROM labelled_comments WHERE platform = 'tiktok' GROUP BY predicted_sentiment"""

TEXT_PREVIEW = """SELECT user_name, predicted_sentiment, prediction_source,
    CASE WHEN length(comment) > 70 THEN substring(replace(comment, chr(10), ' '), 1, 70) || '…'
         ELSE replace(comment, chr(10), ' ') END AS preview
FROM labelled_comments"""

SUMMARY = """summary AS (
    SELECT platform, user_name, total AS total_comments,
           pc AS positive_count, round_even(pc / total * 100 * 100, 0) / 100 AS positive_pct,
           nc AS negative_count, round_even(nc / total * 100 * 100, 0) / 100 AS negative_pct,
           uc AS neutral_count, round_even(uc / total * 100 * 100, 0) / 100 AS neutral_pct,
           round_even(CAST(w AS DOUBLE) / total * 100 * 100, 0) / 100 AS sentiment_score
    FROM (
        SELECT platform, user_name, count(*) AS total,
               count(*) FILTER (WHERE predicted_sentiment = 'Positive') AS pc,
               count(*) FILTER (WHERE predicted_sentiment = 'Negative') AS nc,
               count(*) FILTER (WHERE predicted_sentiment = 'Neutral') AS uc,
               coalesce(sum(CASE predicted_sentiment
                   WHEN 'Positive' THEN CAST(confidence AS DECIMAL(18, 4))
                   WHEN 'Negative' THEN -CAST(confidence AS DECIMAL(18, 4)) END), 0) AS w
        FROM labelled_comments WHERE user_name IS NOT NULL GROUP BY platform, user_name
    )
)"""

SUMMARISE_PLATFORM_SENTIMENT = f"WITH {SUMMARY} SELECT * FROM summary"

_MEASURES = [
    "total_comments", "positive_count", "positive_pct", "negative_count",
    "negative_pct", "neutral_count", "neutral_pct", "sentiment_score",
]
_SIDES = ",\n        ".join(
    f"coalesce({p[0]}.{m}, 0) AS {p}_{m}" for p in ("youtube", "tiktok") for m in _MEASURES
)

MERGED = f"""merged AS (
    SELECT coalesce(y.user_name, t.user_name) AS user_name,
        {_SIDES},
        CASE WHEN coalesce(y.total_comments, 0) > 0 AND coalesce(t.total_comments, 0) > 0
                 THEN CAST(printf('%.2f', (y.sentiment_score + t.sentiment_score) / 2) AS DOUBLE)
             WHEN coalesce(y.total_comments, 0) > 0 THEN CAST(printf('%.2f', y.sentiment_score) AS DOUBLE)
             WHEN coalesce(t.total_comments, 0) > 0 THEN CAST(printf('%.2f', t.sentiment_score) AS DOUBLE)
             ELSE 0.0 END AS global_score
    FROM (SELECT * FROM summary WHERE platform = 'youtube') AS y
    FULL OUTER JOIN (SELECT * FROM summary WHERE platform = 'tiktok') AS t ON y.user_name = t.user_name
)"""

MERGE_GLOBAL_SENTIMENT = f"WITH {SUMMARY}, {MERGED} SELECT * FROM merged"

RANK_CREATORS = f"""WITH {SUMMARY}, {MERGED}
SELECT user_name, global_score, row_number() OVER (ORDER BY global_score DESC, user_name) AS rank FROM merged"""

MOST_FREQUENT_COMMENTS = f"""WITH {RAW}, {TYPED}, g AS (
    SELECT platform, comment, count(*) AS cc, count(DISTINCT user_name) AS nc
    FROM typed WHERE comment IS NOT NULL GROUP BY platform, comment
), r AS (
    SELECT *, row_number() OVER (PARTITION BY platform ORDER BY cc DESC, comment) AS rank FROM g
)
SELECT platform, CAST(rank AS INTEGER) AS rank, comment, cc AS comment_count, nc AS n_creators FROM r WHERE rank <= 20"""

CREATOR_PLATFORM_OVERLAP = f"""WITH {RAW}, {COMPLETE}, {ACTIVE},
y AS (SELECT DISTINCT user_name FROM active WHERE platform = 'youtube'),
t AS (SELECT DISTINCT user_name FROM active WHERE platform = 'tiktok'),
p AS (
    SELECT CASE WHEN y.user_name IS NOT NULL AND t.user_name IS NOT NULL THEN 'both'
                WHEN y.user_name IS NOT NULL THEN 'youtube_only' ELSE 'tiktok_only' END AS presence
    FROM y FULL OUTER JOIN t ON y.user_name = t.user_name
),
grid AS (SELECT * FROM (VALUES ('both'), ('youtube_only'), ('tiktok_only')) AS v(presence))
SELECT grid.presence, count(p.presence) AS n_creators FROM grid LEFT JOIN p USING (presence) GROUP BY grid.presence"""

# Emoji bases and joiners, as RE2 class bodies.
BASE = (
    r"\x{231A}\x{231B}\x{23E9}-\x{23F3}\x{23F8}-\x{23FA}\x{25AA}\x{25AB}\x{25B6}\x{25C0}"
    r"\x{25FB}-\x{25FE}\x{2600}-\x{27BF}\x{2934}\x{2935}\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}"
    r"\x{2B50}\x{2B55}\x{3030}\x{303D}\x{3297}\x{3299}\x{FE00}-\x{FE0D}"
    r"\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}"
)
JOIN = r"\x{200D}\x{FE0E}\x{FE0F}"
WS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
EMOJI_ONLY = (
    f"coalesce(regexp_matches(comment, '[{BASE}]') AND NOT regexp_matches(comment, "
    f"'[^{BASE}{JOIN}\\x{{20E3}} \\t\\n\\r\\p{{Mn}}\\p{{Cf}}\\p{{So}}]'), false)"
)
CLUSTER = f"[{BASE}{JOIN}][\\x{{1F1E0}}-\\x{{1F1FF}}]?[{JOIN}\\x{{20E3}}\\x{{1F3FB}}-\\x{{1F3FF}}]*"
ROUTE = f"""CASE WHEN {EMOJI_ONLY} THEN 'emoji'
     WHEN comment IS NULL OR regexp_full_match(comment, '[{WS}]*') THEN 'blank'
     ELSE 'model' END"""

FLAG_EMOJI_ONLY = f"WITH {RAW} SELECT platform, user_name, comment, coalesce({EMOJI_ONLY}, false) AS is_emoji_only FROM raw"

EMOJI_CLUSTERS = f"""WITH {RAW}
SELECT platform, user_name, comment, coalesce(regexp_extract_all(comment, '{CLUSTER}'), []) AS clusters FROM raw"""

ROUTE_COMMENTS = f"""WITH {RAW}, {TYPED}, r AS (SELECT platform, user_name, comment, {ROUTE} AS route FROM typed)
SELECT platform, user_name, comment, route,
       CASE WHEN route = 'blank' THEN 'Neutral' END AS predicted_sentiment,
       CASE WHEN route = 'blank' THEN 0.0 END AS confidence,
       CASE WHEN route = 'blank' THEN 'empty' END AS prediction_source
FROM r"""

ROUTE_VOLUME = f"""WITH {RAW}, {COMPLETE}, {ACTIVE},
r AS (SELECT platform, {ROUTE} AS route FROM active),
grid AS (
    SELECT p.platform, v.route FROM (SELECT DISTINCT platform FROM active) AS p,
    (VALUES ('emoji'), ('blank'), ('model')) AS v(route)
)
SELECT grid.platform, grid.route, count(r.route) AS rows,
       CASE WHEN grid.route = 'model' THEN CAST(ceil(count(r.route) / 20) AS BIGINT) ELSE 0 END AS prompts
FROM grid LEFT JOIN r ON grid.platform = r.platform AND grid.route = r.route
GROUP BY grid.platform, grid.route"""

KEYWORD_FALLBACK = """SELECT reply_id, batch_id, n,
    CASE WHEN contains(lower(response), 'positive') AND NOT contains(lower(response), 'negative') THEN 'Positive'
         WHEN contains(lower(response), 'negative') AND NOT contains(lower(response), 'positive') THEN 'Negative'
    END AS batch_label
FROM model_replies"""

BUILD_URLS = """SELECT DISTINCT username, 'https://www.tiktok.com/@' || username AS profile_url, username AS search_query
FROM roster"""

READ_LEDGER = """SELECT DISTINCT platform, kind, key FROM (
    SELECT platform, 'creator' AS kind, unnest(completed_creators) AS key FROM crawl_ledger
    UNION ALL
    SELECT platform, 'video', unnest(completed_videos) FROM crawl_ledger
) WHERE key IS NOT NULL"""

CRAWL_ERROR_RATES = """WITH p AS (SELECT DISTINCT page_id, platform, kind, status FROM landed_pages)
SELECT platform, kind, count(*) AS pages, count(*) FILTER (WHERE status <> 200) AS error_pages,
       count(*) FILTER (WHERE status <> 200) / count(*) AS error_rate
FROM p GROUP BY platform, kind"""

EXTRACT_PAGE_FIELDS = """SELECT DISTINCT page_id, user_name, video_id,
    coalesce(nullif(regexp_extract(body, '"aid":([0-9]+)', 1), ''), '1988') AS aid,
    nullif(regexp_extract(body, '"msToken":"([^"]+)"', 1), '') AS ms_token,
    nullif(regexp_extract(body, '"region":"([^"]+)"', 1), '') AS region
FROM landed_pages WHERE platform = 'tiktok' AND kind = 'video_page'"""


def _items(kind_filter: str, path: str, cols: str) -> str:
    """Elements of a JSON array in the bodies of the selected pages, with their index."""
    return f"""SELECT {cols}, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS it
    FROM (
        SELECT DISTINCT {cols}, body FROM landed_pages WHERE {kind_filter}
    ) AS p, LATERAL (SELECT from_json(json_extract(body, '{path}'), '["JSON"]') AS arr) AS a"""


YT_VIDEOS = f"""yt_videos AS (
    SELECT page_id, user_name, page_no, CAST(pos AS INTEGER) AS pos,
           json_extract_string(it, '$.id.videoId') AS video_id,
           json_extract_string(it, '$.snippet.title') AS title,
           'https://www.youtube.com/watch?v=' || json_extract_string(it, '$.id.videoId') AS url,
           next_page_token
    FROM (
        SELECT page_id, user_name, page_no, json_extract_string(body, '$.nextPageToken') AS next_page_token,
               generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS it
        FROM (SELECT DISTINCT page_id, user_name, page_no, body FROM landed_pages
              WHERE platform = 'youtube' AND kind = 'video_list' AND status = 200) AS p,
        LATERAL (SELECT from_json(json_extract(body, '$.items'), '["JSON"]') AS arr) AS a
    )
    WHERE coalesce(json_extract_string(it, '$.id.videoId'), '') <> ''
)"""

YT_COMMENTS = f"""yt_comments AS (
    SELECT page_id, user_name, video_id, page_no, CAST(pos AS INTEGER) AS pos,
           json_extract_string(it, '$.snippet.topLevelComment.snippet.textDisplay') AS text
    FROM ({_items("platform = 'youtube' AND kind = 'comment_threads' AND status = 200", '$.items',
                  'page_id, user_name, video_id, page_no')})
)"""

TT_VIDEOS = f"""tt_videos AS (
    SELECT page_id, user_name, CAST(pos AS INTEGER) AS pos,
           coalesce(json_extract_string(it, '$.id'), '') AS video_id,
           coalesce(nullif(json_extract_string(it, '$.url'), ''), nullif(json_extract_string(it, '$.webpage_url'), ''),
                    'https://www.tiktok.com/@' || user_name || '/video/' || coalesce(json_extract_string(it, '$.id'), '')) AS url,
           coalesce(json_extract_string(it, '$.title'), '') AS title,
           coalesce(CAST(json_extract_string(it, '$.like_count') AS BIGINT), 0) AS likes,
           coalesce(CAST(json_extract_string(it, '$.view_count') AS BIGINT), 0) AS views,
           coalesce(json_extract_string(it, '$.upload_date'), 'N/A') AS date
    FROM ({_items("platform = 'tiktok' AND kind = 'profile' AND status = 200", '$.entries', 'page_id, user_name')})
    WHERE it IS NOT NULL AND json_type(it) <> 'NULL'
)"""

TT_COMMENTS = f"""tt_comments AS (
    SELECT page_id, user_name, video_id, page_no, CAST(pos AS INTEGER) AS pos,
           coalesce(json_extract_string(it, '$.text'), '') AS text,
           coalesce(json_extract_string(it, '$.user.unique_id'), '') AS author_username,
           coalesce(json_extract_string(it, '$.user.nickname'), '') AS author_nickname,
           coalesce(CAST(json_extract_string(it, '$.digg_count') AS BIGINT), 0) AS likes,
           coalesce(CAST(json_extract_string(it, '$.reply_comment_total') AS BIGINT), 0) AS replies,
           CAST(json_extract_string(it, '$.create_time') AS BIGINT) AS timestamp,
           json_extract_string(it, '$.cid') AS comment_id
    FROM ({_items("platform = 'tiktok' AND kind = 'comment_list' AND status = 200", '$.comments',
                  'page_id, user_name, video_id, page_no')})
)"""

CHANNELS = """channels AS (
    SELECT user_name,
           CASE WHEN coalesce(json_array_length(body, '$.items'), 0) > 0 THEN json_extract_string(body, '$.items[0].snippet.channelId') END AS channel_id,
           CASE WHEN coalesce(json_array_length(body, '$.items'), 0) > 0 THEN json_extract_string(body, '$.items[0].snippet.channelTitle') END AS channel_title,
           coalesce(json_array_length(body, '$.items'), 0) > 0 AS resolved
    FROM (
        SELECT user_name, body,
               row_number() OVER (PARTITION BY user_name ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM landed_pages WHERE platform = 'youtube' AND kind = 'channel_search' AND status = 200
    ) WHERE rn = 1
)"""

VALID = """states AS (
    SELECT page_id, platform, user_name, video_id, page_no,
           status <> 200 OR NOT json_valid(body) AS is_error,
           CASE WHEN NOT json_valid(body) THEN true
                WHEN platform = 'youtube' THEN coalesce(json_extract_string(body, '$.nextPageToken'), '') = ''
                ELSE NOT coalesce(lower(json_extract_string(body, '$.has_more')) IN ('1', 'true'), false)
                     OR coalesce(json_array_length(body, '$.comments'), 0) = 0 END AS is_last,
           CASE WHEN NOT json_valid(body) THEN 0
                WHEN platform = 'youtube' THEN coalesce(json_array_length(body, '$.items'), 0)
                ELSE coalesce(json_array_length(body, '$.comments'), 0) END AS n_items
    FROM (SELECT DISTINCT page_id, platform, user_name, video_id, page_no, status, body FROM landed_pages
          WHERE (platform = 'youtube' AND kind = 'comment_threads') OR (platform = 'tiktok' AND kind = 'comment_list'))
),
valid AS (
    SELECT page_id, platform, user_name, video_id, page_no, CAST(n_items AS INTEGER) AS n_items, CAST(cursor AS BIGINT) AS cursor
    FROM (
        SELECT *, row_number() OVER w - 1 AS expected,
               max(CAST(is_error AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS errs,
               coalesce(max(CAST(is_last AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended,
               coalesce(sum(n_items) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cursor
        FROM states WINDOW w AS (PARTITION BY platform, video_id ORDER BY page_no, page_id)
    ) WHERE errs = 0 AND page_no = expected AND ended = 0
)"""

ORDERED = f"""{YT_VIDEOS}, {TT_VIDEOS},
listing AS (
    SELECT DISTINCT page_id, user_name, page_no, coalesce(json_array_length(body, '$.items'), 0) AS n
    FROM landed_pages WHERE platform = 'youtube' AND kind = 'video_list' AND status = 200
),
stops AS (
    SELECT user_name, page_no AS s_no, page_id AS s_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY page_no, page_id) AS rn FROM listing WHERE n = 0
    ) WHERE rn = 1
),
positions AS (
    SELECT 'youtube' AS platform, v.user_name, video_id, page_no AS a, page_id AS b, pos AS c
    FROM yt_videos AS v LEFT JOIN stops AS s USING (user_name)
    WHERE s.s_no IS NULL OR v.page_no < s.s_no OR (v.page_no = s.s_no AND v.page_id < s.s_id)
    UNION ALL
    SELECT 'tiktok', user_name, video_id, page_id, 0, pos FROM tt_videos
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY platform, user_name, video_id ORDER BY a, b, c) AS rn FROM positions
    ) WHERE rn = 1
),
ordered AS (
    SELECT platform, user_name, video_id,
           CAST(row_number() OVER (PARTITION BY platform, user_name ORDER BY a, b, c, video_id) AS INTEGER) AS video_no
    FROM firsts
)"""

LEDGER = """ledger AS (
    SELECT DISTINCT platform, kind, key FROM (
        SELECT platform, 'creator' AS kind, unnest(completed_creators) AS key FROM crawl_ledger
        UNION ALL
        SELECT platform, 'video', unnest(completed_videos) FROM crawl_ledger
    ) WHERE key IS NOT NULL
)"""

BUDGET_INPUT = f"""{CHANNELS}, {VALID}, {ORDERED}, {LEDGER},
avail AS (SELECT platform, video_id, sum(n_items) AS avail FROM valid GROUP BY platform, video_id),
inputs AS (
    SELECT o.platform, o.user_name, o.video_id, o.video_no,
           CASE WHEN l.key IS NOT NULL THEN 0 ELSE coalesce(a.avail, 0) END AS avail
    FROM ordered AS o
    LEFT JOIN avail AS a ON a.platform = o.platform AND a.video_id = o.video_id
    LEFT JOIN (SELECT platform, key FROM ledger WHERE kind = 'video') AS l ON l.platform = o.platform AND l.key = o.video_id
),
yt_budget AS (
    SELECT user_name, video_id, video_no, CAST(avail AS BIGINT) AS avail, CAST(least(n, 1000 - prior) AS BIGINT) AS taken FROM (
        SELECT *,
               coalesce(sum(n) OVER (PARTITION BY user_name ORDER BY video_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
               coalesce(sum(n) OVER (PARTITION BY user_name ORDER BY pg RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_pages
        FROM (SELECT *, least(avail, 100) AS n, (video_no - 1) // 10 AS pg FROM inputs
              WHERE platform = 'youtube' AND user_name IN (SELECT user_name FROM channels WHERE resolved))
    ) WHERE prior_pages < 100 AND prior < 1000
),
tt_budget AS (
    SELECT user_name, video_id, video_no, CAST(avail AS BIGINT) AS avail, CAST(least(avail, 1000 - prior) AS BIGINT) AS taken FROM (
        SELECT *, coalesce(sum(avail) OVER (PARTITION BY user_name ORDER BY video_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
        FROM inputs WHERE platform = 'tiktok'
    ) WHERE prior < 1000 AND NOT (video_no > 10 AND prior >= 100)
),
totals AS (
    SELECT platform, user_name, count(*) AS videos, sum(taken) AS comments FROM (
        SELECT 'youtube' AS platform, * FROM yt_budget UNION ALL SELECT 'tiktok', * FROM tt_budget
    ) GROUP BY platform, user_name
)"""

RESOLVE_CHANNELS = f"WITH {CHANNELS} SELECT * FROM channels"
YOUTUBE_VIDEOS = f"WITH {YT_VIDEOS} SELECT * FROM yt_videos"
YOUTUBE_PAGE_COMMENTS = f"WITH {YT_COMMENTS} SELECT * FROM yt_comments"
TIKTOK_VIDEOS = f"WITH {TT_VIDEOS} SELECT * FROM tt_videos"
TIKTOK_COMMENT_DETAILS = f"WITH {TT_COMMENTS} SELECT * FROM tt_comments"
NORMALIZE_TEXT = f"""WITH {YT_COMMENTS}
SELECT page_id, pos, text,
       regexp_replace(replace(replace(text, chr(10), ' '), chr(13), ' '), '^[{WS}]+|[{WS}]+$', '', 'g') AS normalized
FROM yt_comments"""
EXTRACT_VIDEO_ID = f"""WITH {TT_VIDEOS}
SELECT page_id, pos, url, nullif(regexp_extract(url, '/video/([0-9]+)', 1), '') AS url_video_id FROM tt_videos"""
CLASSIFY_FETCH_ERRORS = """SELECT page_id, platform, kind, user_name, status, reason,
       platform = 'youtube' AND status = 403 AND reason IN ('quotaExceeded', 'dailyLimitExceeded') AS retryable
FROM (
    SELECT DISTINCT page_id, platform, kind, user_name, status,
           coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.errors[0].reason') END, '') AS reason
    FROM landed_pages WHERE status <> 200
)"""
TITLE_HANDLE_MISMATCH = f"""WITH {CHANNELS}
SELECT user_name, channel_title,
       CASE WHEN lower(channel_title) = lower(user_name) THEN 'case_only' ELSE 'different' END AS mismatch
FROM channels WHERE resolved AND channel_title IS DISTINCT FROM user_name"""
VALID_PAGES = f"WITH {VALID} SELECT * FROM valid"
ORDER_VIDEOS = f"WITH {ORDERED} SELECT * FROM ordered"
YOUTUBE_BUDGET = f"WITH {BUDGET_INPUT} SELECT * FROM yt_budget"
TIKTOK_BUDGET = f"WITH {BUDGET_INPUT} SELECT * FROM tt_budget"
COLLECTION_TOTALS = f"""WITH {BUDGET_INPUT}
SELECT platform, user_name, CAST(videos AS BIGINT) AS videos, CAST(comments AS BIGINT) AS comments,
       CAST(sum(comments) OVER (PARTITION BY platform) AS BIGINT) AS platform_comments
FROM totals"""
SHORTFALL_CREATORS = f"""WITH {BUDGET_INPUT},
crawled AS (
    SELECT DISTINCT platform, user_name AS username FROM landed_pages
    WHERE user_name IN (SELECT username FROM roster)
)
SELECT c.platform, c.username, CAST(coalesce(t.comments, 0) AS BIGINT) AS collected
FROM crawled AS c LEFT JOIN totals AS t ON t.platform = c.platform AND t.user_name = c.username
WHERE coalesce(t.comments, 0) < 100"""
PENDING_CREATORS = f"""WITH {CHANNELS}, {LEDGER}, names AS (SELECT DISTINCT username FROM roster)
SELECT 'youtube' AS platform, n.username FROM names AS n LEFT JOIN channels AS c ON c.user_name = n.username
WHERE c.channel_id IS NULL OR c.channel_id NOT IN (SELECT key FROM ledger WHERE platform = 'youtube' AND kind = 'creator')
UNION ALL
SELECT 'tiktok', username FROM names
WHERE username NOT IN (SELECT key FROM ledger WHERE platform = 'tiktok' AND kind = 'creator')"""
PENDING_VIDEOS = f"""WITH {ORDERED}, {LEDGER}
SELECT o.platform, o.user_name, o.video_id, o.video_no FROM ordered AS o
WHERE NOT EXISTS (SELECT 1 FROM ledger AS l WHERE l.kind = 'video' AND l.platform = o.platform AND l.key = o.video_id)"""
UNRESOLVED_CREATORS = f"""WITH {CHANNELS}, {TT_VIDEOS}, names AS (SELECT DISTINCT username FROM roster)
SELECT 'youtube' AS platform, username, '[ERROR] channel not found: ' || username AS message FROM names
WHERE username NOT IN (SELECT user_name FROM channels WHERE resolved)
UNION ALL
SELECT 'tiktok', username, '[WARN] no videos: ' || username FROM names
WHERE username IN (SELECT user_name FROM landed_pages WHERE platform = 'tiktok' AND kind = 'profile')
  AND username NOT IN (SELECT user_name FROM tt_videos)"""
PAGE_COMMENTS = f"""{YT_COMMENTS}, {TT_COMMENTS}, {VALID},
page_comments AS (
    SELECT 'youtube' AS platform, page_id, user_name, video_id, page_no, pos, text FROM yt_comments
    UNION ALL
    SELECT 'tiktok', page_id, user_name, video_id, page_no, pos, text FROM tt_comments
),
valid_comments AS (SELECT * FROM page_comments WHERE page_id IN (SELECT page_id FROM valid))"""
CAP_PER_VIDEO = f"""WITH {PAGE_COMMENTS}
SELECT platform, user_name, video_id, page_no, pos, text FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, video_id ORDER BY page_no, pos) AS r FROM valid_comments
) WHERE r <= 100"""
EXPAND_ROSTER = f"""WITH {PAGE_COMMENTS}, {ORDERED}
SELECT o.platform, o.user_name AS username, o.video_id, o.video_no, c.page_no, c.pos, c.text
FROM ordered AS o JOIN valid_comments AS c ON c.platform = o.platform AND c.video_id = o.video_id
WHERE o.user_name IN (SELECT username FROM roster)"""
COMMENT_ROWS = f"""WITH {PAGE_COMMENTS}, {CHANNELS}
SELECT 'youtube' AS platform, y.user_name, ch.channel_title, y.video_id,
       regexp_replace(replace(replace(y.text, chr(10), ' '), chr(13), ' '), '^[{WS}]+|[{WS}]+$', '', 'g') AS comment,
       CAST(NULL AS BIGINT) AS comment_likes, CAST(NULL AS VARCHAR) AS source_id
FROM yt_comments AS y LEFT JOIN channels AS ch USING (user_name)
WHERE y.page_id IN (SELECT page_id FROM valid)
UNION ALL
SELECT 'tiktok', user_name, NULL, video_id, text, likes, comment_id FROM tt_comments
WHERE page_id IN (SELECT page_id FROM valid)"""
TOP_COMMENTERS = f"""WITH {TT_COMMENTS}, {VALID},
a AS (
    SELECT author_username, count(*) AS comments, count(DISTINCT user_name) AS creators FROM tt_comments
    WHERE page_id IN (SELECT page_id FROM valid) AND author_username <> '' GROUP BY author_username
)
SELECT CAST(rank AS INTEGER) AS rank, author_username, comments, creators FROM (
    SELECT *, row_number() OVER (ORDER BY comments DESC, author_username) AS rank FROM a
) WHERE rank <= 20"""


# Emoji clusters of each row with their position, weighed by the lexicon: the whole
# cluster, else its first code point; ``fallback`` weighs unknown clusters (or drops them).
def _emoji_weights(rows: str, fallback: bool) -> str:
    default = ("0.33", "0.33", "0.34") if fallback else ("NULL", "NULL", "NULL")
    return f"""clusters AS (
    SELECT rid, generate_subscripts(c, 1) AS idx, unnest(c) AS cluster
    FROM (SELECT rid, regexp_extract_all(comment, '{CLUSTER}') AS c FROM {rows})
),
weights AS (
    SELECT cl.rid, cl.idx,
           coalesce(a.pos, b.pos, {default[0]}) AS pos, coalesce(a.neg, b.neg, {default[1]}) AS neg,
           coalesce(a.neu, b.neu, {default[2]}) AS neu
    FROM clusters AS cl
    LEFT JOIN emoji_lexicon AS a ON a.emoji = cl.cluster
    LEFT JOIN emoji_lexicon AS b ON b.emoji = substring(cl.cluster, 1, 1)
),
sums AS (
    SELECT rid, count(*) AS n,
           list_reduce(list({{'pos': pos, 'neg': neg, 'neu': neu}} ORDER BY idx),
                       lambda x, y: {{'pos': x.pos + y.pos, 'neg': x.neg + y.neg, 'neu': x.neu + y.neu}}) AS s
    FROM weights WHERE pos IS NOT NULL GROUP BY rid
),
means AS (SELECT rid, n, s.pos / n AS pos, s.neg / n AS neg, s.neu / n AS neu FROM sums)"""


WINNER = """CASE WHEN pos >= neg AND pos >= neu THEN 'Positive' WHEN neg >= neu THEN 'Negative' ELSE 'Neutral' END"""
WINNER_VALUE = """CASE WHEN pos >= neg AND pos >= neu THEN pos WHEN neg >= neu THEN neg ELSE neu END"""

CLASSIFY_EMOJI = f"""WITH {RAW}, {TYPED},
emoji_rows AS (SELECT row_number() OVER () AS rid, platform, user_name, comment FROM typed WHERE {EMOJI_ONLY}),
{_emoji_weights('emoji_rows', True)}
SELECT r.platform, r.user_name, r.comment,
       coalesce({WINNER.replace('pos', 'm.pos').replace('neg', 'm.neg').replace('neu', 'm.neu')}, 'Neutral') AS predicted_sentiment,
       coalesce(CAST(printf('%.4f', {WINNER_VALUE.replace('pos', 'm.pos').replace('neg', 'm.neg').replace('neu', 'm.neu')}) AS DOUBLE), 0.0) AS confidence,
       'emoji_lexicon' AS prediction_source
FROM emoji_rows AS r LEFT JOIN means AS m USING (rid)"""

SCORED = f"""scored_rows AS (
    SELECT row_number() OVER () AS rid, * FROM labelled_comments
),
{_emoji_weights('scored_rows', False)},
scored AS (
    SELECT r.*, CAST(coalesce(m.n, 0) AS INTEGER) AS n_known, m.pos, m.neg, m.neu,
           CASE WHEN m.n > 0 THEN {WINNER.replace('pos', 'm.pos').replace('neg', 'm.neg').replace('neu', 'm.neu')} END AS emoji_label,
           CASE WHEN m.n > 0 THEN {WINNER_VALUE.replace('pos', 'm.pos').replace('neg', 'm.neg').replace('neu', 'm.neu')} END AS emoji_conf
    FROM scored_rows AS r LEFT JOIN means AS m USING (rid)
)"""

EMOJI_SCORES = f"""WITH {SCORED}
SELECT user_name, platform, comment, n_known, pos, neg, neu, emoji_label, emoji_conf FROM scored"""

EMOJI_BOOST = f"""WITH {SCORED}
SELECT user_name, platform, comment,
       CASE WHEN emoji_label IS NULL THEN predicted_sentiment
            WHEN predicted_sentiment = 'Neutral' AND emoji_label <> 'Neutral' AND emoji_conf >= 0.65 THEN emoji_label
            ELSE predicted_sentiment END AS predicted_sentiment,
       CASE WHEN emoji_label IS NULL THEN confidence
            WHEN predicted_sentiment = 'Neutral' AND emoji_label <> 'Neutral' AND emoji_conf >= 0.65
                 THEN CAST(printf('%.4f', emoji_conf) AS DOUBLE)
            WHEN predicted_sentiment = emoji_label AND confidence IS NOT NULL
                 THEN CAST(printf('%.4f', least(1.0, 0.5 * confidence + 0.5 * emoji_conf)) AS DOUBLE)
            ELSE confidence END AS confidence,
       CASE WHEN emoji_label IS NOT NULL AND predicted_sentiment = 'Neutral' AND emoji_label <> 'Neutral' AND emoji_conf >= 0.65
            THEN 'hf_llm_batch+emoji_override' ELSE prediction_source END AS prediction_source
FROM scored WHERE prediction_source = 'hf_llm_batch'"""

TOP_EMOJI_PER_CREATOR = f"""WITH {RAW}, {TYPED},
uses AS (
    SELECT platform, user_name, cluster, count(*) AS uses FROM (
        SELECT platform, user_name, unnest(regexp_extract_all(comment, '{CLUSTER}')) AS cluster FROM typed
    ) GROUP BY platform, user_name, cluster
)
SELECT platform, user_name, CAST(rank AS INTEGER) AS rank, cluster, uses FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, user_name ORDER BY uses DESC, cluster) AS rank FROM uses
) WHERE rank <= 3"""

CLEANING_FUNNEL = f"""WITH {RAW}, {COMPLETE}, {ACTIVE},
capped AS (SELECT platform, user_name, least(n, 300) AS n FROM counts WHERE n >= 10),
stages AS (
    SELECT platform, 'raw' AS stage, 0 AS o, count(*) AS rows, count(DISTINCT user_name) + max(CAST(user_name IS NULL AS INTEGER)) AS creators FROM raw GROUP BY platform
    UNION ALL SELECT platform, 'no_nulls', 1, count(*), count(DISTINCT user_name) FROM complete GROUP BY platform
    UNION ALL SELECT platform, 'active', 2, count(*), count(DISTINCT user_name) FROM active GROUP BY platform
    UNION ALL SELECT platform, 'capped', 3, sum(n), count(*) FROM capped GROUP BY platform
),
grid AS (
    SELECT p.platform, s.stage, s.o FROM (VALUES ('youtube'), ('tiktok')) AS p(platform),
    (VALUES ('raw', 0), ('no_nulls', 1), ('active', 2), ('capped', 3)) AS s(stage, o)
),
full_stages AS (
    SELECT g.platform, g.stage, g.o, coalesce(s.rows, 0) AS rows, coalesce(s.creators, 0) AS creators
    FROM grid AS g LEFT JOIN stages AS s USING (platform, stage)
)
SELECT platform, stage, CAST(rows AS BIGINT) AS rows,
       CAST(CASE WHEN platform = 'youtube' THEN 2 ELSE 3 END AS INTEGER) AS columns, CAST(creators AS BIGINT) AS creators,
       CAST(coalesce(lag(rows) OVER (PARTITION BY platform ORDER BY o) - rows, 0) AS BIGINT) AS rows_removed
FROM full_stages"""

UPDATE_LEDGER = f"""WITH {BUDGET_INPUT},
finished AS (
    SELECT platform, 'video' AS kind, video_id AS key FROM valid
    UNION ALL
    SELECT 'youtube', 'creator', c.channel_id FROM (SELECT DISTINCT user_name FROM yt_budget) AS b
        JOIN channels AS c ON c.user_name = b.user_name AND c.resolved
    UNION ALL
    SELECT 'tiktok', 'creator', user_name FROM (SELECT DISTINCT user_name FROM tt_budget)
)
SELECT DISTINCT platform, kind, key FROM (SELECT * FROM ledger UNION ALL SELECT * FROM finished) WHERE key IS NOT NULL"""

EXPORT_COMMENT_DETAILS = f"""WITH {TT_COMMENTS}
SELECT video_id, text, author_username, author_nickname, likes, replies, timestamp, comment_id FROM tt_comments"""

PLATFORM_SCORE_GAP = f"""WITH {SUMMARY}, {MERGED}
SELECT user_name, youtube_sentiment_score, tiktok_sentiment_score,
       CAST(printf('%.2f', tiktok_sentiment_score - youtube_sentiment_score) AS DOUBLE) AS gap,
       CASE WHEN CAST(printf('%.2f', tiktok_sentiment_score - youtube_sentiment_score) AS DOUBLE) > 0 THEN 'tiktok'
            WHEN CAST(printf('%.2f', tiktok_sentiment_score - youtube_sentiment_score) AS DOUBLE) < 0 THEN 'youtube'
            ELSE 'equal' END AS warmer_on
FROM merged WHERE youtube_total_comments > 0 AND tiktok_total_comments > 0"""

QUERIES: dict[str, str] = {
    "drop_null_rows": DROP_NULL_ROWS,
    "keep_active_creators": KEEP_ACTIVE_CREATORS,
    "low_volume_audit": LOW_VOLUME_AUDIT,
    "null_profile": NULL_PROFILE,
    "distinct_creators": DISTINCT_CREATORS,
    "comments_per_creator": COMMENTS_PER_CREATOR,
    "duplicate_row_count": DUPLICATE_ROW_COUNT,
    "read_roster": READ_ROSTER,
    "read_comment_exports": READ_COMMENT_EXPORTS,
    "read_labelled": READ_LABELLED,
    "sentiment_value": SENTIMENT_VALUE,
    "label_distribution": LABEL_DISTRIBUTION,
    "source_breakdown": SOURCE_BREAKDOWN,
    "likes_by_sentiment": LIKES_BY_SENTIMENT,
    "text_preview": TEXT_PREVIEW,
    "summarise_platform_sentiment": SUMMARISE_PLATFORM_SENTIMENT,
    "merge_global_sentiment": MERGE_GLOBAL_SENTIMENT,
    "rank_creators": RANK_CREATORS,
    "most_frequent_comments": MOST_FREQUENT_COMMENTS,
    "creator_platform_overlap": CREATOR_PLATFORM_OVERLAP,
    "flag_emoji_only": FLAG_EMOJI_ONLY,
    "emoji_clusters": EMOJI_CLUSTERS,
    "route_comments": ROUTE_COMMENTS,
    "route_volume": ROUTE_VOLUME,
    "keyword_fallback": KEYWORD_FALLBACK,
    "build_urls": BUILD_URLS,
    "read_ledger": READ_LEDGER,
    "crawl_error_rates": CRAWL_ERROR_RATES,
    "extract_page_fields": EXTRACT_PAGE_FIELDS,
    "resolve_channels": RESOLVE_CHANNELS,
    "youtube_videos": YOUTUBE_VIDEOS,
    "youtube_page_comments": YOUTUBE_PAGE_COMMENTS,
    "tiktok_videos": TIKTOK_VIDEOS,
    "tiktok_comment_details": TIKTOK_COMMENT_DETAILS,
    "normalize_text": NORMALIZE_TEXT,
    "extract_video_id": EXTRACT_VIDEO_ID,
    "classify_fetch_errors": CLASSIFY_FETCH_ERRORS,
    "title_handle_mismatch": TITLE_HANDLE_MISMATCH,
    "valid_pages": VALID_PAGES,
    "order_videos": ORDER_VIDEOS,
    "youtube_budget": YOUTUBE_BUDGET,
    "tiktok_budget": TIKTOK_BUDGET,
    "collection_totals": COLLECTION_TOTALS,
    "shortfall_creators": SHORTFALL_CREATORS,
    "pending_creators": PENDING_CREATORS,
    "pending_videos": PENDING_VIDEOS,
    "unresolved_creators": UNRESOLVED_CREATORS,
    "cap_per_video": CAP_PER_VIDEO,
    "expand_roster": EXPAND_ROSTER,
    "comment_rows": COMMENT_ROWS,
    "top_commenters": TOP_COMMENTERS,
    "classify_emoji": CLASSIFY_EMOJI,
    "emoji_scores": EMOJI_SCORES,
    "emoji_boost": EMOJI_BOOST,
    "top_emoji_per_creator": TOP_EMOJI_PER_CREATOR,
    "cleaning_funnel": CLEANING_FUNNEL,
    "update_ledger": UPDATE_LEDGER,
    "export_comment_details": EXPORT_COMMENT_DETAILS,
    "stream_platform_sentiment": SUMMARISE_PLATFORM_SENTIMENT,
    "platform_score_gap": PLATFORM_SCORE_GAP,
}
