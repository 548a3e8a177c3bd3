"""Reference SQL for DuckDB that states what each job returns.

Each constant is a query over the input tables registered as views under
their names (chat_messages, export_lines, landing_calendar, public_holidays,
topic_keywords). The tests run them with DuckDB and compare the rows with the
Spark jobs. DuckDB lower-cases the dotted capital I and a final capital sigma
by simple mappings, so the token rule rewrites those two first to get the
Unicode full mapping that Spark applies.
"""

from __future__ import annotations

# Cleaned word occurrences (date, sender, word) of every message.
WORDS_CTE = r"""
toks AS (
  SELECT CAST(timestamp AS DATE) AS date, sender,
         unnest(regexp_split_to_array(message, '[ \t\n\f\r]+')) AS tok
  FROM chat_messages WHERE message IS NOT NULL
),
words_all AS (
  SELECT date, sender,
         regexp_replace(
           lower(regexp_replace(replace(tok, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
           '^([^.,?!;:"''`+=<>|&%$~*^]*)[.,?!;:"''`+=<>|&%$~*^]+', '\1') AS word
  FROM toks
),
words AS (SELECT * FROM words_all WHERE word <> '')
"""

# The same with every punctuation character removed.
WORDS_ALL_PUNCT_CTE = r"""
toks AS (
  SELECT CAST(timestamp AS DATE) AS date, sender,
         unnest(regexp_split_to_array(message, '[ \t\n\f\r]+')) AS tok
  FROM chat_messages WHERE message IS NOT NULL
),
words_all AS (
  SELECT date, sender,
         regexp_replace(
           lower(regexp_replace(replace(tok, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
           '[.,?!;:"''`+=<>|&%$~*^]', '', 'g') AS word
  FROM toks
),
words AS (SELECT * FROM words_all WHERE word <> '')
"""

DEFAULT_TOPICS_LIST = (
    "['api', 'c#', 'css', 'dart', 'django', 'elixir', 'fastapi', 'flask', 'flutter', "
    "'golang', 'graphql', 'grpc', 'html', 'ictam', 'java', 'javascript', 'laravel', "
    "'phoenix', 'php', 'python', 'rails', 'react', 'rest', 'ruby', 'rust', "
    "'typescript', 'vue', 'zig']"
)

TOPICS_CTE = f"topics AS (SELECT unnest({DEFAULT_TOPICS_LIST}) AS topic)"

FACT_WORD_COUNT_CTE = r"""
fwc AS (
  SELECT d.date AS date_key, w.sender, w.word, count(*) AS count
  FROM words w LEFT JOIN landing_calendar d ON w.date = d.date
  GROUP BY ALL
)
"""

FACT_CHAT_CTE = r"""
fc AS (
  SELECT d.date AS date_key, CAST(hour(c.timestamp) AS BIGINT) AS hour_key,
         c.sender, c.message, c.timestamp
  FROM chat_messages c LEFT JOIN landing_calendar d ON CAST(c.timestamp AS DATE) = d.date
)
"""

DIM_DATE_SQL = r"""
SELECT date AS date_key, CAST(week_day + 1 AS INTEGER) AS week_day, day_name, month,
       month_name, year, holiday
FROM landing_calendar
"""

UNICODE_SPACE_RE2 = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

DIM_TOPIC_SQL = f"""
SELECT DISTINCT md5(t) AS topic_key, t AS topic FROM (
  SELECT lower(regexp_replace(topic, '^{UNICODE_SPACE_RE2}+|{UNICODE_SPACE_RE2}+$', '', 'g')) AS t
  FROM topic_keywords
) WHERE t IS NOT NULL AND t <> ''
"""

FACT_CHAT_SQL = "WITH " + FACT_CHAT_CTE + " SELECT * FROM fc"

TOKENIZE_MESSAGES_SQL = "WITH " + WORDS_CTE + " SELECT date, sender, word FROM words"

FACT_WORD_COUNT_SQL = "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE + " SELECT * FROM fwc"

FACT_WORD_COUNT_ALL_PUNCT_SQL = (
    "WITH " + WORDS_ALL_PUNCT_CTE + "," + FACT_WORD_COUNT_CTE + " SELECT * FROM fwc"
)

TAG_HOLIDAYS_SQL = r"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
h AS (
  SELECT date, string_agg(holiday, '; ' ORDER BY holiday) AS holiday
  FROM (SELECT DISTINCT date, holiday FROM public_holidays WHERE holiday IS NOT NULL)
  GROUP BY date
)
SELECT days.date, CAST(day(days.date) AS INTEGER) AS day,
       CAST(isodow(days.date) - 1 AS INTEGER) AS week_day, dayname(days.date) AS day_name,
       CAST(month(days.date) AS INTEGER) AS month, monthname(days.date) AS month_name,
       CAST(year(days.date) AS INTEGER) AS year, h.holiday
FROM days LEFT JOIN h USING (date)
"""

REPORT_MEMBER_RANKINGS_SQL = "WITH " + FACT_CHAT_CTE + r""",
g AS (
  SELECT date_key, sender, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
         count(*) AS n
  FROM fc GROUP BY ALL
)
SELECT g.date_key AS date, d.day_name AS day, d.month_name AS month, d.year,
       d.holiday IS NOT NULL AS is_holiday, d.holiday AS holiday_name, g.sender,
       g.first_ts AS active_from, g.last_ts AS active_to, g.n AS total_messages,
       rank() OVER (PARTITION BY g.date_key ORDER BY g.n DESC) AS rank
FROM g LEFT JOIN landing_calendar d ON g.date_key = d.date
"""

TOPIC_RANKINGS_CTE = r"""
m AS (
  SELECT fwc.date_key, topics.topic, CAST(sum(fwc.count) AS BIGINT) AS total_mentions
  FROM fwc JOIN topics ON fwc.word = topics.topic
  WHERE fwc.date_key IS NOT NULL GROUP BY ALL
),
tr AS (
  SELECT m.date_key AS date, d.day_name AS day, d.month_name AS month, d.year, m.topic,
         m.total_mentions,
         rank() OVER (PARTITION BY m.date_key ORDER BY m.total_mentions DESC) AS rank
  FROM m JOIN landing_calendar d ON m.date_key = d.date
)
"""

_TOPIC_RANKINGS_WITH = (
    "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE + "," + TOPICS_CTE + "," + TOPIC_RANKINGS_CTE
)

REPORT_TOPIC_RANKINGS_SQL = _TOPIC_RANKINGS_WITH + " SELECT * FROM tr"

DAILY_TOP_TOPICS_SQL = (
    _TOPIC_RANKINGS_WITH
    + " SELECT * FROM tr WHERE rank <= 5 ORDER BY date DESC, rank, topic LIMIT 40"
)

ALL_TIME_TOPICS_SQL = (
    _TOPIC_RANKINGS_WITH
    + " SELECT topic, CAST(sum(total_mentions) AS BIGINT) AS total_mentions FROM tr"
    + " GROUP BY topic ORDER BY total_mentions DESC, topic"
)

REPORT_ANIMAL_TYPES_SQL = "WITH " + FACT_CHAT_CTE + r""",
h AS (
  SELECT CAST(i AS BIGINT) AS hour_key,
         CASE WHEN i BETWEEN 5 AND 8 THEN 'Early bird'
              WHEN i BETWEEN 9 AND 10 OR i BETWEEN 13 AND 16 THEN 'Slacker'
              WHEN i BETWEEN 11 AND 12 THEN 'Anti-social'
              WHEN i BETWEEN 17 AND 19 THEN 'Loner'
              ELSE 'Nocturnal bird' END AS animal_type
  FROM range(24) t(i)
),
c AS (
  SELECT fc.date_key, h.animal_type, fc.sender, count(*) AS count
  FROM fc JOIN landing_calendar d ON fc.date_key = d.date
  LEFT JOIN h ON fc.hour_key = h.hour_key
  WHERE d.holiday IS NULL AND d.day_name NOT IN ('Saturday', 'Sunday')
  GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, sender
                               ORDER BY count DESC, animal_type) AS rank
  FROM c
)
SELECT date_key AS date, animal_type, sender, count, rank FROM r WHERE rank = 1
ORDER BY date DESC
"""

DAILY_TOP_MEMBER_SQL = (
    "SELECT date, rank, sender, total_messages FROM ("
    + REPORT_MEMBER_RANKINGS_SQL
    + ") WHERE rank = 1 ORDER BY date ASC NULLS LAST, rank, sender ASC NULLS LAST LIMIT 40"
)

CHECK_UNIQUE_SQL = r"""
SELECT date AS value, count(*) AS n_records FROM public_holidays
WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM chat_messages WHERE sender IS NULL"

CHECK_ACCEPTED_VALUES_SQL = (
    "SELECT topic AS value, count(*) AS n_records FROM topic_keywords "
    f"WHERE topic IS NOT NULL AND NOT list_contains({DEFAULT_TOPICS_LIST}, topic) GROUP BY topic"
)

CHECK_IN_RANGE_SQL = r"""
SELECT * FROM chat_messages
WHERE timestamp < TIMESTAMP '2020-01-01 00:00:00' OR timestamp > TIMESTAMP '2026-12-31 23:59:00'
"""

CHECK_POSITIVE_INTEGER_SQL = (
    "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE + " SELECT * FROM fwc WHERE count < 1"
)

CHECK_NOT_BLANK_SQL = (
    r"SELECT * FROM chat_messages WHERE regexp_full_match(message, '[ \t\n\f\r]*')"
)

RUN_CHECKS_SQL = (
    "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE + ", r AS ("
    + "SELECT 'public_holidays' AS table_name, 'date' AS column_name, 'unique' AS check_name, "
    + f"(SELECT count(*) FROM ({CHECK_UNIQUE_SQL})) AS failures "
    + "UNION ALL SELECT 'chat_messages', 'sender', 'not_null', "
    + f"(SELECT count(*) FROM ({CHECK_NOT_NULL_SQL})) "
    + "UNION ALL SELECT 'topic_keywords', 'topic', 'accepted_values', "
    + f"(SELECT count(*) FROM ({CHECK_ACCEPTED_VALUES_SQL})) "
    + "UNION ALL SELECT 'chat_messages', 'timestamp', 'in_range', "
    + f"(SELECT count(*) FROM ({CHECK_IN_RANGE_SQL})) "
    + "UNION ALL SELECT 'fact_word_count', 'count', 'is_positive_integer', "
    + "(SELECT count(*) FROM fwc WHERE count < 1) "
    + "UNION ALL SELECT 'chat_messages', 'message', 'not_blank', "
    + f"(SELECT count(*) FROM ({CHECK_NOT_BLANK_SQL})) "
    + ") SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, "
    + "failures = 0 AS passed FROM r"
)



# Export lines tagged with their header format.
TAGGED_LINES_CTE = r"""
t AS (
  SELECT source, line_no, line,
         CASE WHEN regexp_matches(line, '^[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2} - ')
                THEN 'dmy_24h'
              WHEN regexp_matches(line, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}, [0-9]{1,2}:[0-9]{2}\x{202F}(AM|PM) - ')
                THEN 'mdy_12h' END AS format
  FROM export_lines
)
"""

HEADERS_CTE = (
    r"""
hp AS (
  SELECT source, line_no, format, line, split_part(line, ' - ', 1) AS stamp,
         substr(line, length(split_part(line, ' - ', 1)) + 4) AS rest
  FROM t WHERE format IS NOT NULL
),
hf AS (
  SELECT *,
    CAST(CASE WHEN format = 'dmy_24h' THEN regexp_extract(line, '^([0-9]{2})/([0-9]{2})/([0-9]{4})', 1)
              ELSE regexp_extract(line, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', 2) END AS INTEGER) AS d,
    CAST(CASE WHEN format = 'dmy_24h' THEN regexp_extract(line, '^([0-9]{2})/([0-9]{2})/([0-9]{4})', 2)
              ELSE regexp_extract(line, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', 1) END AS INTEGER) AS mo,
    CASE WHEN format = 'dmy_24h'
         THEN CAST(regexp_extract(line, '^([0-9]{2})/([0-9]{2})/([0-9]{4})', 3) AS INTEGER)
         ELSE CAST(regexp_extract(line, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', 3) AS INTEGER)
              + CASE WHEN CAST(regexp_extract(line, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})', 3) AS INTEGER) >= 69
                     THEN 1900 ELSE 2000 END END AS y,
    CAST(regexp_extract(line, ', ([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) AS hh,
    CAST(regexp_extract(line, ', ([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) AS mi,
    regexp_extract(line, '\x{202F}(AM|PM) - ', 1) AS ampm,
    instr(rest, ':') AS colon
  FROM hp
),
hv AS (
  SELECT *,
    CASE WHEN format = 'dmy_24h' THEN CASE WHEN hh BETWEEN 0 AND 23 THEN hh END
         ELSE CASE WHEN hh BETWEEN 1 AND 12 THEN hh % 12 + CASE WHEN ampm = 'PM' THEN 12 ELSE 0 END END
    END AS h24
  FROM hf
),
headers AS (
  SELECT source, line_no, format, stamp,
    CASE WHEN colon > 1 THEN substr(rest, 1, colon - 1) END AS sender,
    regexp_replace(CASE WHEN colon > 1 THEN substr(rest, colon + 1) ELSE rest END,
                   '^"""
    + UNICODE_SPACE_RE2
    + r"""+', '') AS head,
    CASE WHEN mo BETWEEN 1 AND 12 AND d >= 1 AND h24 IS NOT NULL AND mi BETWEEN 0 AND 59
              AND d <= day(last_day(make_date(y, mo, 1)))
         THEN make_timestamp(y, mo, d, h24, mi, 0) END AS timestamp
  FROM hv
)
"""
)

ASSIGNED_CTE = r"""
a AS (
  SELECT *, max(CASE WHEN format IS NOT NULL THEN line_no END)
              OVER (PARTITION BY source ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS header_line
  FROM t
)
"""

TAILS_CTE = (
    r"""
tails AS (
  SELECT source, header_line AS line_no,
         string_agg(' ' || regexp_replace(line, '^"""
    + UNICODE_SPACE_RE2
    + "+|"
    + UNICODE_SPACE_RE2
    + r"""+$', '', 'g'), '' ORDER BY line_no) AS tail
  FROM a WHERE format IS NULL AND header_line IS NOT NULL
  GROUP BY source, header_line
),
msgs AS (
  SELECT h.source, h.line_no, h.timestamp, h.sender, h.head, tl.tail
  FROM headers h LEFT JOIN tails tl USING (source, line_no)
)
"""
)

_INGEST_WITH = "WITH " + TAGGED_LINES_CTE + "," + HEADERS_CTE + "," + ASSIGNED_CTE + "," + TAILS_CTE

CLASSIFY_LINES_SQL = "WITH " + TAGGED_LINES_CTE + " SELECT source, line_no, format FROM t"

EXTRACT_HEADERS_SQL = (
    "WITH " + TAGGED_LINES_CTE + "," + HEADERS_CTE
    + " SELECT source, line_no, format, stamp, sender, head FROM headers"
)

PARSE_TIMESTAMPS_SQL = (
    "WITH " + TAGGED_LINES_CTE + "," + HEADERS_CTE
    + " SELECT source, line_no, format, stamp, timestamp FROM headers"
)

ASSEMBLE_MESSAGES_SQL = (
    _INGEST_WITH
    + " SELECT source, line_no, timestamp, sender, head || coalesce(tail, '') AS message FROM msgs"
)

ASSEMBLE_MESSAGES_OVERWRITE_SQL = (
    _INGEST_WITH
    + " SELECT source, line_no, timestamp, sender,"
    + " CASE WHEN tail IS NULL THEN head ELSE tail || substr(head, length(tail) + 1) END AS message"
    + " FROM msgs"
)

AUDIT_EXPORTS_SQL = (
    _INGEST_WITH
    + r""",
bad AS (SELECT source, count(*) AS n FROM headers WHERE timestamp IS NULL GROUP BY source)
SELECT a.source, count(*) AS n_lines,
       count(*) FILTER (WHERE a.format IS NOT NULL) AS n_messages,
       CAST(count(DISTINCT a.format) AS BIGINT) AS n_formats,
       CAST(coalesce(max(bad.n), 0) AS BIGINT) AS n_bad_stamps,
       count(*) FILTER (WHERE a.header_line IS NULL) AS n_preamble,
       count(*) FILTER (WHERE a.format IS NOT NULL) = 0 AS rejected
FROM a LEFT JOIN bad USING (source)
GROUP BY a.source
"""
)

QUARANTINE_CTE = r"""
q AS (
  SELECT a.source, a.line_no, 'bad_stamp' AS reason
  FROM a JOIN headers h ON a.source = h.source AND a.header_line = h.line_no
  WHERE h.timestamp IS NULL
  UNION ALL
  SELECT source, line_no, 'no_header' FROM a
  WHERE source IN (SELECT source FROM a GROUP BY source HAVING count(format) = 0)
)
"""

QUARANTINE_BAD_EXPORTS_SQL = _INGEST_WITH + "," + QUARANTINE_CTE + " SELECT * FROM q"

CHATS_FROM_EXPORTS_CTE = r"""
seed AS (
  SELECT source, line_no, timestamp, sender, nullif(head || coalesce(tail, ''), '') AS message
  FROM msgs WHERE timestamp IS NOT NULL
)
"""

EXPORT_TO_CHAT_SEED_SQL = _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE + " SELECT * FROM seed"

OUT_OF_ORDER_STAMPS_SQL = (
    _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE
    + r""",
pm AS (
  SELECT source, line_no, timestamp,
         max(timestamp) OVER (PARTITION BY source ORDER BY line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
  FROM seed
)
SELECT source, line_no, timestamp, max_earlier,
       CAST(datediff('minute', timestamp, max_earlier) AS BIGINT) AS lag_minutes
FROM pm WHERE timestamp < max_earlier
"""
)

INGEST_SQL = {
}



DAILY_ACTIVITY_SUMMARY_SQL = "WITH " + WORDS_CTE + r""",
base AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) AS n_messages,
         count(DISTINCT sender) AS n_senders,
         count(*) FILTER (WHERE sender IS NULL) AS n_notices,
         count(*) FILTER (WHERE message IS NULL) AS n_null_messages
  FROM chat_messages GROUP BY 1
),
w AS (SELECT date, count(*) AS n_words, count(DISTINCT word) AS n_distinct_words FROM words GROUP BY 1)
SELECT base.*, coalesce(w.n_words, 0) AS n_words, coalesce(w.n_distinct_words, 0) AS n_distinct_words
FROM base LEFT JOIN w USING (date)
"""

MEMBER_ACTIVITY_PROFILE_SQL = "WITH " + WORDS_CTE + r""",
base AS (
  SELECT sender, count(*) AS n_messages, count(DISTINCT CAST(timestamp AS DATE)) AS n_active_days,
         min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM chat_messages WHERE sender IS NOT NULL GROUP BY sender
),
w AS (SELECT sender, count(*) AS n_words FROM words WHERE sender IS NOT NULL GROUP BY sender)
SELECT base.*, coalesce(w.n_words, 0) AS n_words FROM base LEFT JOIN w USING (sender)
"""

HOUR_WEEKDAY_HEATMAP_SQL = r"""
SELECT CAST(isodow(CAST(timestamp AS DATE)) AS INTEGER) AS week_day,
       CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_messages
FROM chat_messages GROUP BY ALL
"""

HOUR_CLASS_CTE = r"""
h AS (
  SELECT CAST(i AS BIGINT) AS hour_key,
         CASE WHEN i BETWEEN 5 AND 8 THEN 'Early bird'
              WHEN i BETWEEN 9 AND 10 OR i BETWEEN 13 AND 16 THEN 'Slacker'
              WHEN i BETWEEN 11 AND 12 THEN 'Anti-social'
              WHEN i BETWEEN 17 AND 19 THEN 'Loner'
              ELSE 'Nocturnal bird' END AS animal_type
  FROM range(24) t(i)
)
"""

DAILY_HOUR_CLASS_COUNTS_SQL = "WITH " + FACT_CHAT_CTE + "," + HOUR_CLASS_CTE + r"""
SELECT fc.date_key AS date, h.animal_type, count(*) AS n_messages, count(DISTINCT fc.sender) AS n_senders
FROM fc LEFT JOIN h USING (hour_key) WHERE fc.date_key IS NOT NULL GROUP BY ALL
"""

MEMBER_RANKINGS_ALLTIME_SQL = r"""
SELECT sender, count(*) AS total_messages, min(timestamp) AS active_from, max(timestamp) AS active_to,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM chat_messages GROUP BY sender
"""

MONTHLY_MEMBER_RANKINGS_SQL = r"""
SELECT *, rank() OVER (PARTITION BY year, month ORDER BY total_messages DESC) AS rank
FROM (
  SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, sender,
         count(*) AS total_messages
  FROM chat_messages GROUP BY ALL
)
"""

NEW_MEMBERS_MONTHLY_SQL = r"""
SELECT CAST(year(f) AS INTEGER) AS year, CAST(month(f) AS INTEGER) AS month, count(*) AS n_new_senders
FROM (SELECT sender, min(timestamp) AS f FROM chat_messages WHERE sender IS NOT NULL GROUP BY sender)
GROUP BY ALL
"""

MESSAGE_LENGTH_STATS_SQL = r"""
SELECT sender, count(*) AS n_messages, avg(length(message)) AS avg_chars,
       CAST(max(length(message)) AS BIGINT) AS max_chars,
       count(*) FILTER (WHERE length(message) > 1000) AS n_long
FROM chat_messages WHERE sender IS NOT NULL AND message IS NOT NULL GROUP BY sender
"""

DUPLICATE_MESSAGES_SQL = r"""
SELECT timestamp, sender, message, count(*) AS n_copies
FROM chat_messages GROUP BY ALL HAVING count(*) > 1
"""

OUT_OF_CALENDAR_SUMMARY_SQL = r"""
SELECT CAST(timestamp AS DATE) AS date, count(*) AS n_messages, count(DISTINCT sender) AS n_senders
FROM chat_messages
WHERE CAST(timestamp AS DATE) NOT IN (SELECT date FROM landing_calendar WHERE date IS NOT NULL)
GROUP BY 1
"""

SENDER_NAME_VARIANTS_SQL = (
    r"""
WITH s AS (
  SELECT sender, count(*) AS n FROM chat_messages WHERE sender IS NOT NULL GROUP BY sender
),
k AS (
  SELECT sender, n,
         lower(regexp_replace(replace(regexp_replace(nfc_normalize(sender), '^"""
    + UNICODE_SPACE_RE2
    + "+|"
    + UNICODE_SPACE_RE2
    + r"""+$', '', 'g'), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS sender_key
  FROM s
)
SELECT sender_key, list_sort(list(sender)) AS variants, CAST(sum(n) AS BIGINT) AS n_messages
FROM k GROUP BY sender_key HAVING count(*) >= 2
"""
)

CONVERSATION_SESSIONS_SQL = r"""
WITH st AS (SELECT DISTINCT timestamp FROM chat_messages),
fl AS (
  SELECT timestamp,
         CASE WHEN lag(timestamp) OVER (ORDER BY timestamp) IS NULL
                OR timestamp - lag(timestamp) OVER (ORDER BY timestamp) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS s
  FROM st
),
sid AS (SELECT timestamp, sum(s) OVER (ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS id FROM fl)
SELECT min(c.timestamp) AS session_start, max(c.timestamp) AS session_end,
       count(*) AS n_messages, count(DISTINCT c.sender) AS n_senders
FROM chat_messages c JOIN sid USING (timestamp) GROUP BY sid.id
"""

MEMBER_ACTIVE_STREAKS_SQL = r"""
WITH d AS (SELECT DISTINCT sender, CAST(timestamp AS DATE) AS day FROM chat_messages WHERE sender IS NOT NULL),
i AS (SELECT sender, day, day - CAST(row_number() OVER (PARTITION BY sender ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT sender, island, count(*) AS len, min(day) AS start FROM i GROUP BY ALL),
b AS (
  SELECT *, row_number() OVER (PARTITION BY sender ORDER BY len DESC, start) AS rn,
         sum(len) OVER (PARTITION BY sender) AS total
  FROM r
)
SELECT sender, len AS longest_streak, start AS streak_start, CAST(total AS BIGINT) AS n_active_days
FROM b WHERE rn = 1
"""

REPLY_GAP_SQL = r"""
WITH m AS (SELECT CAST(timestamp AS DATE) AS date, sender, timestamp FROM chat_messages WHERE sender IS NOT NULL),
f AS (SELECT date, sender, min(timestamp) AS first_message FROM m GROUP BY ALL),
p AS (
  SELECT f.date, f.sender, f.first_message,
         (SELECT max(m.timestamp) FROM m
          WHERE m.date = f.date AND m.timestamp < f.first_message AND m.sender <> f.sender) AS previous_other
  FROM f
)
SELECT *, CAST(datediff('minute', previous_other, first_message) AS BIGINT) AS gap_minutes FROM p
"""

ANIMAL_TYPE_ALLTIME_SQL = "WITH " + FACT_CHAT_CTE + "," + HOUR_CLASS_CTE + r""",
c AS (
  SELECT fc.sender, h.animal_type, count(*) AS count
  FROM fc JOIN landing_calendar d ON fc.date_key = d.date
  LEFT JOIN h ON fc.hour_key = h.hour_key
  WHERE d.holiday IS NULL AND d.day_name NOT IN ('Saturday', 'Sunday')
  GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sender ORDER BY count DESC, animal_type) AS rn,
         sum(count) OVER (PARTITION BY sender) AS total
  FROM c
)
SELECT sender, animal_type, count, CAST(total AS BIGINT) AS total FROM r WHERE rn = 1
"""

HOLIDAY_VS_WORKDAY_ACTIVITY_SQL = "WITH " + FACT_CHAT_CTE + r"""
SELECT fc.sender,
  count(*) FILTER (WHERE fc.date_key IS NOT NULL AND d.holiday IS NULL
                   AND d.day_name NOT IN ('Saturday', 'Sunday')) AS n_working,
  count(*) FILTER (WHERE fc.date_key IS NOT NULL AND d.holiday IS NULL
                   AND d.day_name IN ('Saturday', 'Sunday')) AS n_weekend,
  count(*) FILTER (WHERE fc.date_key IS NOT NULL AND d.holiday IS NOT NULL) AS n_holiday,
  count(*) FILTER (WHERE fc.date_key IS NULL) AS n_outside
FROM fc LEFT JOIN landing_calendar d ON fc.date_key = d.date
GROUP BY fc.sender
"""

TOPIC_TREND_WEEKLY_SQL = "WITH " + WORDS_CTE + "," + TOPICS_CTE + r""",
c AS (
  SELECT CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start, topic, count(*) AS mentions
  FROM words JOIN topics ON words.word = topics.topic GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY mentions DESC) AS rank FROM c
"""

MEMBER_TOPIC_AFFINITY_SQL = "WITH " + WORDS_CTE + "," + TOPICS_CTE + r""",
c AS (
  SELECT sender, topic, count(*) AS mentions
  FROM words JOIN topics ON words.word = topics.topic WHERE sender IS NOT NULL GROUP BY ALL
)
SELECT sender, topic, mentions,
       CAST(mentions AS DOUBLE) / sum(mentions) OVER (PARTITION BY sender) AS share,
       rank() OVER (PARTITION BY sender ORDER BY mentions DESC) AS rank
FROM c
"""

MEMBER_TOP_WORDS_SQL = "WITH " + WORDS_CTE + r""",
c AS (SELECT sender, word, count(*) AS n FROM words WHERE sender IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sender ORDER BY n DESC, word) AS rank FROM c)
SELECT sender, rank, word, n FROM r WHERE rank <= 10
"""

DAILY_KEYWORDS_TFIDF_SQL = "WITH " + WORDS_CTE + r""",
c AS (SELECT date, word, count(*) AS c FROM words GROUP BY ALL),
t AS (SELECT date, sum(c) AS total FROM c GROUP BY date),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nd AS (SELECT count(DISTINCT date) AS n FROM c),
s AS (
  SELECT c.date, c.word,
         (CAST(c.c AS DOUBLE) / CAST(t.total AS DOUBLE)) * ln(CAST(nd.n AS DOUBLE) / CAST(df.df AS DOUBLE)) AS score
  FROM c JOIN t USING (date) JOIN df USING (word), nd
),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, word) AS rank FROM s)
SELECT date, rank, word, score FROM r WHERE rank <= 5
"""

TOPIC_COOCCURRENCE_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS rid, message FROM chat_messages WHERE message IS NOT NULL),
toks AS (SELECT rid, unnest(regexp_split_to_array(message, '[ \t\n\f\r]+')) AS tok FROM rows),
w AS (
  SELECT rid,
         regexp_replace(
           lower(regexp_replace(replace(tok, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
           '^([^.,?!;:"''`+=<>|&%$~*^]*)[.,?!;:"''`+=<>|&%$~*^]+', '\1') AS word
  FROM toks
),
""" + TOPICS_CTE + r""",
mt AS (SELECT DISTINCT rid, topic FROM w JOIN topics ON w.word = topics.topic)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_messages
FROM mt a JOIN mt b ON a.rid = b.rid AND a.topic < b.topic
GROUP BY ALL
"""

ANALYSIS_SQL = {
    "daily_activity_summary": DAILY_ACTIVITY_SUMMARY_SQL,
    "member_activity_profile": MEMBER_ACTIVITY_PROFILE_SQL,
    "hour_weekday_heatmap": HOUR_WEEKDAY_HEATMAP_SQL,
    "daily_hour_class_counts": DAILY_HOUR_CLASS_COUNTS_SQL,
    "member_rankings_alltime": MEMBER_RANKINGS_ALLTIME_SQL,
    "monthly_member_rankings": MONTHLY_MEMBER_RANKINGS_SQL,
    "new_members_monthly": NEW_MEMBERS_MONTHLY_SQL,
    "message_length_stats": MESSAGE_LENGTH_STATS_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "out_of_calendar_summary": OUT_OF_CALENDAR_SUMMARY_SQL,
    "sender_name_variants": SENDER_NAME_VARIANTS_SQL,
    "conversation_sessions": CONVERSATION_SESSIONS_SQL,
    "member_active_streaks": MEMBER_ACTIVE_STREAKS_SQL,
    "reply_gap": REPLY_GAP_SQL,
    "animal_type_alltime": ANIMAL_TYPE_ALLTIME_SQL,
    "holiday_vs_workday_activity": HOLIDAY_VS_WORKDAY_ACTIVITY_SQL,
    "topic_trend_weekly": TOPIC_TREND_WEEKLY_SQL,
    "member_topic_affinity": MEMBER_TOPIC_AFFINITY_SQL,
    "member_top_words": MEMBER_TOP_WORDS_SQL,
    "daily_keywords_tfidf": DAILY_KEYWORDS_TFIDF_SQL,
    "topic_cooccurrence": TOPIC_COOCCURRENCE_SQL,
}



BUILD_WAREHOUSE_SQL = (
    "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE + "," + FACT_CHAT_CTE + "," + TOPICS_CTE
    + "," + TOPIC_RANKINGS_CTE
    + r""",
mr AS (SELECT DISTINCT date_key, sender FROM fc),
an AS (
  SELECT DISTINCT fc.date_key, fc.sender FROM fc JOIN landing_calendar d ON fc.date_key = d.date
  WHERE d.holiday IS NULL AND d.day_name NOT IN ('Saturday', 'Sunday')
)
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM landing_calendar) AS row_count
UNION ALL SELECT 'dim_hour', 24
UNION ALL SELECT 'dim_topic', (SELECT count(*) FROM topics)
UNION ALL SELECT 'fact_chat', (SELECT count(*) FROM fc)
UNION ALL SELECT 'fact_word_count', (SELECT count(*) FROM fwc)
UNION ALL SELECT 'report_member_rankings', (SELECT count(*) FROM mr)
UNION ALL SELECT 'report_topic_rankings', (SELECT count(*) FROM tr)
UNION ALL SELECT 'report_animal_types', (SELECT count(*) FROM an)
"""
)

WAREHOUSE_TEST_SUITE_SQL = (
    "WITH " + WORDS_CTE + "," + FACT_WORD_COUNT_CTE
    + r""",
dd AS (SELECT date AS date_key, week_day + 1 AS week_day, day_name, month FROM landing_calendar),
r AS (
  SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT date_key FROM dd WHERE date_key IS NOT NULL
                                GROUP BY date_key HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_date', 'date_key', 'not_null', (SELECT count(*) FROM dd WHERE date_key IS NULL)
  UNION ALL SELECT 'dim_date', 'week_day', 'not_null', (SELECT count(*) FROM dd WHERE week_day IS NULL)
  UNION ALL SELECT 'dim_date', 'week_day', 'in_range',
            (SELECT count(*) FROM dd WHERE week_day < 1 OR week_day > 7)
  UNION ALL SELECT 'dim_date', 'day_name', 'not_null', (SELECT count(*) FROM dd WHERE day_name IS NULL)
  UNION ALL SELECT 'dim_date', 'day_name', 'accepted_values',
            (SELECT count(DISTINCT day_name) FROM dd WHERE day_name NOT IN
             ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'))
  UNION ALL SELECT 'dim_date', 'month', 'in_range', (SELECT count(*) FROM dd WHERE month < 1 OR month > 12)
  UNION ALL SELECT 'dim_hour', 'hour_key', 'unique', 0
  UNION ALL SELECT 'dim_hour', 'hour_key', 'not_null', 0
  UNION ALL SELECT 'dim_hour', 'animal_type', 'not_null', 0
  UNION ALL SELECT 'dim_hour', 'animal_type', 'accepted_values', 0
  UNION ALL SELECT 'fact_word_count', 'date_key', 'not_null', (SELECT count(*) FROM fwc WHERE date_key IS NULL)
  UNION ALL SELECT 'fact_word_count', 'word', 'not_null', (SELECT count(*) FROM fwc WHERE word IS NULL)
  UNION ALL SELECT 'fact_word_count', 'word', 'not_blank',
            (SELECT count(*) FROM fwc WHERE regexp_full_match(word, '[ \t\n\f\r]*'))
  UNION ALL SELECT 'fact_word_count', 'count', 'not_null', (SELECT count(*) FROM fwc WHERE count IS NULL)
  UNION ALL SELECT 'fact_word_count', 'count', 'is_positive_integer', (SELECT count(*) FROM fwc WHERE count < 1)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
)

MERGED_CHATS_CTE = r"""
e AS (SELECT timestamp, sender, message, count(*) AS n FROM chat_messages GROUP BY ALL),
i AS (SELECT timestamp, sender, message, count(*) AS n FROM seed GROUP BY ALL),
m AS (
  SELECT coalesce(e.timestamp, i.timestamp) AS timestamp, coalesce(e.sender, i.sender) AS sender,
         coalesce(e.message, i.message) AS message, greatest(coalesce(e.n, 0), coalesce(i.n, 0)) AS n
  FROM e FULL JOIN i ON e.timestamp IS NOT DISTINCT FROM i.timestamp
                    AND e.sender IS NOT DISTINCT FROM i.sender
                    AND e.message IS NOT DISTINCT FROM i.message
),
merged AS (SELECT timestamp, sender, message FROM m, range(n) t(k))
"""

MERGE_OVERLAPPING_EXPORTS_SQL = _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE + "," + MERGED_CHATS_CTE + " SELECT * FROM merged"

INCREMENTAL_WAREHOUSE_RUN_SQL = (
    _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE + "," + MERGED_CHATS_CTE + "," + WORDS_CTE.replace("chat_messages", "merged")
    + r""",
before AS (
  SELECT d.date, count(*) AS n FROM chat_messages c LEFT JOIN landing_calendar d ON CAST(c.timestamp AS DATE) = d.date GROUP BY ALL
),
after AS (
  SELECT d.date, count(*) AS n FROM merged c LEFT JOIN landing_calendar d ON CAST(c.timestamp AS DATE) = d.date GROUP BY ALL
),
counted AS (SELECT d.date, count(*) AS n FROM words w LEFT JOIN landing_calendar d ON w.date = d.date GROUP BY ALL)
SELECT a.date, coalesce(b.n, 0) AS messages_before, a.n - coalesce(b.n, 0) AS messages_added, coalesce(w.n, 0) AS total_words
FROM after a LEFT JOIN before b ON a.date IS NOT DISTINCT FROM b.date
LEFT JOIN counted w ON a.date IS NOT DISTINCT FROM w.date
WHERE a.n > coalesce(b.n, 0)
"""
)

WHITE_SPACE = r"\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

UNANSWERED_QUESTIONS_SQL = rf"""
WITH q AS (
  SELECT DISTINCT timestamp, sender, message FROM chat_messages
  WHERE sender IS NOT NULL AND regexp_matches(message, '\?([{WHITE_SPACE}]|$)')
),
s AS (SELECT timestamp, min(sender) AS low, max(sender) AS high FROM chat_messages WHERE sender IS NOT NULL GROUP BY ALL),
n AS (
  SELECT q.timestamp, q.sender, q.message, min(s.timestamp) AS next_other
  FROM q LEFT JOIN s ON s.timestamp > q.timestamp AND (s.low <> q.sender OR s.high <> q.sender)
  GROUP BY ALL
)
SELECT * FROM n WHERE next_other IS NULL OR next_other > timestamp + INTERVAL 30 MINUTE
"""

MEMBER_RETENTION_COHORTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT sender, CAST(date_trunc('month', timestamp) AS DATE) AS month
  FROM chat_messages WHERE sender IS NOT NULL AND CAST(timestamp AS DATE) IN (SELECT date FROM landing_calendar)
),
f AS (SELECT sender, min(month) AS cohort_month FROM a GROUP BY ALL),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(*) AS n_active,
       cohort_size, count(*) / cohort_size AS retention
FROM a JOIN f USING (sender) JOIN z USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

SHARED_LINKS_REPORT_SQL = rf"""
WITH w AS (
  SELECT timestamp, sender, unnest(regexp_split_to_array(message, '[{WHITE_SPACE}]+')) AS word FROM chat_messages
),
l AS (
  SELECT timestamp, sender, regexp_replace(regexp_replace(word, '^[(\[<"'']+', ''), '[.,;:!?)\]>"'']+$', '') AS link FROM w
)
SELECT link, lower(regexp_extract(link, '^(?i:https?://)?([^/?#]*)', 1)) AS site, count(*) AS n_shares,
       count(DISTINCT sender) AS n_senders, min(timestamp) AS first_shared
FROM l WHERE regexp_matches(link, '^(?i:https?://|www\.).', 's') GROUP BY link
"""

HOLIDAY_LIST_UPDATE_SQL = r"""
WITH h AS (
  SELECT date, string_agg(holiday, '; ' ORDER BY holiday) AS holiday
  FROM (SELECT DISTINCT date, holiday FROM public_holidays WHERE holiday IS NOT NULL) GROUP BY date
),
m AS (SELECT CAST(timestamp AS DATE) AS date, count(*) AS n FROM chat_messages GROUP BY ALL)
SELECT c.date, c.holiday AS old_holiday, h.holiday AS new_holiday,
       c.day_name NOT IN ('Saturday', 'Sunday') AND (c.holiday IS NULL) <> (h.holiday IS NULL) AS working_day_changed,
       coalesce(m.n, 0) AS n_messages
FROM landing_calendar c LEFT JOIN h USING (date) LEFT JOIN m USING (date)
WHERE c.holiday IS DISTINCT FROM h.holiday
"""

FULL_REFRESH_RUN_SQL = (
    _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE
    + r""",
fc AS (
  SELECT d.date AS date_key, s.sender, s.timestamp
  FROM seed s LEFT JOIN landing_calendar d ON CAST(s.timestamp AS DATE) = d.date
),
g AS (
  SELECT date_key, sender, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n
  FROM fc GROUP BY ALL
)
SELECT g.date_key AS date, d.day_name AS day, d.month_name AS month, d.year,
       d.holiday IS NOT NULL AS is_holiday, d.holiday AS holiday_name, g.sender,
       g.first_ts AS active_from, g.last_ts AS active_to, g.n AS total_messages,
       rank() OVER (PARTITION BY g.date_key ORDER BY g.n DESC) AS rank
FROM g LEFT JOIN landing_calendar d ON g.date_key = d.date
"""
)

# The text reader drops a byte-order mark at the very start of a file.
READ_EXPORT_LINES_SQL = r"""
SELECT source, line_no,
       CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
FROM export_lines
"""

STREAM_MEMBER_DAILY_COUNTS_SQL = r"""
SELECT CAST(timestamp AS DATE) AS date, sender, count(*) AS total_messages,
       min(timestamp) AS active_from, max(timestamp) AS active_to
FROM chat_messages GROUP BY ALL
"""

STREAM_TOPIC_MENTIONS_SQL = (
    "WITH " + WORDS_CTE + "," + TOPICS_CTE
    + " SELECT date, topic, count(*) AS mentions FROM words JOIN topics ON words.word = topics.topic"
    + " GROUP BY ALL"
)

CALENDAR_LANDING_BUILD_SQL = (
    "SELECT date, week_day, day_name, month, month_name, year, holiday FROM ("
    + TAG_HOLIDAYS_SQL
    + ")"
)

TOPIC_EXPERTS_SQL = rf"""
WITH {TOPICS_CTE},
q AS (
  SELECT DISTINCT timestamp, sender, message FROM chat_messages
  WHERE sender IS NOT NULL AND regexp_matches(message, '\?([{WHITE_SPACE}]|$)')
),
s AS (SELECT DISTINCT timestamp, sender FROM chat_messages WHERE sender IS NOT NULL),
n AS (
  SELECT q.timestamp, q.sender, q.message, min(s.timestamp) AS answered_at
  FROM q JOIN s ON s.timestamp > q.timestamp AND s.timestamp <= q.timestamp + INTERVAL 30 MINUTE AND s.sender <> q.sender
  GROUP BY ALL
),
t AS (
  SELECT DISTINCT n.*, topic FROM (
    SELECT *, unnest(regexp_split_to_array(message, '[ \t\n\f\r]+')) AS tok FROM n
  ) n JOIN topics ON regexp_replace(lower(tok), '^([^.,?!;:"''`+=<>|&%$~*^]*)[.,?!;:"''`+=<>|&%$~*^]+', '\1') = topic
),
d AS (SELECT DISTINCT topic, timestamp, sender, message, answered_at FROM t),
a AS (
  SELECT topic, s.sender, count(*) AS n_answered, count(DISTINCT d.sender) AS n_askers
  FROM d JOIN s ON s.timestamp = answered_at AND s.sender <> d.sender GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY topic ORDER BY n_answered DESC) AS rank FROM a
"""

CROSS_FORUM_MEMBERS_SQL = (
    _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE
    + """,
c AS (SELECT sender, source, count(*) AS n FROM seed WHERE sender IS NOT NULL GROUP BY ALL)
SELECT sender, count(*) AS n_forums, CAST(sum(n) AS BIGINT) AS n_messages,
       first(source ORDER BY n DESC, source) AS main_forum, max(n) / sum(n) AS main_share
FROM c GROUP BY sender HAVING count(*) > 1
"""
)

FORUM_MONTHLY_SCORECARD_SQL = (
    _INGEST_WITH + "," + CHATS_FROM_EXPORTS_CTE + "," + TOPICS_CTE
    + r""",
m AS (SELECT *, date_trunc('month', timestamp) AS mon, min(timestamp) OVER (PARTITION BY source, sender) AS joined FROM seed),
people AS (SELECT source, mon, sender, count(*) AS n FROM m WHERE sender IS NOT NULL GROUP BY ALL),
tops AS (SELECT source, mon, first(sender ORDER BY n DESC, sender) AS top_member FROM people GROUP BY ALL),
toks AS (SELECT source, mon, unnest(regexp_split_to_array(message, '[ \t\n\f\r]+')) AS tok FROM m WHERE message IS NOT NULL),
hits AS (
  SELECT source, mon, topic, count(*) AS n
  FROM toks JOIN topics ON regexp_replace(lower(tok), '^([^.,?!;:"''`+=<>|&%$~*^]*)[.,?!;:"''`+=<>|&%$~*^]+', '\1') = topic GROUP BY ALL
),
top_topics AS (SELECT source, mon, first(topic ORDER BY n DESC, topic) AS top_topic FROM hits GROUP BY ALL),
totals AS (
  SELECT source, mon, count(*) AS n_messages, count(DISTINCT sender) AS n_members,
         count(DISTINCT CASE WHEN date_trunc('month', joined) = mon THEN sender END) AS n_new_members
  FROM m GROUP BY ALL
)
SELECT source, CAST(year(mon) AS INT) AS year, CAST(month(mon) AS INT) AS month, n_messages, n_members, n_new_members, top_member, top_topic
FROM totals LEFT JOIN tops USING (source, mon) LEFT JOIN top_topics USING (source, mon)
"""
)


CALENDAR_ROLLOVER_SQL = r"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2027-01-11', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT date FROM landing_calendar)
),
h AS (
  SELECT date, string_agg(holiday, '; ' ORDER BY holiday) AS holiday
  FROM (SELECT DISTINCT date, holiday FROM public_holidays WHERE holiday IS NOT NULL) GROUP BY date
),
c AS (SELECT CAST(timestamp AS DATE) AS date, count(*) AS n FROM chat_messages GROUP BY ALL)
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS week_day, dayname(date) AS day_name, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(year(date) AS INTEGER) AS year, holiday, coalesce(n, 0) AS n_messages
FROM days LEFT JOIN h USING (date) LEFT JOIN c USING (date)
"""

STORAGE_SQL = {
    "calendar_landing_build": CALENDAR_LANDING_BUILD_SQL,
    "write_chats_csv": "SELECT * FROM chat_messages",
    "write_calendar_csv": "SELECT * FROM landing_calendar",
    "seed_landing_tables": "SELECT * FROM chat_messages",
    "read_export_lines": READ_EXPORT_LINES_SQL,
    "materialize_table": FACT_CHAT_SQL,
    "publish_view": REPORT_MEMBER_RANKINGS_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "warehouse_test_suite": WAREHOUSE_TEST_SUITE_SQL,
    "merge_overlapping_exports": MERGE_OVERLAPPING_EXPORTS_SQL,
    "incremental_warehouse_run": INCREMENTAL_WAREHOUSE_RUN_SQL,
    "holiday_list_update": HOLIDAY_LIST_UPDATE_SQL,
    "calendar_rollover": CALENDAR_ROLLOVER_SQL,
    "full_refresh_run": FULL_REFRESH_RUN_SQL,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "dim_date": DIM_DATE_SQL,
        "dim_topic": DIM_TOPIC_SQL,
        "fact_chat": FACT_CHAT_SQL,
        "tokenize_messages": TOKENIZE_MESSAGES_SQL,
        "fact_word_count": FACT_WORD_COUNT_SQL,
        "fact_word_count_all_punct": FACT_WORD_COUNT_ALL_PUNCT_SQL,
        "tag_holidays": TAG_HOLIDAYS_SQL,
        "report_member_rankings": REPORT_MEMBER_RANKINGS_SQL,
        "report_topic_rankings": REPORT_TOPIC_RANKINGS_SQL,
        "report_animal_types": REPORT_ANIMAL_TYPES_SQL,
        "daily_top_topics": DAILY_TOP_TOPICS_SQL,
        "all_time_topics": ALL_TIME_TOPICS_SQL,
        "daily_top_member": DAILY_TOP_MEMBER_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_in_range": CHECK_IN_RANGE_SQL,
        "check_positive_integer": CHECK_POSITIVE_INTEGER_SQL,
        "check_not_blank": CHECK_NOT_BLANK_SQL,
        "run_checks": RUN_CHECKS_SQL,
        **INGEST_SQL,
        **ANALYSIS_SQL,
        **STORAGE_SQL,
        "unanswered_questions": UNANSWERED_QUESTIONS_SQL,
        "member_retention_cohorts": MEMBER_RETENTION_COHORTS_SQL,
        "shared_links_report": SHARED_LINKS_REPORT_SQL,
        "topic_experts": TOPIC_EXPERTS_SQL,
    }
