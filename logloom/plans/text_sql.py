"""SQL statements (DuckDB dialect) stating what the word-count queries return."""

WORD_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

TOKENIZE_LINES_SQL = f"""
WITH t AS (SELECT path, line_no, {WORD_TOKENS} AS f FROM text_lines)
SELECT path, line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word FROM t
"""

WORD_COUNT_FILES_SQL = f"""
WITH t AS (SELECT unnest({WORD_TOKENS}) AS word FROM text_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

WORD_COUNT_RANKED_SQL = f"""
WITH c AS ({WORD_COUNT_FILES_SQL})
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM c
"""

TEXT_WINDOW_COUNTS_10S_SQL = f"""
WITH t AS (SELECT to_timestamp(floor(epoch(received_at) / 10) * 10) AS window_start, unnest({WORD_TOKENS}) AS word
           FROM text_lines)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM t GROUP BY window_start, word
"""

TEXT_BATCH_COUNTS_5S_SQL = f"""
WITH t AS (SELECT to_timestamp(floor(epoch(received_at) / 5) * 5) AS batch_start, unnest({WORD_TOKENS}) AS word
           FROM text_lines)
SELECT batch_start, word, count(*) AS count FROM t GROUP BY batch_start, word
"""

HOT_WORDS_SQL = f"""
WITH c AS ({TEXT_WINDOW_COUNTS_10S_SQL}),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def _topic_tokens() -> str:
    return WORD_TOKENS.replace("value", "v")


def _topic_interval_counts(seconds: int) -> str:
    return f"""
WITH m AS (SELECT decode(value) AS v, "timestamp" AS t FROM topic_records WHERE topic = 'words' AND value IS NOT NULL),
w AS (SELECT to_timestamp(floor(epoch(t) / {seconds}) * {seconds}) AS batch_start, unnest({_topic_tokens()}) AS word FROM m)
SELECT batch_start, word, count(*) AS count FROM w GROUP BY batch_start, word
"""


TOPIC_WORD_COUNTS_5S_SQL = _topic_interval_counts(5)
TOPIC_WORD_COUNTS_3S_SQL = _topic_interval_counts(3)

TOPIC_TOKEN_COUNTS_3S_SQL = f"""
WITH m AS (SELECT decode(value) AS v, "timestamp" AS t FROM topic_records WHERE topic = 'words' AND value IS NOT NULL)
SELECT to_timestamp(floor(epoch(t) / 3) * 3) AS batch_start, CAST(sum(len({_topic_tokens()})) AS BIGINT) AS tokens
FROM m GROUP BY 1
"""

TEXT_INDEX_SQL = f"""
WITH t AS (SELECT * FROM ({TOKENIZE_LINES_SQL}) WHERE word <> ''),
e AS (SELECT word, path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines FROM t GROUP BY word, path)
SELECT *, occurrences * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM e
"""
