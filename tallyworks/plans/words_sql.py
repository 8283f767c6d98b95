"""DuckDB statements of what the word jobs compute, used to test them (k = 10, or 3 per file)."""

# Tokens of every line: split on single spaces, trailing empties dropped, an
# all-space line has none, an empty line has one empty token.
TOKENS = """
WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines
)
SELECT file_name, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS token
FROM split
"""

WORD_COUNTS = f"""
SELECT token AS word, CAST(count(*) AS BIGINT) AS total FROM ({TOKENS}) GROUP BY token
"""

TOP_WORDS = f"""
SELECT CAST(count(*) AS BIGINT) AS total, token AS word FROM ({TOKENS})
GROUP BY token ORDER BY total DESC, word LIMIT 10
"""

WORD_RANKING_TSV = f"""
SELECT word || chr(9) || CAST(total AS VARCHAR) AS value FROM ({TOP_WORDS})
"""

TOP_WORDS_PER_FILE = f"""
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, total FROM (
    SELECT file_name, token AS word, CAST(count(*) AS BIGINT) AS total,
        row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, token) AS rank
    FROM ({TOKENS}) GROUP BY file_name, token
) WHERE rank <= 3
"""

WORD_DOCUMENT_FREQUENCY = f"""
SELECT token AS word, CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS total
FROM ({TOKENS}) GROUP BY token
"""

WORD_RELEVANCE = f"""
WITH counted AS (SELECT file_name, token AS word, count(*) AS total FROM ({TOKENS}) WHERE token <> '' GROUP BY file_name, token),
spread AS (SELECT word, count(*) AS files FROM counted GROUP BY word)
SELECT file_name, word, CAST(total AS BIGINT) AS total, CAST(files AS BIGINT) AS files,
    total / sum(total) OVER (PARTITION BY file_name) * ln((SELECT count(DISTINCT file_name) FROM counted) / files) AS relevance
FROM counted JOIN spread USING (word)
"""
