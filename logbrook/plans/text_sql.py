"""DuckDB statements stating what the text jobs return (view: text_lines)."""

# Words are maximal runs of characters other than space, tab, LF, CR, FF, VT.
WORDS_SQL = r"""
SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f\x0B]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY word"

WORD_COUNT_AS_VALUE_TOTAL_SQL = f"SELECT word AS value, count(*) AS total FROM ({WORDS_SQL}) GROUP BY word"

TOP_3_WORDS_SQL = f"{WORD_COUNT_SQL} ORDER BY count DESC, word LIMIT 3"

NONBLANK_LINES_SQL = r"""
SELECT value FROM text_lines WHERE regexp_matches(value, '[^ \t\n\r\f\x0B]')
"""

TOKENS_SQL = WORDS_SQL

WORD_COUNT_WITHOUT_SYMBOLS_SQL = f"""
SELECT word, count(*) AS count FROM ({WORDS_SQL})
WHERE word NOT IN (',', '.', '!', '#', '$', '%') GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM ({WORDS_SQL}) GROUP BY word
"""

WORD_CELLS_SQL = f"""
SELECT encode(word) AS row_key, 'info' AS family, 'count' AS qualifier, encode(CAST(count(*) AS VARCHAR)) AS value
FROM ({WORDS_SQL}) GROUP BY word
"""

DECODED_WORD_CELLS_SQL = f"""
SELECT word AS row_key, 'info' AS family, 'count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM ({WORDS_SQL}) GROUP BY word
"""
