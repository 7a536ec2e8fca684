"""DuckDB SQL equivalents of the word frequency queries."""

_TRIMMED_SPLIT = """
CASE WHEN regexp_full_match(line, ' +') THEN [] ELSE string_split(rtrim(line, ' '), ' ') END"""
_WORDS = "(SELECT file_id, unnest(string_split(line, ' ')) AS word FROM text_lines)"
_TRIMMED_WORDS = f"(SELECT unnest({_TRIMMED_SPLIT}) AS word FROM text_lines)"

WORDS_PER_LINE = f"""
SELECT file_id, line_no, len(string_split(line, ' '))::INT AS n_words,
       len({_TRIMMED_SPLIT})::INT AS n_words_trimmed
FROM text_lines"""

WORD_POSITIONS = """
SELECT file_id, line_no, (generate_subscripts(words, 1) - 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT *, string_split(line, ' ') AS words FROM text_lines)"""

WORD_COUNTS = f"SELECT word, count(*) AS occurrences FROM {_WORDS} GROUP BY word"

TRIMMED_WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM {_TRIMMED_WORDS} GROUP BY word"
)

LOWERCASE_WORD_COUNTS = f"""
SELECT lower(word) AS word, count(*) AS occurrences, count(DISTINCT word) AS n_spellings
FROM {_WORDS} GROUP BY lower(word)"""

TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS place, *
FROM ({WORD_COUNTS}) QUALIFY place <= 10"""

TOP_WORDS_PER_FILE = f"""
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences
FROM (SELECT file_id, lower(word) AS word FROM {_WORDS})
GROUP BY file_id, word QUALIFY place <= 10"""

WORD_REPORT = f"""
SELECT variant, row_number() OVER (PARTITION BY variant ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences
FROM (SELECT 'all' AS variant, word FROM {_WORDS}
      UNION ALL SELECT 'all_folded', lower(word) FROM {_WORDS}
      UNION ALL SELECT 'trimmed', word FROM {_TRIMMED_WORDS}
      UNION ALL SELECT 'trimmed_folded', lower(word) FROM {_TRIMMED_WORDS})
GROUP BY variant, word QUALIFY place <= CASE variant WHEN 'trimmed' THEN 20 ELSE 10 END"""
