"""DuckDB reference SQL for the expected results of the text queries."""


def tokenize_sql(text_col: str) -> str:
    """Build a SQL expression that tokenizes a text column into a list of words."""
    return rf"regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}_]+')"


_WORDS = f"""(
    SELECT line_id, file_name, unnest(found) AS word, generate_subscripts(found, 1)::INT AS word_no
    FROM (SELECT *, {tokenize_sql("line")} AS found FROM text_lines))"""

_ROUTED_WORDS = f"""(
    SELECT *, if(length(word) <= 5, 'Short_Words', 'Long_Words') AS tag FROM {_WORDS}
    UNION ALL
    SELECT *, 'Start_With' FROM {_WORDS} WHERE starts_with(lower(word), 'o'))"""

WORD_COUNTS = f"SELECT lower(word) AS word, count(*) AS n FROM {_WORDS} GROUP BY 1"

CASED_WORD_COUNTS = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY 1"

CHARACTER_COUNTS = f"""
    SELECT ch, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(word), '.')) AS ch FROM {_WORDS})
    GROUP BY 1"""

SMALL_WORDS = f"SELECT word FROM {_WORDS} WHERE length(word) BETWEEN 2 AND 5"

ROUTED_WORDS = f"SELECT tag, word FROM {_ROUTED_WORDS}"

NUMBERED_ROUTED_WORDS = f"SELECT line_id, word_no, tag, word FROM {_ROUTED_WORDS}"

ROUTED_WORD_COUNTS = (
    f"SELECT tag, word, count(*) AS n FROM {_ROUTED_WORDS} GROUP BY 1, 2"
)

LINE_LENGTHS = "SELECT length(line) AS line_length FROM text_lines"

NON_EMPTY_LINES = "SELECT line FROM text_lines WHERE line <> ''"

UPLOADED_LINES = r"""
    SELECT unnest(regexp_split_to_array(
        regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
    FROM text_files
    WHERE content <> ''"""

LINE_DESCRIPTIONS = f"""
    SELECT line_id, length(line) AS line_length, coalesce(n_words, 0) AS n_words, longest_word
    FROM text_lines LEFT JOIN (
        SELECT line_id, count(*) AS n_words,
               first(word ORDER BY length(word) DESC, word_no) AS longest_word
        FROM {_WORDS} GROUP BY 1) USING (line_id)
    WHERE line <> ''"""

TOP_WORDS_PER_FILE = f"""
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word)::INT AS place, word, n
    FROM (SELECT file_name, lower(word) AS word, count(*) AS n FROM {_WORDS} GROUP BY 1, 2)
    QUALIFY place <= 10"""

VOCABULARY_COMPARISON = f"""
    SELECT word, count(*) FILTER (in_lines) AS n_in_lines,
           count(*) FILTER (NOT in_lines) AS n_in_documents
    FROM (SELECT word, true AS in_lines FROM {_WORDS}
          UNION ALL
          SELECT unnest({tokenize_sql("text")}), false FROM documents)
    GROUP BY 1"""

WORD_RANKS = f"""
    WITH RECURSIVE
    pairs AS (
        SELECT lower(word) AS a, lower(lead(word) OVER (PARTITION BY line_id ORDER BY word_no)) AS b
        FROM {_WORDS}),
    edges AS MATERIALIZED (
        SELECT a, b FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
    scores AS (
        SELECT 0 AS iteration, a AS word, count(*) AS n_neighbours, 1::DOUBLE AS score
        FROM edges GROUP BY a
        UNION ALL
        SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(score / n_neighbours)
        FROM scores JOIN edges ON a = word
        WHERE iteration < 10
        GROUP BY iteration, b)
    SELECT word, n_neighbours, score FROM scores WHERE iteration = 10"""
