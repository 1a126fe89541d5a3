"""DuckDB reference SQL for the expected results of the question queries."""

_URL = "'https://questions.example/questions/' || id AS url"

MOST_VIEWED_QUESTION = f"""
    SELECT {_URL}, view_count
    FROM questions
    WHERE contains(tags, 'cloud-tarvek')
    QUALIFY row_number() OVER (ORDER BY view_count DESC NULLS LAST, id) = 1"""

TAG_SEARCH_MATCHES = f"""
    SELECT search_text, id, {_URL}, view_count
    FROM questions
    JOIN (VALUES ('cloud-tarvek'), ('row_key'), ('100%'), ('l''ombrel')) AS searches(search_text)
    ON contains(tags, search_text)"""

POPULAR_QUESTIONS = """
    SELECT unnest(['named', 'positional']) AS binding, id, tags, view_count
    FROM questions
    WHERE contains(tags, 'l''ombrel') AND view_count >= 100"""

MOST_VIEWED_PER_TAG = f"""
    SELECT tag, row_number() OVER by_views::INT AS place, id, {_URL}, view_count
    FROM (SELECT DISTINCT unnest(string_split(tags, '|')) AS tag, id, view_count FROM questions)
    WHERE tag <> ''
    WINDOW by_views AS (PARTITION BY tag ORDER BY view_count DESC NULLS LAST, id)
    QUALIFY place <= 10"""
