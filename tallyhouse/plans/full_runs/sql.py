"""DuckDB reference SQL for the expected results of the end-to-end jobs."""

from collections.abc import Mapping

from tallyhouse.plans.contacts import sql as contacts
from tallyhouse.plans.marks import sql as marks
from tallyhouse.plans.questions import sql as questions
from tallyhouse.plans.text import sql as text
from tallyhouse.plans.weather import sql as weather


def _row_counts_sql(
    label_column: str, count_column: str, queries: Mapping[str, str]
) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_column}, count(*) AS {count_column} FROM ({query})"
        for name, query in queries.items()
    )


OUTPUT_LINE_COUNTS = _row_counts_sql(
    "output_name",
    "n_lines",
    {
        "word_count": text.WORD_COUNTS,
        "char_count": text.CHARACTER_COUNTS,
        "cased_word_count": text.CASED_WORD_COUNTS,
        "small_words": text.SMALL_WORDS,
        "short_words": f"{text.ROUTED_WORDS} WHERE tag = 'Short_Words'",
        "long_words": f"{text.ROUTED_WORDS} WHERE tag = 'Long_Words'",
        "start_with_O": f"{text.ROUTED_WORDS} WHERE tag = 'Start_With'",
        "person_info": contacts.DIRECTORY,
        "student_means": marks.STUDENT_MEANS,
        "maths_students": "FROM student_marks WHERE subject = 'Maths'",
        "merged_marks": """
            FROM student_marks WHERE subject IN ('Maths', 'Physics', 'Chemistry')
            UNION ALL FROM student_marks""",
        "global_mean": marks.OVERALL_MEAN,
    },
)

_WEATHER = f"""
    SELECT {weather.COLUMNS} FROM ({weather.UNIQUE_READINGS}) UNION ALL {weather.JSON_READINGS}"""

TABLE_ROW_COUNTS = _row_counts_sql(
    "table_name",
    "n_rows",
    {
        "top_question": questions.MOST_VIEWED_QUESTION,
        "weather": _WEATHER,
        "weather_copy_1": _WEATHER,
        "weather_copy_2": _WEATHER,
        "weather_union": f"{_WEATHER} UNION ALL {_WEATHER}",
        "weather_with_addresses": "SELECT DISTINCT row_id FROM weather_addresses",
        "people_by_hour": "FROM people_inserts",
        "people_by_age": "FROM people_inserts",
        "people_clustered": "FROM people_inserts",
    },
)
