"""DuckDB reference SQL for the expected results of the marks queries."""

_SUBJECTS = """(
    FROM (VALUES (0, 'Maths'), (1, 'Physics'), (2, 'Chemistry'), (3, 'Biology'))
    AS listed(subject_index, subject))"""

_MEAN_COLUMNS = "count(mark) AS n_marks, coalesce(avg(mark), 0) AS mean_mark"

OVERALL_MEAN = f"SELECT {_MEAN_COLUMNS} FROM student_marks"

STUDENT_MEANS = f"SELECT student, {_MEAN_COLUMNS} FROM student_marks GROUP BY student"

MEANS_BY_SCOPE = f"""
    SELECT 'all' AS scope, NULL::VARCHAR AS group_key, {_MEAN_COLUMNS} FROM student_marks
    UNION ALL SELECT 'subject', subject, {_MEAN_COLUMNS} FROM student_marks GROUP BY subject
    UNION ALL SELECT 'student', student, {_MEAN_COLUMNS} FROM student_marks GROUP BY student"""

STUDENT_TOTALS = """
    SELECT student, coalesce(sum(mark), 0)::BIGINT AS total FROM student_marks GROUP BY student"""

FORMATTED_MARKS = """
    SELECT student, count(*) AS n_pairs,
           string_agg(coalesce(subject, 'None') || '=' || coalesce(mark::VARCHAR, 'None'), ';'
                      ORDER BY subject NULLS FIRST, mark NULLS FIRST) AS pairs
    FROM student_marks
    GROUP BY student"""

MARKS_BY_OUTPUT = f"""
    SELECT subject_index AS output_index, student, subject, mark
    FROM student_marks LEFT JOIN {_SUBJECTS} USING (subject)"""

SUBJECT_SUMMARY = f"""
    SELECT subject_index, listed.subject, count(marks.subject) AS n_rows,
           coalesce(avg(mark), 0) AS mean_mark
    FROM {_SUBJECTS} AS listed LEFT JOIN student_marks AS marks ON marks.subject = listed.subject
    GROUP BY 1, 2"""

TOP_STUDENTS = f"""
    SELECT subject,
           row_number() OVER (PARTITION BY subject ORDER BY mean_mark DESC, student)::INT AS place,
           student, mean_mark, subject_mean
    FROM (SELECT subject, student, avg(mark) AS mean_mark FROM student_marks GROUP BY 1, 2)
    JOIN (SELECT subject, avg(mark) AS subject_mean FROM student_marks GROUP BY 1) USING (subject)
    JOIN {_SUBJECTS} USING (subject)
    WHERE student IS NOT NULL AND mean_mark IS NOT NULL
    QUALIFY place <= 10"""
