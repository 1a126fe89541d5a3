"""DuckDB reference SQL for the contact queries."""

_ITEMS = """(
    SELECT name, 'email' AS kind, email AS contact FROM contact_emails
    UNION ALL
    SELECT name, 'phone', phone FROM contact_phones)"""


def _contact_list_sql(kind: str) -> str:
    quoted_contact = "coalesce('''' || contact || '''', 'None')"
    contact_list = f"string_agg({quoted_contact}, ', ' ORDER BY contact NULLS FIRST) FILTER (kind = '{kind}')"
    return f"'[' || coalesce({contact_list}, '') || ']'"


_ENTRY_COLUMNS = f"""
    count(*) FILTER (kind = 'email') AS n_emails,
    count(*) FILTER (kind = 'phone') AS n_phones,
    coalesce(name, 'None') || ' : ' || {_contact_list_sql("email")} || ' - ' || {_contact_list_sql("phone")} AS line"""

DIRECTORY = f"SELECT name, {_ENTRY_COLUMNS} FROM {_ITEMS} GROUP BY name"

DIRECTORY_PAGES = f"""
    SELECT name, page_no, {_ENTRY_COLUMNS}
    FROM (SELECT *, (row_number() OVER (PARTITION BY name ORDER BY kind, contact NULLS FIRST) + 99)
                    // 100 AS page_no
          FROM {_ITEMS})
    GROUP BY name, page_no"""

PROFILE_ENTRIES = f"""
    WITH entries AS (
        SELECT name, kind || 's' AS list_name, contact FROM {_ITEMS}
        UNION ALL BY NAME
        SELECT student AS name, 'marks' AS list_name, subject, mark FROM student_marks),
    numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY name, list_name
            ORDER BY contact NULLS FIRST, subject NULLS FIRST, mark NULLS FIRST) - 1 AS position
        FROM entries)
    SELECT name, position // 100 + 1 AS page_no, list_name, (position % 100 + 1)::INT AS entry_no,
           (count(*) OVER (PARTITION BY name, list_name, position // 100))::INT AS n_entries,
           contact, subject, mark
    FROM numbered"""

REACHABILITY = f"""
    SELECT name,
           count(*) FILTER (kind = 'email') AS n_emails,
           count(*) FILTER (kind = 'phone') AS n_phones,
           count(*) FILTER (kind IS NULL) AS n_mark_rows,
           coalesce(avg(mark), 0) AS mean_mark,
           coalesce(bool_or(contact <> ''), false) AS reachable
    FROM (FROM {_ITEMS} UNION ALL BY NAME SELECT student AS name, mark FROM student_marks)
    GROUP BY name"""

LINKED_GROUPS = f"""
    WITH RECURSIVE
    items AS (FROM {_ITEMS} WHERE name IS NOT NULL),
    spokes AS (
        SELECT name AS a, min(name) OVER (PARTITION BY kind, contact) AS b
        FROM items WHERE contact <> ''),
    links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached AS (
        SELECT DISTINCT name, name AS origin FROM items
        WHERE name NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = name WHERE b > origin)
    SELECT name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
    FROM (SELECT name, min(origin) AS group_name FROM reached GROUP BY name)"""
