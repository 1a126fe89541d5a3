"""Small raw input datasets that cover edge cases.

All names, addresses, numbers and corrupted lines are synthetic test data.
"""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans.datasets import SCHEMAS
from tallyhouse.schemas import as_struct
from tests.helpers import at

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

LINES = [
    "\ufeffOpening line with a byte order mark",
    "",
    "   ",
    "\tOne ONE one, o'clock well-known snake_case 42",
    "\tOne ONE one, o'clock well-known snake_case 42",
    "Öl öl café cafe\u0301 x² Straße",
    "𐐀𐐁𐐂𐐃𐐄 𐐨𐐩𐐪𐐫𐐬𐐭 ゼゴツ 🌧 Ωμέγα",
    'a "quoted" back\\slash\u2028goes on\x85and on\x00to the end ',
    "outstanding " + "o" * 3000,
    "alone",
    "echo echo echo",
    "...",
]

WHOLE_FILES = [
    "\ufeffmarked\n",
    "",
    "\n",
    "\r",
    "one\r\ntwo\rthree\n",
    "no final line end",
    "no final line end",
    "two returns\r\r",
    "\nstarts empty\n\n",
    "return before a pair\r\r\n",
    "separator\u2028inside\n\u2028",
]

EMAILS = [
    ("Ada", "ada@mail.example"),
    ("Ada", "ada@mail.example"),
    ("Ada", None),
    ("Ada", "Zed@mail.example"),
    ("ada ", ""),
    ("O'Neil", "shared@mail.example"),
    ("Émile", "shared@mail.example"),
    ("𐐀", "\uffff"),
    ("𐐀", "𐐀"),
    ("\uffff", "𐐀"),
    (None, "shared@mail.example"),
    (None, "ada@mail.example"),
    ("None", "555-0100"),
    ("two\nlines", "a\r@mail.example"),
    ("", ""),
    *((f"link {n * 7 % 31:02}", f"chain{n // 2}@mail.example") for n in range(30)),
]

PHONES = [
    ("Ada", "555-0100"),
    ("Émile", "555-0101"),
    ("Bo", "555-0101"),
    ("Only phone", None),
    ("Blank phone", ""),
    (None, None),
    *((f"link {n * 7 % 31:02}", f"555-02{(n + 1) // 2:02}") for n in range(30)),
]

MARKS = [
    *(("Ada", subject, 70) for subject in ("Maths", "Physics", "Chemistry", "Biology")),
    ("Ada", "Maths", 70),
    ("Ada", "Maths", 9),
    ("Ada", "Maths", 100),
    ("Ada", None, None),
    ("Bo", "maths", -5),
    ("Bo", "Maths ", 120),
    ("Unmarked", "Physics", None),
    (None, "Maths", 99),
    (None, None, None),
    ("", "", 0),
    ('two\nlines, "quoted"', "Maths", 1),
    *(("Extreme", "Art", mark) for mark in (LARGEST, LARGEST, SMALLEST, 7, SMALLEST)),
    *((f"Tied {n}", "Physics", 80) for n in range(12)),
]

READINGS = [
    (1, 2024, 2, 29, 50.0, 30.5, True, False),
    (1, 2024, 2, 29, 51.099998474121094, None, None, None),
    (1, 2024, 2, 29, None, None, False, True),
    (1, 2024, 2, 28, 9999.9, -150.0, False, False),
    (1, 2023, 2, 29, 40.0, 20.0, True, True),
    (1, 2024, 13, 1, 40.0, 45.0, False, False),
    (None, 2024, 3, 5, 40.0, 20.0, False, False),
    (2, 1, 1, 1, math.nan, 1e-300, False, False),
    (2, 9999, 12, 31, math.inf, -math.inf, False, False),
    (2, 1582, 10, 10, 150.0, -0.0, False, False),
    (SMALLEST, LARGEST, 2**32 + 1, SMALLEST, 1e300, 5.0, False, False),
    (3, 2024, 2**32 + 1, 2**32 + 1, 10.0, 5.0, False, False),
    (None,) * 8,
    (None,) * 8,
]

SENT_AT = [
    at("2024-07-01 00:00Z"),
    at("2024-06-30 23:59:59.999999Z"),
    at("2024-07-01 00:00Z"),
]

ADDRESSES = [
    None,
    (None, None, None),
    ([], "", 0),
    ([None], 'Upper "Town", East', SMALLEST),
    (["192.0.2.1", "", None, "192.0.2.1", "not|an ip"], "Nørd\n\\", LARGEST),
    (["192.0.2.1"], "nørd", 1),
    (["null"], "null", 2),
]

JSON_LINES = {
    "clean.json": [
        '{"station_number":"1","year":"2024","month":"1","day":"2","max_temperature":50.0}',
        '{"station_number":"1","year":"2024","month":"1","day":"2","max_temperature":50.0}',
        ' {"day": 3, "month": 1, "year": 2024, "station_number": 1, "max_temperature": "41"} ',
        '{"station_number":2,"year":2024,"month":13,"day":-1,"rain":"true","snow":false}',
        '{"station_number":9223372036854775807,"min_temperature":-1.5e2,"snow":null}',
        '{"Year":"not checked","note":"a } and a ]","inner":{"year":"ignored"},"_seal":[1]}',
        "{}",
        "",
    ],
    "blank.json": ["", "   "],
    "broken.json": [
        '{"station_number":1,"year":2024,"month":1,"day":4}',
        '{"station_number":1,"year":20',
        '{"year":2024}{"year":2024}',
        '{"year":2024},{"year":2024}',
        '{"year":2024} trailing',
        '{"year":2024}]',
        '{}],"items":[{},{"year":2024}',
        '[{"year":2024}]',
        "{'year':2024}",
        '{"year":2024,}',
        '{"year":2024.5}',
        '{"year":9223372036854775808}',
        '{"year":" 2024"}',
        '{"year":""}',
        '{"year":true}',
        '{"max_temperature":"57.2F"}',
        '{"max_temperature":"NaN"}',
        '{"max_temperature":{"value":1}}',
        '{"rain":1}',
        '{"rain":"yes"}',
        "null",
        "42",
        '""',
        "\t",
    ],
}

HEADER = "station_number,year,month,day,max_temperature,min_temperature,rain,snow"
CSV_LINES = [
    HEADER,
    "1,2024,1,2,50.04,,false,false",
    "1,2024,1,2,50.04,,false,false",
    '"1","2024","1","3","41.099998474121094","","TRUE","False"',
    "",
    "  ",
    HEADER,
    ",,,,,,,",
    "-9223372036854775808,2024,1,5,-.5,1.,true,true",
    "9223372036854775808,2024,1,5,1,1,true,true",
    "1,2024,1,5,57.2F,,false,false",
    "1,2024,1,5,57.2d,,false,false",
    "1,2024,1,5,NaN,,false,false",
    "1,2024,1,7.5,50,,false,false",
    "1, 2024,1,5,50,,false,false",
    "1,2024,1,5,50,,false,false ",
    "1,2024,1,5,50,,false,false\u2028",
    "1,2024,1,5,50,,y,false",
    '"1,2024",1,5,50,,false,false',
    '1",2024,1,5,50,,false,false',
    "1,2024,1,5,50,,false",
    "1,2024,1,5,50,,false,false,",
    "1,2024,1,5,50,,false,false" + "," * 30_000,
    "#1,2024,1,5,50,,false,false",
]

RECEIVED_AT = [
    "2024-03-30 22:59:59.999999Z",
    "2024-03-30 23:00Z",
    "2024-03-31 00:00Z",
    "2024-03-31 00:59:59.999999Z",
    "2024-03-31 01:00Z",
    "2024-03-31 08:30Z",
    "2024-03-31 09:00Z",
    "2024-07-01 00:00Z",
    "2024-10-26 00:00Z",
    "2024-10-26 09:15Z",
    "2024-10-26 20:59Z",
    "2024-10-26 23:30Z",
    "2024-10-27 00:00Z",
    "2024-10-27 01:30Z",
    "2024-10-27 02:00Z",
    "2024-11-03 04:10Z",
    "2024-11-03 05:10Z",
    "2025-01-01 00:10Z",
]
ENTERED_AT = [
    None,
    "1969-12-31 23:30Z",
    "2024-03-30 22:00Z",
    "2024-03-31 00:00Z",
    "2030-01-01 00:00Z",
]
NAMES = ["Ada", "O'Neil", "", None, "two\nlines"]
AGES = [
    30,
    None,
    -1,
    0,
    9,
    10,
    35,
    50,
    99,
    100,
    150,
    2023,
    2024,
    -7975,
    -7976,
    LARGEST,
    SMALLEST,
]
BIRTH_DATES = [
    *("1994-04-01", "0001-01-01", "9999-12-31", "1582-10-10", "2024-02-29", None),
    *(
        "2023-02-29",
        "0000-01-01",
        "1994-4-1",
        "1994",
        "1994-04-01 00:00",
        "1994-04-01\n",
        "",
    ),
]
CLIENT_TIMES = [
    *(
        "2024-03-31 02:30:00",
        " 2024-03-31T02:30:00.5Z ",
        "2024-03-10 02:30:00.123456-05:30",
    ),
    *(
        "2024-03-31 02:30:00+18:00",
        "2024-03-31 02:30:00+18:01",
        "2024-03-31 02:30:00-00:00",
    ),
    *(
        "2024-03-31 02:30:00.1234567",
        "2024-03-31 02:30",
        "2024-03-31 24:00:00",
        "2024-03-31",
    ),
    *(
        "2024-02-30 00:00:00",
        "2024-03-31 23:59:60",
        "2024-03-31 02:30:00 UTC",
        "now",
        "",
        None,
    ),
    *("2024-03-31 02:30:00+0100", "\t2024-03-31 02:30:00", "2024-03-31 02:30:00."),
]


def write_edge_case_inputs(output_dir: Path) -> str:
    inserts = [
        (index - 3, index - 5, _pick(SENT_AT, index), *reading)
        for index, reading in enumerate(READINGS)
    ]
    nested_rows = [
        (n, *reading, _pick(ADDRESSES, n)) for n, reading in enumerate(READINGS)
    ]
    people = [_make_person(index) for index in range(90)]
    json_lines = [(name, line) for name, lines in JSON_LINES.items() for line in lines]
    text_lines = [
        ("wordless" if line in ("", "...") else "a/b c.txt", line) for line in LINES
    ]
    tags = [
        None,
        "",
        "|",
        "cloud-tarvek",
        "x-cloud-tarvek-y|Cloud-Tarvek",
        "a|a| a||l'ombrel",
    ]
    tags += ["row_key|100%", "rowXkey|1000", "a"]
    views = [None, 100, 99, LARGEST, -1]
    return write_inputs(
        output_dir,
        {
            "text_lines": _add_row_numbers(text_lines),
            "text_files": [
                (index - 3, content) for index, content in enumerate(WHOLE_FILES)
            ],
            "documents": [(1, None), (2, "One\nmore café"), (3, "One\nmore café")],
            "contact_emails": EMAILS,
            "contact_phones": PHONES,
            "student_marks": MARKS,
            "weather_inserts": inserts + inserts[:5],
            "weather_addresses": nested_rows + nested_rows[:5],
            "weather_json_lines": _add_row_numbers(json_lines),
            "weather_csv_lines": _add_row_numbers(
                [("archive.csv", line) for line in CSV_LINES]
            ),
            "people_inserts": people + people[:20],
            "questions": [(n - 5, _pick(tags, n), _pick(views, n)) for n in range(90)],
        },
    )


def write_inputs(output_dir: Path, inputs: dict[str, list[tuple]]) -> str:
    """Write each raw dataset as Parquet. Datasets missing from `inputs` are written empty."""
    for name, schema in SCHEMAS.items():
        row_type = pa.struct(to_arrow_schema(as_struct(schema)))
        batch = pa.RecordBatch.from_struct_array(
            pa.array(inputs.get(name, []), row_type)
        )
        pq.write_table(pa.Table.from_batches([batch]), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_person(index: int) -> tuple:
    entered_at = _pick(ENTERED_AT, index + index // 5)
    return (
        *(_pick(choices, index) for choices in (NAMES, AGES, BIRTH_DATES)),
        entered_at and at(entered_at),
        _pick(CLIENT_TIMES, index),
        at(_pick(RECEIVED_AT, index)),
    )


def _pick(choices: list, index: int):
    return choices[index % len(choices)]


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(index, *row) for index, row in enumerate(rows)]
