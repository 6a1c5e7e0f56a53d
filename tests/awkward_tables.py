"""Small input tables covering nulls, duplicates, ties and boundary values.

All data is synthetic, including the deliberately corrupted records.
"""

import json
import random
from datetime import datetime, timedelta

from cohortlake.reports.run_log import TASKS
from tests.support import make_source_tables

CITIES = [
    *["Alba"] * 6,
    *[
        "alba",
        " Alba ",
        "Al \t ba",
        "Caf\u00e9",
        "Cafe\u0301",
        "CAF\u00c9",
        "\uff21",
        "\U0001f33f",
    ],
    *["Chicago Park", "chicago park", "", "  ", None],
]
STATES = ["x", "x", "x", "y", "ca", "CA", "", None]
COUNTRIES = ["us", "us", "co", "", None]
IDS = [*[7] * 20, *range(-2, 38), 2**63 - 1, -(2**63), None, None]
GROUP_IDS = [*[3] * 8, *range(-1, 14), 2**63 - 1, None, None]
TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        "\\",
        "\\N",
        "null",
        '\\"',
        "#x",
    ],
    *[
        "line\nfeed",
        "\n",
        "\r",
        "a\r\nb",
        "\ttab",
        "\U0001f33f",
        "%s {0}",
        'long \\"\n,' * 4000,
    ],
]
JOIN_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2017, 12, 31, 23, 59, 59, 999999),
    datetime(2018, 1, 1),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2020, 2, 29),
    datetime(2020, 3, 9, 2, 30),
    datetime(2020, 3, 9, 2, 30, 0, 1),
    *(
        datetime(year, month, 5)
        for year in (2020, 2021, 2022)
        for month in (1, 4, 8, 12)
    ),
    datetime(2023, 1, 1),
]
ID_TEXTS = [
    "7",
    "7",
    "007",
    "-1",
    "9223372036854775807",
    "9223372036854775808",
    " 7",
    "1.0",
    "x",
]
TIME_TEXTS = [
    *[
        "2019-03-10 02:30:00",
        "2016-02-29 23:59:59",
        "2022-03-12 02:30:00",
        "1969-12-31 23:59:59",
    ],
    *[
        "2019-02-29 00:00:00",
        "2019-01-01",
        "2019-01-01T00:00:00",
        "2019-01-01 25:00:00",
        "soon",
    ],
]
MALFORMED_JSON = [
    *[
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"member_id": 1}, {}]',
        '{"member_id": 1',
    ],
    *[
        '{"member_id": 1} x',
        '{"member_id": 1}{}',
        '{"member_id": 1},{}',
        '{"member_id": 1}]',
    ],
    *["{'member_id': 1}", '{"member_id": 01}', "gateway busy"],
]
SCORE_RECORDS = [
    "007,1,1,1,2020-02-29,2020-02-29,TRUE,",
    '"-2147483648",2020-01-01,2147483648,9223372036854775808,,2022-03-13 02:30:00,false,""',
    "+1,,,.5e-3",
    "",
]

# Daylight saving time began this night in New York: clocks skipped from 02:00 to 03:00.
DAYLIGHT_SAVING_EVE = datetime(2022, 3, 12, 22)


def generate_edge_case_tables(seed=1):
    choice = random.Random(seed).choice
    return {
        "members": _with_duplicates([_make_membership(choice) for _ in range(700)]),
        "interest_groups": _with_duplicates([_make_group(choice) for _ in range(30)]),
        "member_feed": _with_duplicates([_make_message(choice, i) for i in range(300)]),
        "task_runs": _with_duplicates(_make_attempts(choice)),
        "stored_files": _make_file_listing(choice),
        **_make_source_tables(choice),
    }


def _with_duplicates(rows):
    return rows + rows[::7] + rows[:1] * 30


def _make_place(choice):
    return {
        "city": choice(CITIES),
        "state": choice(STATES),
        "country": choice(COUNTRIES),
    }


def _make_membership(choice):
    return {
        "member_id": choice(IDS),
        "group_id": choice(GROUP_IDS),
        "member_name": choice(TEXTS[:-1]),
        "bio": choice(TEXTS),
        **_make_place(choice),
        "lat": choice([None, 0.1 + 0.2, -1e-300, float("inf"), float("-inf")]),
        "lon": choice([None, 179.99]),
        "joined": choice(JOIN_TIMES),
        "visited": choice(JOIN_TIMES[:3]),
        "member_status": choice(["active", "left", "", None]),
        "delivery_no": choice([-1, 2, 3, 10]),
    }


def _make_group(choice):
    return {
        "group_id": choice(GROUP_IDS[4:]),
        "group_name": choice(TEXTS),
        "category": choice(["books", "pets", "Pets", "", None]),
        **_make_place(choice),
        "join_mode": choice(["open", None]),
        "rating": choice([None, 4.5]),
        "topics": choice(
            [None, [], [None], ["a", "a", None, "b"], ["A", ""], ["c", "a"]]
        ),
        "organizer": choice(
            [None, {"name": None, "verified": None}, {"name": "", "verified": True}]
        ),
        "description": choice(TEXTS),
        "created": choice(JOIN_TIMES),
    }


def _make_member_json(choice):
    if choice(range(6)) == 0:
        return choice(MALFORMED_JSON)
    fields = {
        "member_id": choice([*IDS, *ID_TEXTS, 1.5, True, [7], {"id": 7}, 99, 100]),
        "group_id": choice(GROUP_IDS),
        choice(["city"] * 5 + ["City"]): choice(
            [*CITIES, 11, False, {"z": 1, "a": [2.5]}]
        ),
        "state": choice([*STATES, 11, 2.0]),
        "country": choice([*COUNTRIES, 57]),
        "joined": choice([*TIME_TEXTS, *TIME_TEXTS[:4], None, 2019]),
        "geo": choice(
            [None, {"lat": 1.5, "lon": -3}, {"lat": "1.5", "lon": True}, {"lat": 1e-7}]
        ),
        "profile": choice(
            [None, "none", {"name": choice(TEXTS), "visits": choice([1, "12", 2**31])}]
        ),
    }
    sampled_fields = {key: value for key, value in fields.items() if choice(range(10))}
    json_options = {
        "ensure_ascii": choice([True, False]),
        "separators": (choice([", ", ",\r"]), ": "),
    }
    return choice(["", " "]) + json.dumps(sampled_fields, **json_options)


def _make_message(choice, message_id):
    offset = timedelta(minutes=15 * choice(range(24)), microseconds=choice([0, 1, -1]))
    payload = _make_member_json(choice) if choice(range(20)) else None
    return {
        "message_id": message_id,
        "sent_at": DAYLIGHT_SAVING_EVE + offset,
        "payload": payload,
    }


def _make_attempts(choice):
    rows = []
    for _ in range(70):
        slot = choice([*range(24), *range(90, 600, 37)])
        started_at = DAYLIGHT_SAVING_EVE + timedelta(
            minutes=15 * slot, seconds=choice([0, 0, 0, 1, -1])
        )
        dag_run = {
            "dag_id": choice(["hot", "hot", "Hot", "%s"]),
            "execution_date": started_at,
        }
        outcomes = choice(
            [["success"], ["failed"], ["success", "failed", "FAILED", "running", None]]
        )
        for task in [*TASKS, "unknown"][: choice([2, 8, 10])]:
            rows.append(
                {
                    "attempt_id": len(rows),
                    **dag_run,
                    "task_id": task,
                    "outcome": choice(outcomes),
                }
                | _make_attempt_details(choice, started_at)
            )
    return rows


def _make_attempt_details(choice, started_at):
    response = {
        "status": choice([True, False, "false", 0, None]),
        "message": choice([*TEXTS[:-1], 5]),
    }
    context = {
        "tags": choice([{"opId": "op-1"}, {"opid": "op-2"}, {"opId": 3}, "none"])
    }
    return {
        "try_number": choice([1, 1, 2, 3]),
        "started_at": choice([None, started_at]),
        "ended_at": choice(
            [None, *(started_at + timedelta(seconds=s) for s in (-0.5, 900.9, 901))]
        ),
        "log_url": choice([None, "", "https://scheduler.example/log?a=%s&b=<1>"]),
        "notebook": choice([None, "/jobs/load"]),
        "context_json": choice([None, json.dumps(context), json.dumps(context)[:-1]]),
        "response_json": choice(
            [None, choice(MALFORMED_JSON), *[json.dumps(response)] * 3]
        ),
    }


def _make_file_listing(choice):
    raw_filenames = [
        "a.csv",
        "A.1.csv",
        "b",
        ".keep",
        ".b.csv",
        "\u00d1.csv",
        "\u00f1.json",
        "s/a",
    ]
    table_filenames = [
        *(f"part-{i}.parquet" for i in range(5)),
        *[
            "part-.parquet",
            "y=1/z=2/part-0.parquet",
            "part-old/data.parquet",
            "PART-0.parquet",
        ],
        *["part-0.parquet.tmp", ".part-0.parquet.crc", "part-0_parquet", "_SUCCESS"],
    ]
    paths = [
        "raw/top.csv",
        "Raw/s/a.csv",
        "silver/s/part-0.parquet",
        "part-0.parquet",
        "raw/s/",
    ]
    for schema, names in (
        ("s", raw_filenames),
        ("S", raw_filenames[2:4]),
        ("t", raw_filenames[::2]),
    ):
        paths += [f"raw/{schema}/{name}" for name in names]
    for table_dir in (
        "bronze/s/members",
        "bronze/t/members",
        "bronze/u/groups",
        "gold/s/a",
    ):
        paths += [f"{table_dir}/{name}" for name in table_filenames]
    for table_dir in ("s/a", "s/b", "s/c", "s/members", "t/a", "t/b", "u/a", "S/a"):
        paths += [
            f"silver/{table_dir}/{name}" for name in table_filenames[choice(range(7)) :]
        ]
    modified_times = [
        DAYLIGHT_SAVING_EVE + timedelta(seconds=s) for s in (0, 0, 0, 21599.5, 21600)
    ]
    return [
        {
            "file_path": path,
            "size_bytes": choice([0, 5, 2**40]),
            "modified_at": choice(modified_times),
            "write_no": choice([None, 1, 2, 2]),
        }
        for path in paths
    ]


def _make_csv_record(choice, values):
    def format_field(value):
        if value is None:
            return ""
        if not set(value) & set(',"\n') and choice(range(4)):
            return value
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    fields = [format_field(value) for value in values]
    variants = [
        *[fields] * 9,
        fields[:2],
        fields[:-1],
        [*fields, "extra"],
        [""],
        ["  "],
        ["\t"],
    ]
    return ",".join(choice(variants))


def _make_source_tables(choice):
    texts = [*TEXTS, "B\rC"]
    cities = [*CITIES, "B\rC"]
    single_line_texts = [text for text in texts if "\n" not in (text or "")]
    ids = [*ID_TEXTS, "1", "2", "3", None]
    times = [*TIME_TEXTS, None]

    def make_csv_file(dataset, name, num_records, **columns):
        records = [
            _make_csv_record(choice, map(choice, columns.values()))
            for _ in range(num_records)
        ]
        wide_records = [record + ",surplus" * 21_000 for record in records[:1]]
        return (
            dataset,
            name,
            "csv",
            ",".join(columns),
            records + records[:3] + wide_records,
        )

    place_columns = {"city": cities, "state": STATES, "country": COUNTRIES}
    text_columns = {"category.name": texts, "description": texts}
    return make_source_tables(
        make_csv_file(
            "a/x",
            "members.csv",
            200,
            bio=single_line_texts,
            joined=times,
            member_id=ids,
            **place_columns,
        ),
        make_csv_file(
            "b/x",
            "members.csv",
            60,
            member_id=ids,
            group_id=ids,
            city=["01"],
            state=["02"],
        ),
        make_csv_file("Odd name/*", "members.csv", 0, member_id=ids),
        ("c/x", "members.csv", "csv", None, []),
        make_csv_file(
            "a/x",
            "groups.csv",
            120,
            group_id=ids,
            created=times,
            city=cities,
            **text_columns,
        ),
        make_csv_file("a/x", "members.old.csv", 3, member_id=ids),
        ("a/x", "scores.csv", "csv", "n,N,big,real,day,time,flag,none", SCORE_RECORDS),
        ("a/x", "notes.xml", "xml", None, ["<a>", "", "</a>"]),
        (
            "d/x",
            "members.json",
            "json",
            None,
            [_make_member_json(choice) for _ in range(200)],
        ),
    )
