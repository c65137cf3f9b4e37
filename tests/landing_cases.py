"""Synthetic landing files covering every kind of validation failure."""

import csv
import io
import json

from tests.support import day

LONG_REMARK = 'say "a,b"\\\r\n😀 ' * 20_000
LABELS = '{"NC": "Level", "V": "Figure"}'

# Each case is (expected verdict, file kind, body, declared metadata).
CASES = [
    (
        "accepted",
        "results",
        '\ufeffresponse_id,country\r\n1," a,""b""\n"\r\n\r\n2,\r\n',
        {},
    ),
    (
        "accepted",
        "results",
        'country,"a.b `c`",response_id\nNA,\\,3\nNA,\\,3',
        {"declared_rows": 2},
    ),
    (
        "accepted",
        "results",
        '\n"response_id",COUNTRY,_file_id,\n4,x"y,"",a\rb\n',
        {"declared_columns": 4},
    ),
    (
        "accepted",
        "results",
        'open_remarks\n"' + LONG_REMARK.replace('"', '""') + '"\n""\n \n',
        {},
    ),
    (
        "accepted",
        "results",
        "response_id,${env:HOME}\n5,é\n",
        {"declared_bytes": 29, "vintage": None},
    ),
    (
        "accepted",
        "results",
        "response_id,job_sat\n",
        {"declared_rows": 0, "vintage": 2022},
    ),
    ("accepted", "questions", "qname,question,type\ncountry,<b>Where</b> to?,MC\n", {}),
    ("accepted", "questions", "sub,qname\ns,age\n", {"vintage": 2025}),
    (
        "accepted",
        "telework",
        f'[{LABELS}, {{"NC": "1", "V": 12, "D1N": "\\u00e9", "MN": ""}}]',
        {},
    ),
    (
        "accepted",
        "occupation",
        f' [{LABELS},\n{{"V": null, "OBS": null, "v": "low"}}, {{}}]\n',
        {},
    ),
    ("missing", "results", None, {"declared_bytes": 5}),
    ("pointer", "elsewhere", "#" * 134, {"declared_bytes": 5}),
    ("wrong_size", "results", "é", {"declared_bytes": 1}),
    ("wrong_columns", "results", "a,A\n1\n", {"declared_columns": 3}),
    ("wrong_columns", "results", "", {"declared_columns": 3}),
    ("twin_columns", "questions", 'é,"É"\n1\n', {}),
    ("malformed", "results", "\ufeff\r\n\n", {}),
    ("malformed", "results", "a,b\n1,2\n3\n", {"declared_rows": 9}),
    ("malformed", "results", "a,b\n1,2,\n", {}),
    ("malformed", "results", 'a,b\n1,"cut\n2,3\n', {}),
    ("wrong_rows", "results", 'a,b\n1,"x\ny"\n', {"declared_rows": 2}),
    ("malformed", "telework", '{"error": "none left"}', {}),
    ("malformed", "telework", f"[{LABELS}]", {}),
    ("malformed", "occupation", f"[{LABELS}, null]", {}),
    ("malformed", "occupation", f"[{LABELS}, 3]", {}),
    ("malformed", "occupation", f'[{LABELS}, {{}}, {{"V": "1', {}),
    ("malformed", "occupation", f"[{LABELS}, {{}}] and more", {}),
    ("malformed", "occupation", f"[{LABELS}, {{'V': '1'}}]", {}),
    ("malformed", "occupation", f'[{LABELS}, {{}}],"x":[]', {}),
    ("malformed", "occupation", f'[{LABELS}, {{}}],"closed":[]}} junk', {}),
    ("malformed", "occupation", f"[{LABELS}, {{}}, {{}}, ]", {}),
    ("malformed", "results", 'a,b\n1,2,"cut', {}),
    ("accepted", "results", "_batch\nown\n", {"vintage": 2023}),
    ("accepted", "results", 'response_id,country\n"6"7,"x""y"z"\n', {}),
    (
        "accepted",
        "telework",
        f'[{LABELS}, {{"V": "}},\\"{{"}}, {{}}, {{"NC": "1", "NEW": "x"}}]',
        {},
    ),
    ("wrong_rows", "occupation", f"[{LABELS}, {{}}]", {"declared_rows": 1}),
    ("no_header", "occupation", '[{"V": " 1,5"}, {}]', {}),
    ("no_header", "occupation", '[{"V": 7}, {}]', {}),
    ("no_nation", "telework", '[{"NC": "1"}, {"NC": "3"}, {}]', {}),
    ("unknown_kind", "Results", "a\n1\n", {}),
]


def landing_files() -> list[dict]:
    return [
        dict(
            file_id=file_id,
            file_path="same/path",
            kind=kind,
            vintage=2024,
            arrived_at=day(0),
            body=body,
        )
        | metadata
        for file_id, (_, kind, body, metadata) in enumerate(CASES)
    ]


def parse_expected_records(file: dict) -> list[dict]:
    """Parse a valid file's records with the standard library's JSON or CSV parser."""
    if file["kind"] in ("telework", "occupation"):
        return json.loads(file["body"], parse_int=str)
    csv.field_size_limit(max(csv.field_size_limit(), len(file["body"])))
    lines = io.StringIO(
        file["body"].removeprefix("\ufeff").replace("a\rb", '"a\rb"'), newline=""
    )
    header, *records = filter(None, csv.reader(lines))
    return [dict(zip(header, record, strict=True)) for record in records]
