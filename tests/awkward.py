"""Small raw tables full of edge cases. All text is synthetic.

Values are sampled from short lists with a fixed seed to produce duplicate keys, tied timestamps
and combinations of unusual spellings.
"""

from itertools import count, product
from random import Random

from tallylake.codebook import ANSWER_COLUMNS, MODES
from tests.support import day

BLANKS = [None, "", "NA", " NA ", "  "]
NUMBERS = [
    "0",
    "-0",
    "3",
    " 7 ",
    "+12",
    "10",
    "4.5",
    ".5",
    "5.",
    "1e1",
    "51",
    "999",
    "1000",
    "1e6",
]
INVALID_NUMBERS = [
    "NaN",
    "inf",
    "1e999",
    "48,500",
    "1d",
    "0x10",
    "7\n",
    "\t7",
    "٣",
    "1_0",
    "-",
    "e5",
]
ANSWERS = {
    "main_branch": [
        "Professional developer",
        " Professional developer",
        "professional developer",
    ],
    "employment": [
        *[
            "Employed",
            "Employed, whole week",
            "Self-employed",
            "Employed; Self-employed ",
        ]
        * 4,
        "Student; Employed, mornings",
        "Not employed, searching",
        "Employed sometimes",
        "Self-employed, once",
        "Employed\n",
        ";;",
    ],
    "remote_work": [
        *["Home", "Split", "Office"] * 6,
        "Any",
        "Any",
        "home",
        " Home",
        "Torn",
        "It’s odd",
    ],
    "country": [
        *["Valdora", " Valdora "] * 3,
        "valdora",
        "Côte d’Or",
        "Côte d'Or",
        "Unknown",
        "😀",
        "ｚ",
    ],
    "org_size": [
        "Solo",
        "2-9 staff",
        "10,000+ staff",
        "Can’t say",
        "Can't say",
        " Solo",
        "‘big’",
    ],
    "dev_type": [
        "Tester",
        "Tester;Writer",
        " Writer ;;Tester;Writer",
        ";Tester",
        "Not informed",
        "Q’A",
    ],
    "years_code": [
        *NUMBERS,
        *INVALID_NUMBERS[:4],
        "Under 1 year",
        "Over 50 years",
        " Under 1 year",
        "-1",
    ],
    "years_code_pro": [*NUMBERS, "Over 50 years", "99999999999999999999"],
    "converted_comp_yearly": [*NUMBERS, *INVALID_NUMBERS, "1000001", "-250", "1e-320"],
    "job_sat": [*NUMBERS, "4", "7", "7.25", "-1", "NaN"],
    "work_exp": NUMBERS,
    "currency": [
        "EUR\tEuro",
        "USD Dollar",
        "usd Dollar",
        "EUR",
        "EUR\tEuro\n",
        "\t",
        " GBP Pound",
        "X",
        "É",
    ],
    "learn_code": ["Books;Friends", " Books ; ;NA", "books"],
    "language_admired": ["A;B", "x" * 513],
    "ai_agent_external": ["One;Two", "One"],
    "ic_or_pm": ["Lead"],
}
LABELS = {
    "territory": ["Territory", "Nation and Territory", "Nation"],
    "variable": ["Variable", " Variable "],
    "period": ["Year", "Quarter of Territory"],
    "category": ["Activity", None, "variable"],
}
CELL_VALUES = [
    *NUMBERS,
    *NUMBERS,
    "12,5",
    "15",
    "30.1",
    "-",
    " - ",
    "..",
    "...",
    "x",
    " X ",
    "-3",
]


def _generate_responses(rng: Random) -> list[dict]:
    response_ids = [
        *map(str, range(250)),
        "007",
        " 7",
        "+7",
        "-3",
        "7.0",
        "r-1",
        "9223372036854775808",
        *BLANKS,
    ]
    responses = []
    for record_id in rng.sample(range(10_000), 1500):
        response = {
            name: rng.choice([*values, *values, *BLANKS])
            for name, values in ANSWERS.items()
        }
        if rng.random() < 0.05:
            response = dict(rng.sample(sorted(response.items()), rng.randrange(5)))
        else:
            response["open_remarks"] = response["database_have_worked_with"] = (
                f"remark {record_id}"
            )
        vintage = rng.choice([2019, *[2022, 2024, 2025] * 6])
        ingested_at = day(
            365 * (vintage - 2024) + rng.choice([0, 0, 91.99999, 92, 200])
        )
        id_fields = dict(
            record_id=record_id,
            batch_id=rng.randrange(400),
            response_id=rng.choice(response_ids),
        )
        responses.append(
            response | id_fields | {"vintage": vintage, "ingested_at": ingested_at}
        )
    return responses


def _generate_crosswalk() -> list[dict]:
    rules = [
        ("all", "Home", "Remote", "TRUE"),
        ("2022", "Home", "Remote", "no"),
        ("all", "Split", "Hybrid", "true"),
        ("all", "Split", "Hybrid", "true"),
        ("all", "Office", "Onsite", "True"),
        ("2025", "Any", "Flexible", "false"),
        ("all", None, "Not informed", "false"),
        ("2024", "", "Not informed", "false"),
        ("all", "Torn", "Hybrid", "true"),
        ("2024", "Torn", "Onsite", "true"),
        ("2024", "It's odd", "Onsite", "true"),
        ("2024", "NA", "Onsite", "true"),
        ("2019", "Home", "Remote", "true"),
        (None, "Any", "Remote", "true"),
        ("2024", "Any", "remote", "true"),
        ("2022", "Any", "Remote", None),
    ]
    columns = ("vintage_text", "source_label", "arrangement", "in_series")
    return [dict(zip(columns, rule, strict=True)) for rule in rules]


def _generate_batches(rng: Random) -> list[dict]:
    columns = [
        *ANSWER_COLUMNS,
        None,
        "",
        "ag",
        "op_sys_personal use",
        "database_admired",
    ]
    return [
        dict(
            batch_id=batch_id,
            vintage=rng.choice([2022, 2023, 2025]),
            source_file="made-up.csv",
            delivered_at=day(0),
            declared_rows=rng.choice([None, 3, 4]),
            published_rows=rng.choice([None, 10]),
            column_names=rng.choices(columns, k=6),
        )
        for batch_id in range(360, 420)
    ]


def _generate_questions(rng: Random) -> list[dict]:
    names = [
        "remote_work",
        "learn_code",
        "ai_agent_external",
        "language",
        "database",
        "op_sys",
    ]
    names += ["job_sat", "job", "ai", "ag", "response", "two words", None]
    question_texts = [
        None,
        "Where?",
        " Where? ",
        "<b>Select</b> all that apply",
        "CHECK all that apply.",
    ]
    question_texts += [
        "deselect all that apply",
        "Used any of the following?",
        "a <> b &amp;\x0b\n c" * 60,
    ]
    return [
        dict(
            vintage=rng.choice([2021, 2022, 2025, 2025]),
            qname=rng.choice(names),
            question=rng.choice(question_texts),
            qtype=rng.choice(["MC", "MC", "Matrix", None]),
            selector=rng.choice([None, None, "", "", "MAVR", "SAVR"]),
        )
        for _ in range(150)
    ]


def _generate_extracts(
    rng: Random, variables: list[str], periods: list[str], categories: list[str]
) -> list[dict]:
    records = []
    cells = list(product(["1", "11", "52", "90"], variables, periods, categories))
    for extract_id in range(12):
        dimensions = rng.sample(list(LABELS), 4)
        metadata = dict(extract_id=extract_id, fetched_at=day(rng.randrange(3)))
        labels = {
            f"d{slot}n": rng.choice(LABELS[dimension])
            for slot, dimension in enumerate(dimensions, 1)
        }
        if extract_id == 1:
            labels |= {"d1n": "Year", "d2n": "Year"}
        if extract_id != 2:
            records.append(
                metadata
                | labels
                | dict(record_no=0, v=rng.choice(["Figure", "1,5", None]))
            )
        for record_no, cell in enumerate(rng.choices(cells, k=len(cells) // 3), 1):
            codes = dict(zip(LABELS, cell, strict=True))
            position = record_no * (1 + extract_id**2)
            level = "1" if cell[0] == "1" else "3"
            record = dict(record_no=position, nc=level, v=rng.choice(CELL_VALUES))
            for slot, dimension in enumerate(dimensions, 1):
                record |= {
                    f"d{slot}c": codes[dimension],
                    f"d{slot}n": rng.choice(["Name", "NAME", "é", None]),
                }
            if rng.random() < 0.15:
                corrupt_field = rng.choice(["nc", "v", "v", "d1c", "d2c", "d3c", "d4c"])
                record[corrupt_field] = rng.choice(
                    [None, "3", "202205", "2022\n", *INVALID_NUMBERS[:4]]
                )
            records.append(metadata | record)
    return records


def _generate_check_log(rng: Random) -> list[dict]:
    entry_ids = iter(rng.sample(range(10_000), 5_000))
    entries = []
    checks_by_stage = {
        "facts": ["C15.1", "C15.2", "C15.3"],
        "quality": [f"C{n:02d}" for n in range(1, 31) if n != 15],
        "other": ["C01"],
    }
    for _ in range(120):
        stage = rng.choice(["facts", "facts", "quality", "other"])
        run_id = rng.choice(
            [
                "r1",
                " r1 ",
                "r2",
                None,
                "",
                "manual",
                " manual",
                "{{id}}",
                "a}}",
                "manual-3",
            ]
        )
        attempt = dict(
            workspace_id=rng.randrange(12), attempt_id=rng.randrange(9), stage=stage
        )
        check_ids = checks_by_stage[stage]
        start_day = rng.randrange(6)
        if rng.random() < 0.6:
            check_ids = rng.choices(["C01", "C02", "C15", "C15.1", "C99"], k=4)
        for check_id in check_ids:
            is_non_passing = rng.random() < 0.2
            result = dict(
                entry_id=next(entry_ids),
                run_id=run_id,
                check_id=check_id,
                executed_at=day(start_day + rng.randrange(2)),
                layer=rng.choice(["bronze", "silver", "gold", "Gold", None]),
                outcome=(
                    rng.choice(["failed", "review", "FAILED", None])
                    if is_non_passing
                    else "passed"
                ),
                check_class=rng.choice(["real_problem", "defensive_guard"]),
                rule_type=rng.choice([None, "external_figure"]),
            )
            entries += [attempt | result] * rng.choice([1, 1, 2])
    return entries


def _generate_catalog(rng: Random) -> list[dict]:
    comments = [
        None,
        "",
        " ",
        "\n",
        "a | b\nc ",
        "Holds x. Domain: y. Lineage: z.",
        "domain: y Lineage:",
    ]
    column_ids = count()
    return [
        dict(
            column_id=-next(column_ids),
            workspace_id=rng.randrange(3),
            layer=rng.choice(["bronze", "silver", "gold", "Gold", "sandbox"]),
            object_name=rng.choice(["a", "b|c", "d", "e"]),
            object_type="TABLE",
            object_comment=rng.choice([None, None, *comments]),
            ordinal=rng.randrange(3),
            field_name=rng.choice(["f", "g|h"]),
            field_type="string",
            field_comment=rng.choice(comments),
        )
        for _ in range(150)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    quarters = [
        "201104",
        *(
            f"{year}0{quarter}"
            for year in (2021, 2022, 2023)
            for quarter in range(1, 5)
        ),
    ]
    activities = ["47946", "47948", "56624", "56624", "60031", "x1"]
    return {
        "survey_responses": _generate_responses(rng),
        "survey_batches": _generate_batches(rng),
        "survey_questions": _generate_questions(rng),
        "arrangement_crosswalk": _generate_crosswalk(),
        "telework_records": _generate_extracts(
            rng, ["4090", "4091", "12965", "12966"], ["2022"], [*MODES, "7"]
        ),
        "occupation_records": _generate_extracts(rng, ["4090"], quarters, activities),
        "territories": [
            dict(territory_code=code, abbreviation="AB") for code in ("1", "11", "77")
        ],
        "published_totals": [
            dict(category_code=code, persons_k=10.5) for code in (*MODES, "none")
        ],
        "check_log": _generate_check_log(rng),
        "catalog_columns": _generate_catalog(rng),
    }
