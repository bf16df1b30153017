"""A small dataset of edge-case rows. All values, including the malformed ones, are synthetic.

Ids are sparse, huge or negative, a third of the rows are skewed to one restaurant, and values are
sampled from short lists to produce many ties and duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta

from platemark.schemas import FIELDS, SERVICE_FIELDS
from tests.support import csv_text

IDS = ["7"] * 6 + ["007", "7 ", "8", "9", "10", "11", "12", "é", "Z", "😀", "13", "14"]
TEXTS = [
    "Dust",
    "dust",
    "Dust ",
    'Sign "missing", front',
    "Two\r\nlines",
    "Blank\n\nline\\",
    "\ttab",
    "Mice",
    "Flies",
    "No violation recorded",
    "long " * 5000,
    "",
    None,
]
FLAGS = ["Critical"] * 4 + [
    "Not Critical",
    "critical",
    "Critical ",
    "Not Applicable",
    None,
]
GRADES = ["A", "A", "B", "C", "a", "P", "N/A", "A" + " " * 20, "", None]
NAMES = [
    "COOK'S 5TH",
    "cook's 5th",
    "cooks 5th",
    "ocok's 5th",
    " Inn ",
    "in",
    "ni",
    "n",
    "  ",
]
NAMES += [
    "ÉTOILE d'or",
    "étoile d'or😀",
    "ДВОРИК",
    "A食堂b",
    "unknown",
    "NAN",
    "null",
    None,
]
DATES = [
    "2023-03-04",
    "04/03/2023",
    "03-04-2023",
    "25/03/2023",
    "25-3-2023",
    "2024-2-29",
]
DATES += [
    "2023-03-04T00:00:00.000",
    "1900-01-01",
    "2023-02-29",
    "31/02/2023",
    "00/00/0000",
]
DATES += [
    " 2023-03-04",
    "2023-03-04\n",
    "2023/03/04",
    "3/4-2023",
    "23-03-04",
    "soon",
    "NA",
    None,
]
SCORES = [
    "0",
    "12",
    "12.9",
    " 14 ",
    "+7",
    ".5",
    "5.",
    "1e1",
    "-3",
    "-0.5",
    "2147483647",
]
SCORES += [
    "2147483648",
    "-1e400",
    "1e400",
    "12d",
    "0x1F",
    "inf",
    "١٢",
    "\t3",
    "NaN",
    "",
    None,
]
RAW_VALUES = {
    "restaurant_id": IDS,
    "name": NAMES,
    "borough": ["North", "NORTH", "east side", "0", "None", None],
    "zipcode": [
        "10001",
        "10001.0",
        "07030",
        "10.01",
        "00000",
        "00000.0",
        ".0",
        "",
        None,
    ],
    "category": [
        "grill",
        "Grill",
        "tea/cake",
        "Grill ",
        "NONE",
        "nAn",
        "General",
        "",
        None,
    ],
    "inspection_date": DATES,
    "score": SCORES,
    "grade": GRADES,
    "violation_description": TEXTS,
    "critical_flag": FLAGS,
}

# Falls in the hour skipped by daylight saving time in much of North America.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250_000)


def tables():
    rng = random.Random(11)
    restaurants, locations, facts = _generate_star(rng)
    return {
        "raw_inspections": _generate_raw_rows(rng),
        "landed_files": _generate_files(rng),
        "api_pages": _generate_pages(rng),
        "api_records": [
            (key, *_generate_record(rng).values()) for key in _generate_keys(rng, 150)
        ],
        "dim_restaurant": restaurants,
        "dim_location": locations,
        "fact_inspection": facts,
        "draft_restaurant": _corrupt_rows(rng, restaurants),
        "draft_location": _corrupt_rows(rng, locations)
        + [(70, "West", "1"), (71, "West", "1")],
        "draft_fact": _corrupt_rows(rng, facts),
        "removal_requests": [
            (1, DST_GAP_TIMESTAMP, *targets)
            for targets in [
                ("8", None),
                ("8", None),
                ("9", 3),
                (None, None),
                ("14", 99),
            ]
        ],
    }


def _generate_keys(rng, count):
    return rng.sample(range(-(2**61), 2**61), count)


def _generate_record(rng, **overrides):
    return {name: rng.choice(RAW_VALUES[name]) for name in FIELDS} | overrides


def _generate_raw_rows(rng):
    pool = [_generate_record(rng) for _ in range(400)]
    batches = {
        batch_id: rng.choices(pool, k=120) for batch_id in (-2, 3, 4, 10, 11, 2**40)
    }
    valid_date = {"inspection_date": "2022-01-01"}
    batches[3].append(_generate_record(rng, restaurant_id="N/A", **valid_date))
    batches[4].append(
        _generate_record(
            rng, restaurant_id=None, grade="x" * 11, inspection_date="soon"
        )
    )
    batches[10].append(_generate_record(rng, name="é" * 255 + "  ", **valid_date))
    batches[11].append(
        _generate_record(rng, name="é" * 256, grade="x" * 11, **valid_date)
    )
    batches[12] = [_generate_record(rng, inspection_date=None)]
    batches[2**40] += [
        _generate_record(
            rng,
            restaurant_id=f"p{(step + end) * 7 % 20}",
            name=f"site {step}",
            zipcode="5",
        )
        for step in range(12)
        for end in (0, 1)
    ]
    rows = [
        record
        | {
            "batch_id": batch_id,
            "landed_at": DST_GAP_TIMESTAMP + timedelta(0, batch_id % 7 + i),
        }
        for batch_id, records in batches.items()
        for i, record in enumerate(records)
    ]
    return [
        row | {"row_id": key} for row, key in zip(rows, _generate_keys(rng, len(rows)))
    ]


def _generate_files(rng):
    pool = [list(_generate_record(rng).values()) for _ in range(60)]

    def make_csv(line_ending="\r\n"):
        return csv_text(rng.choices(pool, k=12), line_ending)

    ragged_rows = (
        '8,Short\n   \r\n""\r\n"NULL",,,,,,,,,\n9,"x",,,,2020-01-01,3,"N/A",last,"end"'
    )
    contents = [
        (1, make_csv()),
        (1, "\n\r\n" + make_csv("\n") + "\n\n"),
        (1, make_csv() + ragged_rows),
        (2, csv_text([])),
        (2, ""),
        (3, make_csv()),
        (3, make_csv() + "1,2,3,4,5,6,7,8,9,10,\r\n"),
        (5, make_csv() + ",No Id,,,,2020-01-01\r\n"),
        (5, make_csv()),
        (4, make_csv().rstrip()),
        (4, csv_text([]).replace("\r\n", ",extra\r\n")),
    ]
    keyed_files = zip(_generate_keys(rng, len(contents)), contents)
    return [
        (key, batch_id, DST_GAP_TIMESTAMP, "raw/same.csv", body)
        for key, (batch_id, body) in keyed_files
    ]


def _generate_pages(rng):
    def make_page(size=3):
        records = [
            dict(zip(SERVICE_FIELDS, _generate_record(rng).values()))
            for _ in range(size)
        ]
        return 200, json.dumps(
            [*records, {"camis": "7", "DBA": "x", "geo": {"dba": "y"}}]
        )

    runs = {
        1: [
            (503, "{}"),
            make_page(),
            make_page(60),
            make_page(60),
            (200, " [ ] "),
            make_page(),
        ],
        2: [make_page(), make_page(), make_page(1), (None, None), make_page()],
        3: [make_page(), (200, '{"error": "slow down"}'), make_page()],
        4: [make_page(), make_page(), (200, make_page()[1][:-9]), make_page()],
        5: [make_page(), make_page(), (200, make_page()[1] + " junk"), make_page()],
        6: [make_page(), make_page(), (200, '[{"camis": "7"}, null]'), make_page()],
        7: [make_page(), make_page(), (429, make_page()[1]), make_page()],
        8: [(200, "[]")],
    }
    # The first two requests of each run are for the same page.
    requests = [
        (
            run_id,
            max(i - 1, 0) * 10**10,
            60,
            DST_GAP_TIMESTAMP + timedelta(run_id // 2),
            *response,
        )
        for run_id, responses in runs.items()
        for i, response in enumerate(responses)
    ]
    return [
        (key, *request)
        for key, request in zip(sorted(_generate_keys(rng, len(requests))), requests)
    ]


def _generate_star(rng):
    names = [
        "Inn",
        "Inn",
        "Inn ",
        "Nan",
        "Nan",
        "Unknown",
        "Étoile",
        "Étoile",
        "Inn",
        "",
        "Spot",
    ]
    categories = ["Grill", "Grill", None, "", "Tea/Cake"]
    ids = [key for key in dict.fromkeys(IDS) if key not in ("13", "14")]
    restaurants = [(key, name, rng.choice(categories)) for key, name in zip(ids, names)]
    restaurants.append(("without facts", "Inn", "Grill"))
    locations = [
        (1, "North", "10001"),
        (3, "North", None),
        (4, "North", None),
        (-5, "", "1"),
    ]
    locations += [(2**40, "0", "00000"), (6, "north", "10001")]

    dates = [date(2022, 12, 26) + timedelta(rng.randrange(500)) for _ in range(14)]
    dates += [date(1900, 1, 1), date(2023, 12, 31), date(2024, 1, 1), date(2023, 1, 1)]
    facts = []
    for key in _generate_keys(rng, 900):
        restaurant_id = rng.choice(IDS)
        score = (
            None
            if restaurant_id == "Z"
            else rng.choice([0, 1, 2, 13, -4, 2**31 - 1, None])
        )
        location_id = rng.choice([1, 1, 1, 3, 4, -5, 2**40, 99])
        details = map(rng.choice, (GRADES, TEXTS, FLAGS))
        facts.append(
            (key, restaurant_id, location_id, rng.choice(dates), score, *details)
        )
    return restaurants, locations, facts


def _corrupt_rows(rng, rows):
    """Return the rows plus some duplicates and variants with a null or an altered string."""
    corrupted = rows + rng.choices(rows, k=len(rows) // 3)
    for row in rng.choices(rows, k=len(rows) // 2):
        col_idx = rng.randrange(len(row))
        replacements = (
            ["x" * 300, "😀" * 10 + " " * 300, "other"]
            if isinstance(row[col_idx], str)
            else []
        )
        variant = (
            *row[:col_idx],
            rng.choice([None, *replacements]),
            *row[col_idx + 1 :],
        )
        corrupted += [variant] * rng.choice([1, 2])
    return corrupted
