"""A small synthetic dataset of edge cases: ties, boundary timestamps, hot keys and malformed text."""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import HEADER, make_contact, make_csv_file, make_csv_line
from tillgate import statuses, zones
from tillgate.schemas import FIELDS

# Daylight saving time starts in New York on this date: results must not depend on the session time zone.
BASE_TIMESTAMP = datetime(2024, 3, 10)

FILE_NAMES = [
    *[f"7_{n}.csv" for n in (1, 2, 3, 5, 9, 10, 11, 12, 16383, 16385, 99999)],
    *[
        "7_007.csv",
        "7_1.csv.bak",
        "7_4.CSV",
        "a_b_2.csv",
        "a_b_7.csv",
        "plain.csv",
        "8_1 (1)+x.csv",
        "8_%41.csv",
    ],
    *[
        "8_[1].csv",
        "é_1.csv",
        "\U0001f600_1.csv",
        "～_1.csv",
        "7 _1.csv",
        "9_1.csv",
        f"9_{'9' * 18}.csv",
    ],
    *["9_" + "é" * 94 + ".csv", "sub/7_1.csv"],
    *[
        "_3.csv",
        ".7_1.csv",
        "sub/_x.csv",
        "_metadata_1.csv",
        "7_1.csv/part-00000.csv",
        "sub",
        "7:1.csv",
        "7_6.gz",
    ],
]
STATUSES = [
    *statuses.UNFINISHED * 3,
    statuses.COMPLETE,
    statuses.FAILED,
    statuses.PENDING,
    "RECEIVED ",
    "processed",
]

EMAILS = {
    "7": [
        " b@shop.example ",
        "b@shop.example",
        "B@shop.example",
        "é+x@shop.example",
        "@",
        "a@b\nBcc: c@d",
        "",
        None,
    ],
    "7 ": ["no address"],
    None: ["nobody@shop.example"],
}
TEXT_FIELD_VALUES = {
    "client_id": ["1", "1", "1", "2", "3", "4", "5", "6", "10", " ", ""],
    "card_id": ["1", "1", "1", "1", "1", "1", "2", "3", " ", ""],
    "use_chip": ["Chip", "Swipe", "Online", "chip ", " SWIPE", "tap", "", None],
    "merchant_id": ["7", "7", "7", "7", "7", "8", "9", "7 ", "a_b", "", None],
    "merchant_city": [
        "Town",
        'Port "Big", East',
        "ONLINE",
        "online",
        "Åby",
        "back\\slash",
        " ",
        None,
    ],
    "merchant_state": ["QA", "QB", " qa", "Vélmark", " ", "", None, None],
    "mcc": ["5000", "5000", "0742", "742", "5000.0", "6000", "", None],
    "errors": [
        *[None] * 12,
        "Insufficient Balance",
        "Bad PIN, bad pin ,,Insufficient Balance",
        " , ",
        "",
        "x" * 6000,
    ],
}
EDGE_CASE_IDS = [
    None,
    "007",
    " 7 ",
    "+7",
    "-7",
    " ",
    "",
    "TX-1",
    "1.0",
    "\t7",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_DATES = [
    *[
        None,
        "2024-01-01",
        "2024-01-01T10:00:00",
        " 2024-01-01 10:00:00.25 ",
        "2024-01-01 10:00:00\n",
    ],
    *[
        "2024-02-30 09:15:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
        "２０２４-01-01 10:00:00",
    ],
]
EDGE_CASE_AMOUNTS = [
    *[
        None,
        "",
        "$",
        "n/a",
        "$1,234.50",
        " $-1,234 ",
        "12,30",
        "€5",
        "$-5.00",
        "-$5",
        "$+-5",
        "$-0.00",
        "$0",
    ],
    *[" $5.5\t", "$$5", ".5", "5.", "1e3", "NaN", "Infinity", "-Infinity"],
]
ZIP_CODES = [
    "12345",
    "12345",
    "54321",
    "1234",
    "12345-6789",
    "１２３４５",
    "12345\n",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw_rows = _generate_raw_transactions(rng)
    return {
        "raw_transactions": raw_rows,
        "resent_transactions": _generate_resent_transactions(rng, raw_rows),
        "stored_transactions": _generate_stored_transactions(rng),
        "input_files": [
            {"file_id": name, "arrived_at": BASE_TIMESTAMP}
            for name in [*FILE_NAMES[1:], "7_50.csv", "6_1.csv"]
        ],
        "landing_objects": _generate_landing_objects(rng),
        "bucket_objects": _generate_bucket_objects(rng),
        "job_info": _generate_jobs(rng),
        "job_events": _generate_events(rng),
        "merchant_info": _generate_merchants(),
        "merchant_contacts": [
            make_contact(merchant, email)
            for merchant, emails in EMAILS.items()
            for email in emails
        ],
        "mcc_codes": [
            {"mcc_code": code, "description": text}
            for code, text in [("5000", "Shops"), ("0742", None)]
        ],
        "fraud_labels": [
            {"id": n, "is_fraud": rng.random() < 0.2} for n in range(-5, 700, 2)
        ],
    }


def _random_boundary_timestamp(rng: Random) -> datetime:
    """Return a timestamp on or near one of the time boundaries used by the jobs."""
    offset_seconds = rng.randint(-5, 7) * 1800 + rng.choice([0, 0, 0, 120, -120])
    return BASE_TIMESTAMP + timedelta(
        seconds=offset_seconds, microseconds=rng.choice([0, 0, 0, 0, 1, -1])
    )


def _random_fields(rng: Random, edge_case_rate: float) -> dict:
    def pick_value(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    return {name: rng.choice(values) for name, values in TEXT_FIELD_VALUES.items()} | {
        "id": pick_value(str(rng.randint(1, 9000)), EDGE_CASE_IDS),
        "date": pick_value(
            f"{_random_boundary_timestamp(rng) - timedelta(rng.choice([0, 7, 8, 30, 31])):%Y-%m-%d %H:%M:%S}",
            EDGE_CASE_DATES,
        ),
        "amount": pick_value(f"${rng.randint(1, 9)}.00", EDGE_CASE_AMOUNTS),
        "client_id": pick_value("1", [None, " "]),
        "card_id": pick_value("1", [None, " "]),
        "zip": rng.choice([*ZIP_CODES, "12345.0", "12345.0.0", ".5"]),
    }


def _make_file_version(
    file_id: str, arrived_at: datetime, rows: list[dict]
) -> list[dict]:
    return [
        row | {"file_id": file_id, "arrived_at": arrived_at, "line_no": n}
        for n, row in enumerate(rows, start=1)
    ]


def _generate_raw_transactions(rng: Random) -> list[dict]:
    edge_case_rates = [0.0, 0.05, 0.3]
    files = [
        [_random_fields(rng, edge_case_rates[n % 3]) for _ in range(rng.randint(1, 30))]
        for n in range(len(FILE_NAMES) - 7)
    ]
    base = [
        _random_fields(rng, 0.0) | {"date": text} for text in EDGE_CASE_DATES[-4:] * 5
    ]
    swapped = [
        row | {"use_chip": row["merchant_id"], "merchant_id": row["use_chip"]}
        for row in base
    ]
    files += [
        base,
        base[::-1],
        base + base[:1],
        base[:17],
        base[:16],
        base[1:] + [_random_fields(rng, 0.0)],
        swapped,
    ]
    return [
        row
        for name, rows in zip(FILE_NAMES, files, strict=True)
        for row in _make_file_version(
            name,
            BASE_TIMESTAMP + timedelta(hours=rng.choice([0, 0, 2.5, 6, 24, 300])),
            rows,
        )
    ]


def _generate_resent_transactions(rng: Random, raw_rows: list[dict]) -> list[dict]:
    resent = []
    for name in [*FILE_NAMES[:9], "7_50.csv"]:
        for hours in rng.sample([-1, 0, 6, 400], rng.randint(1, 3)):
            sampled = [
                row for row in raw_rows if row["file_id"] == name and rng.random() < 0.8
            ]
            edited = [
                row | {rng.choice(FIELDS[1:]): None} if rng.random() < 0.2 else row
                for row in sampled
            ]
            resent += _make_file_version(
                name,
                BASE_TIMESTAMP + timedelta(hours=hours),
                [*edited, _random_fields(rng, 0.4), *sampled[:1]],
            )
    rng.shuffle(resent)
    return resent


def _generate_stored_transactions(rng: Random) -> list[dict]:
    amounts = [5.0] * 9 + [
        1.0,
        2.0,
        3.0,
        4.0,
        6.5,
        7.25,
        9.0,
        0.0,
        -3.0,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [
        {name: rng.choice(values) for name, values in TEXT_FIELD_VALUES.items()}
        | {
            "id": rng.choice(
                [None, *rng.sample(range(900), 2), rng.randint(-(2**40), 2**40)]
            ),
            "date": _random_boundary_timestamp(rng)
            - timedelta(rng.choice([0, 0, 0, 0, 27, 60, 93, 127, 153, 180, 210])),
            "amount": rng.choice(amounts) if n % 60 else rng.choice([250.0, 1e6, 1e18]),
            "zip": rng.choice(ZIP_CODES),
            "reject_reason": "-",
        }
        for n in range(900)
    ]
    chain = [
        rows[0] | {"client_id": f"c{(n + 1) // 2 * 7 % 41}", "card_id": f"k{n // 2}"}
        for n in range(60)
    ]
    return rows + chain + rng.choices(rows, k=60)


def _generate_landing_objects(rng: Random) -> list[dict]:
    def generate_lines(edge_case_rate: float) -> list[str]:
        return [
            make_csv_line(**_random_fields(rng, edge_case_rate)).replace("\n", "")
            for _ in range(rng.randint(1, 12))
        ]

    quoted_header = ",".join(f'"{name.upper()}"' for name in FIELDS)
    bodies = {
        name: make_csv_file(*generate_lines(n % 3 / 10))
        for n, name in enumerate(FILE_NAMES)
    } | {
        "7_20.csv": "",
        "7_21.csv": HEADER,
        "7_22.csv": "\ufeff\r\n\n"
        + "\r\n\r\n".join(
            [quoted_header, *generate_lines(0), "1,2", make_csv_line() + ",x,", '"",""']
        ),
        "7_23.csv": make_csv_file(*generate_lines(0)).replace("id,date", "date,id", 1),
        "7_24.csv": make_csv_file(*generate_lines(0)).replace(",", ";"),
        "7_25.csv": make_csv_file(*generate_lines(0)).replace("errors", "errors,", 1),
        "7_26.csv": make_csv_file(*generate_lines(0)).replace("errors", "id", 1),
        "7_27.csv": "\ufeff\n\r\n",
        "_7_1.csv": make_csv_file(*generate_lines(0)),
        ".7_1.csv": make_csv_file(*generate_lines(0)),
        "7_a:b.csv.gz": make_csv_file(*generate_lines(0)),
        "../7_1.csv": make_csv_file(*generate_lines(0)),
        "7_" + "\U0001f600" * 94 + ".csv": make_csv_file(*generate_lines(0)),
        "drop/": "",
        "drop/deep/7_1.csv": make_csv_file(*generate_lines(0)),
        "7_" + "1" * 95 + ".csv": make_csv_file(*generate_lines(0)),
    }
    objects = {f"rawFiles/{name}": body for name, body in bodies.items()} | {
        "rawFiles/": "",
        "other/7_1.csv": HEADER,
    }
    return [
        {
            "object_key": key,
            "modified_at": _random_boundary_timestamp(rng),
            "size_bytes": len(body.encode()),
            "body": body,
        }
        for key, body in objects.items()
    ]


def _generate_bucket_objects(rng: Random) -> list[dict]:
    suffixes = [
        "a.csv",
        "b.csv",
        ".csv",
        "c.CSV",
        "_SUCCESS",
        ".a.csv.crc",
        "_temporary/a.csv",
        "",
    ]
    keys = [
        f"{zone}{name}/{suffix}"
        for zone in zones.OUTPUTS
        for name in FILE_NAMES
        for suffix in suffixes
    ]
    keys += [
        f"processedFiles/{name}"
        for name in [*FILE_NAMES, "", "stray.csv", "drop/", "drop/stray.csv"]
    ]
    keys += [f"reportPdfs/{name.removesuffix('.csv')}.pdf" for name in FILE_NAMES]
    return [
        {
            "object_key": key,
            "modified_at": BASE_TIMESTAMP + timedelta(rng.randrange(2)),
            "size_bytes": rng.randrange(4),
        }
        for key in keys
        if rng.random() < 0.6
    ]


def _generate_jobs(rng: Random) -> list[dict]:
    return [
        {
            "job_id": 3 * n,
            "status": rng.choice(STATUSES),
            "time_updated": date(2024, 1, rng.randint(1, 31)),
            "file_id": rng.choice(
                [*FILE_NAMES, "7_50.csv", "gone_1.csv", "_3.csv", "_9.csv"]
            ),
        }
        for n in range(150)
    ]


def _generate_events(rng: Random) -> list[dict]:
    sequences = {
        job_id: rng.sample(range(9), rng.randint(1, 6)) for job_id in range(1, 70)
    }
    sequences[0] = [*range(70), *range(16370, 16400), 10**12]
    events = [
        {
            "job_id": job_id,
            "seq": seq,
            "status": rng.choice(STATUSES),
            "changed_at": _random_boundary_timestamp(rng),
        }
        for job_id, seq_numbers in sequences.items()
        for seq in seq_numbers
    ]
    events += rng.choices(events, k=40)
    rng.shuffle(events)
    return events


def _generate_merchants() -> list[dict]:
    rows = [
        ("7", "Zed  Shop", "Dry Goods", "QA"),
        ("7", "Zed  Shop", "Dry Goods", "QA"),
        ("7", "Éclair (Nord)", "Bakers", "QB"),
        ("7", "A", None, "QA"),
        ("7 ", "Trailing", "Bakers", "QA "),
        ("8", None, "Bakers", "QA"),
        ("a_b", 'Long, "Long" ' * 40, "Dry Goods", ""),
        ("plain.csv", "Plain", "Bakers", "QB"),
        (None, "Nobody", "Bakers", "QA"),
    ]
    columns = ("merchant_id", "merchant_name", "business_type", "merchant_state")
    return [dict(zip(columns, row, strict=True)) for row in rows]
