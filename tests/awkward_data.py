"""Synthetic source tables for a small shop, covering edge cases and data quality issues."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import CSV_LAYOUTS
from tests.building import ARRIVAL_TIME, make_sale, write_table

NAN, INF = float("nan"), float("inf")
LAST_DAY = datetime.date(2023, 6, 30)
BAD_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-6-01",
    "2023-06-01 ",
    "2023-06-01\n",
    "2023-06-01T00",
    "01/06/2023",
]
TRANSACTION_TYPES = ["sale"] * 12 + [
    " Sale ",
    "SALE\t",
    "\N{EM SPACE}sale\N{NO-BREAK SPACE}",
    "",
    "ÉCHANGE",
    None,
]

# Item code -> (first sale in days before LAST_DAY, last sale in days before LAST_DAY, typical daily kg).
ITEMS = {
    100000000000001: (420, 0, 40.0),
    100000000000002: (420, 0, 6.0),
    200000000000002: (420, 1, 6.0),
    100000000000003: (400, 90, 1.0),
    100000000000004: (400, 91, 2.0),
    100000000000005: (420, 300, 0.4),
    100000000000006: (420, 250, 0.3),
    100000000000007: (60, 0, 3.0),
    100000000000008: (300, 0, 12.0),
    100000000000009: (350, 2, -3.0),
    77: (380, 0, 2.5),
}
CONSTANT_ITEMS = {11: 13, 12: 14, 13: 15, 14: 200, 15: 180}
NET_ZERO_ITEM = 16
ITEM_MASTER_ROWS = [
    (100000000000001, "Kale", 3100, "Leafy\N{NO-BREAK SPACE}Greens"),
    (100000000000002, 'Chard, "rainbow"', 3100, "Leafy Greens"),
    (200000000000002, None, 3100, "Leafy Greens"),
    (100000000000003, "Marrow", 940, "Gourds"),
    (100000000000004, "Squash", 940, None),
    (100000000000005, "Morel", None, "Fungi"),
    (100000000000006, None, None, None),
    (100000000000007, "Samphire", 12070, "Érbes"),
    (100000000000008, "Turnip", 940, None),
    (14, "Leek (1 kg bag)", 3100, "leafy greens"),
    (99, "Never sold", 5, "Unsold"),
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    till_records = _till_records(rng)
    tables = {
        "till_records": till_records,
        "item_master": ITEM_MASTER_ROWS,
        "wholesale_prices": _generate_wholesale_prices(rng),
        "loss_rates": _generate_loss_rates(rng),
        "loyalty_till_records": [(i, *row) for i, row in enumerate(till_records[::3])]
        * 2,
        "csv_drops": csv_drops(rng),
        "score_requests": _generate_score_requests(rng),
        "whatif_scenarios": _generate_scenarios(rng),
        "audit_log_lines": _generate_log_lines(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)

    loyalty_table = pq.read_table(output_dir / "loyalty_till_records.parquet")
    for column in (
        "item_name",
        "Customer_Name",
        "store_name",
        "Telephone",
        "customer_segment",
    ):
        loyalty_table = loyalty_table.append_column(
            column, pa.array(["made up"] * loyalty_table.num_rows)
        )
    pq.write_table(loyalty_table, output_dir / "loyalty_till_records.parquet")


def csv_drops(rng: random.Random) -> list[tuple]:
    valid_values = {
        "day": ["2023-01-05", " 2023-01-06 ", '"2023-01-07"', ""],
        "code": ["77", "100000000000001", " 0014", '""', "999999999999999999", "  "],
        "number": ["1.5", "+2", "-0.25 ", '"3"', "0", ""],
        "text": [
            "sale",
            " padded ",
            '"a, b"',
            '"say ""hi"""',
            'in"side',
            '"shut"tail',
            "",
            "青菜",
            "cr\rinside",
        ],
    }
    invalid_values = [
        "1e3",
        "1.",
        ".5",
        "2023-13-01",
        "\t1",
        "1" * 19,
        "NaN",
        '"never closed, 1',
        "١٢",
    ]
    files = []
    for file_id in range(120):
        source = rng.choice([*CSV_LAYOUTS, "transactions"])
        columns = [(column.header, column.kind) for column in CSV_LAYOUTS[source]]
        columns += rng.sample(
            [("LOYALTY_ID", "text"), ("", "text"), ('"E, mail"', "text"), columns[0]], 2
        )
        rng.shuffle(columns)
        lines = [
            ",".join(
                rng.choice([name] * 25 + [f" {name} ", f'"{name}"'])
                for name, _ in columns
            )
        ]
        for _ in range(rng.choice([0, 1, 4, 4, 9])):
            fields = [
                rng.choice(
                    invalid_values if rng.random() < 0.015 else valid_values[kind]
                )
                for _, kind in columns
            ]
            lines.append(
                rng.choice([",".join(fields)] * 8 + [",".join(fields[:2]), "", " "])
            )
        eol = rng.choice(["\n", "\r\n"])
        text = rng.choice(
            ["", "", "\N{BYTE ORDER MARK}", eol, "\N{BYTE ORDER MARK}" + eol]
        ) + eol.join(lines)
        files.append(
            (
                file_id,
                source,
                f"{source}-{file_id}.csv",
                ARRIVAL_TIME,
                text + rng.choice(["", eol, eol * 2]),
            )
        )
    for file_id, text in enumerate([None, "", "\r\n\n", "\N{BYTE ORDER MARK}"], 200):
        files.append(
            (file_id, "wholesale", f"wholesale-{file_id}.csv", ARRIVAL_TIME, text)
        )
    return [
        *files,
        (300, "unknown", "staff-300.csv", ARRIVAL_TIME, "Name,Passport No\nmade up,0"),
    ]


def _date_days_ago(days: int) -> str:
    return (LAST_DAY - datetime.timedelta(days)).isoformat()


def _till_records(rng: random.Random) -> list[tuple]:
    rows = []
    for item, (max_days_ago, min_days_ago, typical_kg) in ITEMS.items():
        for days_ago in range(min_days_ago, max_days_ago + 1):
            for _ in range(
                1 if days_ago == min_days_ago else rng.choice([0, 1, 1, 2, 3])
            ):
                kg = rng.choice(
                    [round(typical_kg * rng.uniform(0.2, 1.2), 3)] * 30
                    + [None, NAN, INF, 0.0, -0.0]
                )
                price = rng.choice(
                    [round(rng.uniform(2, 9), 1)] * 20 + [None, NAN, -INF, 0.0]
                )
                arrival_offset = datetime.timedelta(
                    rng.choice([0] * 9 + [rng.randrange(200)]) - days_ago
                )
                arrival = (
                    datetime.datetime(2023, 6, 30, 18, tzinfo=datetime.timezone.utc)
                    + arrival_offset
                )
                time = rng.choice([f"10:{rng.randrange(60):02d}:00.000"] * 9 + [None])
                rows.append(
                    make_sale(
                        item,
                        kg,
                        _date_days_ago(days_ago),
                        time,
                        price,
                        rng.choice(TRANSACTION_TYPES),
                        arrival,
                    )
                )
    rows += [
        make_sale(item, 2.0, _date_days_ago(days_ago))
        for item, n_days in CONSTANT_ITEMS.items()
        for days_ago in range(n_days)
    ]
    weekly_pattern = [0.1, 0.2, -0.3, 0.25, 0.35, -0.7, 0.1]
    rows += [
        make_sale(NET_ZERO_ITEM, weekly_pattern[days_ago % 7], _date_days_ago(days_ago))
        for days_ago in range(140)
    ]
    rows += [
        make_sale(item, 1.0, date) for date in BAD_DATES for item in (77, 78, None)
    ] + [make_sale(None)]
    duplicates = [
        (*row[:-1], row[-1] + datetime.timedelta(rng.randrange(90)))
        for row in rng.sample(rows, 400)
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_wholesale_prices(rng: random.Random) -> list[tuple]:
    dates = [_date_days_ago(days_ago) for days_ago in range(-5, 380, 9)] + BAD_DATES
    prices = [1.5, 1.5, 2.25, 3.0, 0.0, -1.0, None, NAN, INF]
    return [
        (rng.choice(dates), rng.choice([*ITEMS, None, 5]), rng.choice(prices))
        for _ in range(900)
    ]


def _generate_loss_rates(rng: random.Random) -> list[tuple]:
    rates = [
        "7.25 ",
        " 7.250",
        "+12",
        "0",
        "-0",
        "99.9",
        "100",
        "-1",
        "n/a",
        "7,5",
        "12%",
        "1e1",
        "\t3",
        "",
        None,
    ]
    return [(rng.choice([*ITEMS, None, 5]), None, rng.choice(rates)) for _ in range(50)]


def _generate_score_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(300):
        date = rng.choice(
            ["2023-07-01", "2021-01-01", "1999-12-31", "2024-02-29"] * 9 + BAD_DATES
        )
        features = [
            rng.choice([rng.uniform(0, 30)] * 120 + [0.0, None, NAN, INF, -1.0])
            for _ in range(10)
        ]
        requested_at = ARRIVAL_TIME + datetime.timedelta(request_id)
        rows.append(
            (
                request_id,
                requested_at,
                date,
                rng.choice([3100, 940] * 5 + [12070, 5, None]),
                *features,
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_scenarios(rng: random.Random) -> list[tuple]:
    features = ["lag_1", "roll_mean_7", "price_lag_1", "day_of_week"] * 6 + [
        "lag_7",
        "LAG_1",
        None,
    ]
    values = [0.0, 2.0, 5.0, 6.0] * 5 + [7.0, 2.5, -1.0, 1e300, None, NAN, INF]
    rows = []
    for scenario_id in range(300):
        entries = [
            {"feature": rng.choice(features), "new_value": rng.choice(values)}
            for _ in range(3)
        ]
        overrides = rng.choice([entries, entries[:1]] * 4 + [[], None, [None]])
        rows.append(
            (scenario_id, rng.choice([*ITEMS, *CONSTANT_ITEMS, 99, None]), overrides)
        )
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    events = ["RUN_STARTED", "CLEANING_COMPLETED", "VALIDATION_COMPLETED"] * 3 + [
        "OUTPUT_CREATED",
        "",
        5,
        None,
    ]
    timestamps = [
        "2023-01-01T18:00:0{}+00:00",
        "2023-01-01T20:00:0{}.750+02:00",
        "2023-01-01T18:01:0{}Z",
    ] * 4
    rows = []
    for log_id in range(60):
        for line_no in range(1, rng.randrange(2, 8)):
            entry = {
                "timestamp": rng.choice(
                    [*timestamps, "2023-01-01T18:00:00", "2023-02-30T18:00:00Z"]
                ).format(line_no),
                "event": rng.choice(events),
                rng.choice(["status", "Status"]): rng.choice(
                    ["PASS", "FAIL", "FAIL", 1, None]
                ),
                rng.choice(["records", "é", "nested"]): rng.choice(
                    [7, -7, 7.0, "7", True, 10**20, {"event": 1}]
                ),
            }
            text = json.dumps(dict(list(entry.items())[: rng.choice([2, 4, 4, 4])]))
            malformed = [
                text[:-1],
                f"{text} x",
                f"{text}]",
                f"{text},{text}",
                f"[{text}]",
                text.replace('"', "'"),
            ]
            line = rng.choice(
                [text] * 25 + [f" {text}\t", None, "", " \t", *malformed, "null"]
            )
            rows.append((log_id, line_no, line))
    return rows + rng.sample(rows, 30)
