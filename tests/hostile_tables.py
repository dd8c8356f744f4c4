"""Small tables covering the edge cases that inputs may contain. All text is synthetic.

Values are drawn from short lists, so ties, repeats and exact boundary values are common. The data
is skewed: one order id has a third of the line items and one branch has a third of the orders.
Many rows are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import item, order
from tillbook import schemas

SKEWED_ORDER_ID = 7

PRODUCTS = list(
    enumerate(
        [
            *("Pão", "Café", "Cafe\u0301", "Café", "café ", None, "", "\uff5e", "🙂"),
            *('a "b", c', "Unsold"),
        ],
        start=1,
    )
)
BRANCHES = [
    (1, "Harbour", 1),
    (2, "Market", 2),
    (3, "Market", 2),
    (4, None, 3),
    (5, "", 4),
    (6, "Lost", 5),
    (7, "Stateless", None),
    (8, "Blank country", 6),
    (9, "Idle", 7),
    (2**53 + 1, "Line\nbreak", 8),
]
STATES = [
    (1, "NN", "Coast"),
    (2, "SS", "Valley"),
    (3, "01", None),
    (4, "a/b=%", ""),
    (5, "ZZ", "Nowhere"),
    (6, "", "Blank"),
    (7, None, "Coast"),
    (8, "nn", " Hills "),
]
COUNTRIES = [
    ("NN", "North"),
    ("SS", "South"),
    ("nn", "North"),
    ("01", None),
    ("a/b=%", ""),
    ("", "Blank"),
]

_BRANCH_IDS = [1] * 8 + [2] * 4 + [3, 3, 4, 5, 6, 7, 8, 2**53 + 1, 99, None]
_STATUSES = ["Finalizado"] * 14 + ["Cancelado"] * 5 + ["Pendente"] * 4
_INVALID_STATUSES = ["finalizado", "Finalizado ", "", None, "Não/pago=1", "007"]
_ADDRESSES = [
    *["--"] * 4,
    *(None, "", " ", " -- ", "\t\r\n"),
    *(
        "Rua Sol, 1",
        "RUA  SOL, 1 ",
        "Rua Sól, 1",
        "Rua Sal, 1",
        "R. Sal, 1",
        "Rua Sol, 2",
    ),
    *("Praça\r\nAlta", "Praça\nAlta", "praca alta", 'Beco "🙂"', 'Beco "🙁"'),
    *("a", "b", "C:\\", "null"),
    "Estrada " + "longa " * 250,
]
_NOTES = [
    *[None] * 6,
    *(
        "",
        " ",
        "--",
        "null",
        ",;",
        "sem sal",
        "SEM  sal; sem sal",
        "sem\tsal,\r\npão",
        "pa\u0303o",
    ),
    *('"', '""', "\\", '\\"', "#1", "\uff5e", "🙂", "a\rb", "fim\r\n", "x" * 3500),
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "20.00",
    "30.00",
    "12.50",
    "0.01",
    "0.00",
    "-5.00",
    "9999999.99",
    None,
]
_HIGH_PRECISION_AMOUNTS = [
    *["10"] * 3,
    "11",
    "9.995",
    "10.005",
    "30",
    "30.001",
    "3.333",
    "0",
    "-0.005",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders, items = _sales(rng)
    return {
        schemas.ORDERS.name: orders,
        schemas.ITEMS.name: items,
        schemas.PRODUCTS.name: PRODUCTS,
        schemas.BRANCHES.name: BRANCHES,
        schemas.STATES.name: STATES,
        schemas.COUNTRIES.name: COUNTRIES,
        schemas.BRANCH_EXPORTS.name: _generate_exports(rng),
        schemas.DROP_FILES.name: _generate_drop_files(rng),
        schemas.EXCHANGE_RATES.name: _generate_quotes(rng),
        schemas.STOCK_COUNTS.name: _generate_shelf_counts(rng),
    }


def _random_arrival_time(rng: random.Random, day: date) -> datetime:
    """Return a timestamp, usually on a 12-hour grid, so many gaps are exactly 72 or 168 hours."""
    half_days = rng.choice([2] * 8 + [-2, 0, 1, 3, 4, 8, 14, 15, 16, 17, 60])
    jitter = rng.choice([0] * 8 + [-1, 1, 1_500_000])
    return datetime.combine(day, time()) + timedelta(
        hours=12 * half_days, microseconds=jitter
    )


def _sales(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    choice = rng.choice
    orders, items = [], []
    for order_id in range(1, 1500):
        day = date(2025, 12, 31) - timedelta(
            days=choice([rng.randrange(210)] * 9 + [430])
        )
        branch_id = choice(_BRANCH_IDS)
        for _ in range(choice([0, 1, 1, 1, 1, 1, 2, 3])):
            order_row = order(
                branch_id=choice([branch_id] * 5 + [choice(_BRANCH_IDS)]),
                order_id=choice([order_id] * 30 + [SKEWED_ORDER_ID, None]),
                channel=choice(["Balcão", "Balcão", "Site", "Site", "SITE", "", None]),
                order_date=choice(
                    [day] * 40 + [None, date(2015, 6, 1), date(2035, 6, 1)]
                ),
                order_total=choice(_AMOUNTS),
                delivery_address=choice(_ADDRESSES),
                delivery_fee=choice(
                    ["0", "0", "0", "0.01", "0.011", "2.505", "-1", None]
                ),
                status=choice([choice(_STATUSES)] * 9 + [choice(_INVALID_STATUSES)]),
                received_at=_random_arrival_time(rng, day),
            )
            orders += [order_row] * choice([1] * 9 + [2])
        for line_no in range(1, choice([1, 2, 2, 3, 3, 4, 6])):
            item_fields = {
                "order_id": choice([order_id] * 19 + [SKEWED_ORDER_ID] * 10 + [None]),
                "line_no": choice([line_no] * 15 + [1, -1, None]),
                "product_id": choice(
                    [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99, None]
                ),
                "quantity": choice([1] * 9 + [2, 3, 0, -1, 400, None]),
                "item_value": choice(_HIGH_PRECISION_AMOUNTS),
                "note": choice(_NOTES),
            }
            for _ in range(choice([1] * 6 + [2, 3])):
                items.append(
                    item(**item_fields, received_at=_random_arrival_time(rng, day))
                )
    orders += [order(branch_id=9, order_id=5000, order_total="0.00")] * 120
    items += [item(order_id=5001)] * 120
    rng.shuffle(orders)
    rng.shuffle(items)
    return orders, items


def _generate_exports(rng: random.Random) -> list[tuple]:
    rows = []
    for month in (3, 6, 7, 8, 9, 10, 11, 12):
        for branch_id, name, state_id in [*BRANCHES[1:], (99, "New", 1)]:
            name = rng.choice([name] * 6 + [None, "Renamed"])
            state_id = rng.choice([state_id] * 6 + [None, 2, 55])
            copies = rng.choice([0, 1, 1, 1, 2])
            rows += [(branch_id, name, state_id, date(2025, month, 1))] * copies
    return rows


def _generate_quotes(rng: random.Random) -> list[tuple]:
    rates = [*map(Decimal, ("0.5", "0.333333", "999999.999999", "0", "-1")), None]
    rows = [("NN", date(2020, 1, 1), "NNN", Decimal(1))]
    for country in ("SS", "nn", "", "ZZ"):
        for days in range(rng.randrange(60), 200, 9):
            quote = (
                country,
                date(2025, 7, 1) + timedelta(days=days),
                None,
                rng.choice(rates),
            )
            rows += [quote] * rng.choice([1, 1, 2])
    return rows


def _generate_shelf_counts(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    quantities = [0, 1, 5, 20, 60, 400, 2**31 - 1, -3, None]
    days = [
        date(2025, 11, 1) + timedelta(days=n) for n in (0, 1, 14, 30, 45, 59, 60, 61)
    ]
    return [
        (
            choice([1, 1, 2, 3, 99]),
            choice([1, 2, 3, 4, 11, 99, None]),
            choice(days),
            choice(quantities),
        )
        for _ in range(250)
    ]


def _generate_drop_files(rng: random.Random) -> list[tuple]:
    """Generate CSV files with a mix of valid and deliberately malformed headers and records."""
    choice = rng.choice
    long_text = '"' + 'x""' * 3000 + '"'
    texts = ["", '""', "--", " ", '"a, ""b"""', "ç🙂", "a\rb", "\\", "null", long_text]
    numbers = ["1", "2", '"3"', "007", "", "1400"]
    amounts = ["10", "10.5", '"-0.05"', "", "999999999.99"]
    days = ["2026-01-02", '"2024-02-29"', "1900-01-01", ""]
    column_values = {
        "order": [
            numbers,
            numbers,
            texts,
            days,
            amounts,
            texts,
            [*amounts, "1.005"],
            [*_STATUSES, ""],
        ],
        "item": [
            numbers,
            [*numbers, "-1"],
            numbers,
            [*numbers, "-2"],
            [*amounts, "1.005"],
            texts,
        ],
    }
    malformed_values = [
        *(
            '"1,5"',
            "1,5",
            'a"b',
            '"a"b',
            '"a',
            ' "a"',
            "1.",
            ".5",
            "+1",
            "1e3",
            " 1",
            "1\r",
            "١",
        ),
        *(
            "1.0005",
            "1234567890",
            "1" * 19,
            "-1",
            "2025-02-29",
            "1899-12-31",
            "02/01/2026",
        ),
    ]
    headers = {"order": schemas.ORDERS.header_line, "item": schemas.ITEMS.header_line}

    def generate_record(kind: str) -> str:
        fields = [choice(values) for values in column_values[kind]]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = choice(malformed_values)
        return choice(
            [",".join(fields)] * 20
            + ["", " ", "\r", ",".join(fields[1:]), headers[kind]]
        )

    files = []
    for file_id in range(1, 260):
        kind = choice(list(headers))
        header = headers[kind]
        altered_headers = header.replace(",", ";"), header.replace("I", "İ")
        invalid_headers = ["", header + ",", *altered_headers, "\ufeff" + header]
        lines = [
            choice([header] * 25 + [header.upper(), header.lower(), *invalid_headers])
        ]
        lines += [generate_record(kind) for _ in range(choice([0, 1, 3, 6, 12]))]
        newline = choice(["\n", "\r\n"])
        content = (
            choice(["", "\ufeff"])
            + newline.join(lines)
            + choice(["", newline, newline * 2])
        )
        day = date(2026, 1, 1) + timedelta(days=rng.randrange(9))
        metadata = (
            choice([1, 1, 1, 2, 3, 4, 6, 99]),
            choice([kind] * 30 + ["Order", ""]),
            choice([day] * 12 + [None]),
        )
        arrival_time = _random_arrival_time(rng, choice([day] * 4 + [date(2025, 6, 1)]))
        files.append((file_id, *metadata, arrival_time, choice([content] * 25 + [""])))
        if rng.random() < 0.15:
            files.append(
                (
                    1000 - file_id,
                    *metadata,
                    _random_arrival_time(rng, day),
                    files[-1][-1],
                )
            )
    return files
