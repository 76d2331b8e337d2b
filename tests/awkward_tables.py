"""Generate small synthetic test tables with a high density of edge cases.

Values are sampled from short lists, so nulls, ties, duplicates, cycles and boundary dates occur
together far more often than in real feeds.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from dealtally.sources import layouts

REGIONS = [
    "AMER",
    "AMER",
    "EMEA",
    "EMEA",
    "DASH",
    "GLOBAL",
    "Global",
    "amer",
    "NA",
    "",
    None,
]
PRODUCTS = [
    "Keel",
    "Keel",
    "Vane",
    "Vane",
    "keel",
    'Tarn, "XL"',
    "Total",
    "TOTAL",
    "null",
    None,
]
MANAGERS = [
    "Ada Vell",
    "Ada Vell",
    "Bo Ré",
    "bo re",
    " Bo Ré",
    "Cy Dunn",
    "Cy Dün",
    "N/A",
    None,
]
AMOUNTS = [
    "$100",
    "100.00",
    "$1,200.5",
    "-$100",
    "-$1,200.50",
    " $7.005 ",
    "1.25E+03",
    "$0",
    "$-",
    "($5)",
    "12k",
    "",
    "NaN",
    None,
    "$250",
    "$250",
    "-0.004",
    "9,999,999,999,999.99",
]
DATE_STRINGS = [
    "2025-04-01",
    "4/1/2025",
    "4/2/25",
    "2025-06-30T23:59:59",
    " 6/1/2025 ",
    "2025-06-02 08:00",
    "7/1/2025",
    "3/31/2025",
    "5/15/2025",
    "5/16/2025",
    "2024-04-01",
    "6/30/2024",
    "2/29/2024",
    "1/31/2023",
    "12/31/2024",
    "2/30/2025",
    "TBD",
    "",
    None,
]
TIMESTAMPS = [
    datetime(2025, month, day) + timedelta(microseconds=offset_us)
    for month, day in [(3, 3), (4, 1), (4, 15), (4, 28), (5, 1), (5, 16), (7, 2)]
    for offset_us in (-1, 0, 1)
]
EXPORT_DATES = [
    date(2025, month, day) for month, day in [(3, 3), (3, 4), (4, 7), (4, 28), (5, 5)]
]
TEXTS = [
    "Deal",
    "CHURN x",
    "churn y",
    ' a, "b" ',
    "two\nlines",
    "back\\slash",
    "確認 🙂",
    "#1",
    "NULL",
    "",
    None,
]
COMPANY_NAMES = [f"Firm {n}" for n in range(40)]
DEAL_IDS = [*range(60), *[1] * 25, None, None]
ACCOUNT_IDS = [*range(45), *[1] * 20, None, None]

VALUES_BY_COLUMN = {
    **dict.fromkeys(["region", "reporting_region"], REGIONS),
    **dict.fromkeys(["crm_region", "home_region"], [*REGIONS, "#REF!"]),
    **dict.fromkeys(["product", "product_flag"], PRODUCTS),
    **dict.fromkeys(
        ["net_new_acv_usd", "forecast_value", "net_new_acv_target"], AMOUNTS
    ),
    **dict.fromkeys(layouts.BOOKINGS.days, DATE_STRINGS),
    **dict.fromkeys(["received_at", "sent_at"], TIMESTAMPS),
    **dict.fromkeys(["opp_name", "next_step", "hierarchy", "status"], TEXTS),
    "manager": [*MANAGERS, "Di Moss", "Ed"],
    "reporting_manager": [*MANAGERS * 12, *(f"Rep {n}" for n in range(30))],
    "opp_id": DEAL_IDS,
    "renews_opp_id": [*range(70), *[None] * 40],
    "account_id": ACCOUNT_IDS,
    "opp_type": [
        "Net New",
        "NET NEW - Pilot",
        "Upsell",
        "Churn",
        "net new churn",
        "None",
        None,
    ],
    "type": [
        "Direct",
        "Direct",
        "Channel",
        "UNKNOWN",
        "Total",
        "total",
        "Total ",
        None,
    ],
    "deal_type": [
        "Direct",
        "Direct",
        "Direct",
        "Channel",
        "Channel",
        "UNKNOWN",
        "n/a",
        None,
    ],
    "stage": [
        "Prospect",
        "Qualify",
        "Propose",
        "Commit",
        "Won",
        "Lost",
        "won",
        "Held",
        "",
        None,
    ],
    "export_date": EXPORT_DATES,
    "division_id": [1, 1, 1, 2, None],
    "level": ["Manager", "Manager", "Manager", "Region", "manager", None],
    "reports_to": [*range(26), None],
    "account_name": [*COMPANY_NAMES, " FIRM  1", "firm 2 ", "", "  ", "NA", None],
    "web_domain": [
        *(f"{n}.example" for n in range(40)),
        "1.EXAMPLE",
        "firm 3",
        "",
        "NA",
        None,
    ],
    "parent_account_id": [*range(44), None, None],
    "segment": ["Small", "Large", None],
    "industry": ["Media", "Freight", "", None],
    "employees": [-1, 0, 1, 40, 9000, None],
}
HEADERS = {
    "bookings": [
        "Opp Name",
        "Type",
        "Type",
        "Deal Type",
        "PRODUCT-FLAG",
        " Reporting Region ",
        "CRM Region",
        "reporting_manager",
        "Net New ACV, (USD)",
        "Close\nDate",
        "Created Date",
    ],
    "targets": ["Region", "Type", "Product", "Net New ACV Target"],
    "other/feed": ["Équipe / Zone #2", "", "Unnamed: 1"],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def generate_rows(layout, num_rows):
        columns = list(layout.types)[1:]
        rows = [
            {name: rng.choice(VALUES_BY_COLUMN[name]) for name in columns}
            for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 10)

    history = [
        {**row, "record_id": n}
        for n, row in enumerate(generate_rows(layouts.DEAL_HISTORY, 300))
    ]
    feed_files = [_generate_feed_file(rng) for _ in range(40)]
    return {
        layouts.BOOKINGS: generate_rows(layouts.BOOKINGS, 500),
        layouts.OPEN_DEALS: generate_rows(layouts.OPEN_DEALS, 400),
        layouts.FORECAST: generate_rows(layouts.FORECAST, 600),
        layouts.TARGETS: generate_rows(layouts.TARGETS, 300),
        layouts.DEAL_HISTORY: history + rng.choices(history, k=60),
        layouts.FEED_FILES: feed_files + rng.choices(feed_files, k=15),
        layouts.MANAGERS: generate_rows(layouts.MANAGERS, 22),
        layouts.ACCOUNTS: generate_rows(layouts.ACCOUNTS, 37),
        layouts.FISCAL_PERIODS: _generate_periods(),
    }


def _generate_feed_file(rng):
    feed = rng.choice(["bookings", *HEADERS])
    if rng.random() < 0.15:
        return {"feed": feed, "content": rng.choice([None, "", "\n\r\n", "\N{BOM}"])}
    header = [
        *HEADERS[feed],
        *rng.sample(["", "Notes", "opp name", "type", "Type.1"], 2),
    ]
    header = rng.sample(header, len(header) - (rng.random() < 0.3))

    def generate_field(column):
        pools = {"acv": AMOUNTS, "date": DATE_STRINGS, "region": REGIONS}
        return rng.choice(
            next((pools[key] for key in pools if key in column.lower()), TEXTS)
        )

    newline = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
    buffer.write(rng.choice(["", "\N{BOM}", newline]))
    writer.writerow(header)
    for _ in range(rng.randrange(8)):
        num_fields = rng.choice(
            [0, 1, len(header) - 2, len(header) + 1, *[len(header)] * 6]
        )
        writer.writerow(
            [generate_field(column) for column in [*header, "extra"]][:num_fields]
        )
    return {
        "feed": feed,
        "content": buffer.getvalue().removesuffix(rng.choice(["", newline])),
    }


def _generate_periods():
    periods = [
        ("quarter", date(2025, 4, 1), date(2025, 6, 30)),
        ("quarter", date(2025, 5, 16), date(2025, 8, 3)),
        ("quarter", date(2024, 1, 1), date(2024, 3, 31)),
        ("quarter", date(2025, 7, 1), date(2025, 7, 1)),
        ("quarter", date(2025, 6, 30), date(2025, 4, 1)),
        ("quarter", None, date(2025, 6, 30)),
        ("quarter", date(2021, 1, 1), date(2021, 3, 31)),
        ("campaign", date(2025, 4, 1), None),
        ("year", date(2025, 1, 1), date(2025, 12, 31)),
    ]
    return [
        {
            "period_name": f"P{n}",
            "kind": kind,
            "first_day": start_date,
            "last_day": end_date,
        }
        for n, (kind, start_date, end_date) in enumerate(periods)
    ]
