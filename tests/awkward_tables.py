"""Small input tables that cover edge cases: ties on every sort key, nulls throughout, hot keys and duplicates.

All values, including the phone numbers and the malformed export lines, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as parquet

from chronomart.sources import tables
from tests.support import create_arrow_table

KNOWN_STATUSES = ["created", "formed", "sent", "delay", "delivered", "cancellation"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
UNUSUAL_STATUSES = [
    None,
    "",
    "Delivered",
    " sent",
    "#$%^&",
    "2x",
    "x",
    "отложен",
    "～",
    "\U0001f4e6",
]

# Cutoffs used by the queries, plus one nonexistent and one ambiguous time at New York's DST transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2022, 12, 1),
    datetime(2023, 1, 1),
    datetime(2023, 2, 1),
    datetime(2023, 2, 15),
    datetime(2023, 2, 28, 23, 59, 59, 999999),
    datetime(2023, 3, 1),
    datetime(2023, 3, 1, 0, 10),
    datetime(2023, 4, 1),
    datetime(2023, 3, 12, 2, 30, 0, 500000),
    datetime(2022, 11, 6, 1, 30),
]
OUTLIER_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2031, 1, 1),
]
BOUNDARY_DATES = [
    date(2011, 12, 31),
    date(2022, 5, 5),
    date(2023, 5, 1),
    *(date(2023, 5, day) for day in (4, 5, 6)),
]
OPEN_END_DATE = date(2999, 12, 31)

EXPORT_FIELD_VALUES = (
    [
        "7",
        "-7",
        "007",
        r"\N",
        "",
        "+7",
        " 7",
        "7.0",
        "٧",
        "9223372036854775807",
        "9223372036854775808",
    ],
    ["sent", "", r"\N", r"\\N", '"quoted"'],
    [
        "2023-01-09 08:15:02",
        r"\N",
        "",
        "2023-02-29 08:15:02",
        "2023-01-09T08:15:02",
        "2023-01-09 24:00:00",
    ],
    [
        "2023-03-12 02:30:00.25",
        r"\N",
        "2023-03-12 02:30:00.250",
        "2023-01-09 08:15:60",
        "2023-1-9 08:15:02",
    ],
    ["U", "I", "D", "u", "", r"\N"],
    [
        "2024-02-29 23:59:59.999999",
        r"\N",
        "2023-01-09 08:15:02.",
        "2023-01-09 08:15:02.1234567",
        "2023-01-09",
    ],
)


class EdgeCaseTables(random.Random):
    """Seeded random row generator for every input table."""

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[tuple], copies_of_one: int = 0) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * copies_of_one
        self.shuffle(rows)
        return rows

    def key(self, max_key: int) -> int | None:
        return self.mostly(
            self.mostly(self.randint(2, max_key), [None, -5, 10**15], 0.06), [1], 1 / 3
        )

    def time(self) -> datetime:
        return self.mostly(
            datetime(2022, 11, 1) + timedelta(hours=6 * self.randrange(760)),
            BOUNDARY_TIMESTAMPS,
            0.4,
        )

    def order(self, order_id: int | None) -> tuple:
        status = self.mostly(self.choice(KNOWN_STATUSES), UNUSUAL_STATUSES, 0.25)
        created_at = self.mostly(
            BOUNDARY_TIMESTAMPS[(order_id or 0) % len(BOUNDARY_TIMESTAMPS)],
            [*OUTLIER_TIMESTAMPS, self.time()],
        )
        return (
            order_id,
            status,
            created_at,
            self.mostly(self.time(), OUTLIER_TIMESTAMPS),
        )

    def changes(self) -> list[tuple]:
        rows = [
            (
                1,
                "sent",
                BOUNDARY_TIMESTAMPS[1],
                BOUNDARY_TIMESTAMPS[3],
                "U",
                BOUNDARY_TIMESTAMPS[3],
            )
        ]
        for _ in range(900):
            row = self.order(self.key(120))
            operation = self.mostly(self.choice("IUUUD"), ["X", "d", "A"], 0.05)
            captured_at = (
                row[3]
                if row[3] not in OUTLIER_TIMESTAMPS and self.random() < 0.6
                else self.time()
            )
            rows.append((*row, operation, captured_at))
        tied_ts = BOUNDARY_TIMESTAMPS[2]
        rows += [
            (key, status, tied_ts, tied_ts, "U", tied_ts)
            for key, status in ((1, "2x"), (12, "x"), (3, None), (3, "#$%^&"))
        ]
        rows += [
            (200, "sent", tied_ts, modified_at, "U", tied_ts)
            for modified_at in (tied_ts, datetime(2999, 12, 31, 23, 59, 59))
        ]
        return self.with_copies(rows, copies_of_one=300)

    def extract(self) -> list[tuple]:
        unchanged_rows = [
            (key, None, BOUNDARY_TIMESTAMPS[0], None) for key in range(130, 140, 3)
        ]
        return self.with_copies(
            [self.order(self.key(125)) for _ in range(100)] + unchanged_rows
        )

    def requests(self) -> list[tuple]:
        rows = []
        for request_id in self.sample(range(1000), 150):
            action = self.mostly(
                self.choice(["create", "update", "update", "delete"]),
                [None, "DELETE", "create "],
            )
            order_id = (
                self.randint(2, 140)
                if action == "delete"
                else self.mostly(self.key(140), [10**15 + 1])
            )
            status_no = self.mostly(self.randint(1, 5), [None, 0, 6])
            rows.append(
                (
                    request_id,
                    action,
                    order_id,
                    status_no,
                    self.mostly(self.time(), [None]),
                )
            )
        return rows

    def export_lines(self) -> list[tuple]:
        lines = [None, "", "\t" * 5, "7\tsent"]
        for _ in range(200):
            line = "\t".join(
                self.mostly(choices[0], choices, 0.25)
                for choices in EXPORT_FIELD_VALUES
            )
            lines.append(line + self.mostly("", ["\t", "\n", "\r", " "], 0.08))
        return [
            (line_id, f"site_{self.randrange(7)}.tsv", line)
            for line_id, line in enumerate(lines)
        ]

    def events(self) -> list[tuple]:
        timestamps = [None, *(datetime(2024, 1, day) for day in range(10, 22))]
        event_types = [None, "click", "view"]
        rows = [
            (
                self.randrange(9),
                self.choice(timestamps),
                self.key(9),
                self.choice(event_types),
            )
            for _ in range(300)
        ]
        return self.with_copies(rows)

    def period(self) -> tuple:
        start_date = self.mostly(
            date(2021, 1, 1) + timedelta(30 * self.randrange(30)), BOUNDARY_DATES
        )
        end_date = self.mostly(
            start_date + timedelta(self.choice([-1, 0, 28, 29, 30, 89, 400])),
            BOUNDARY_DATES,
        )
        return self.mostly(start_date, [None], 0.05), self.mostly(
            self.choice([end_date, OPEN_END_DATE]), [None], 0.05
        )

    def source(self) -> str | None:
        return self.mostly(
            "MDMP",
            [None, "mdmp", "WAYN", "wayn", "rtll", "RTLS", "cftb", "MDMP ", "WEBF"],
            0.4,
        )

    def parties(self) -> list[tuple]:
        rows = [(1, 1, "MDMP", date(2012, 1, 31), OPEN_END_DATE)]
        for _ in range(260):
            party_id = self.mostly(self.randint(1, 150), [None], 0.03)
            rows.append(
                (
                    party_id,
                    self.mostly(1, [None, 2, 3, 4, 5, 9], 0.4),
                    self.source(),
                    *self.period(),
                )
            )
        return self.with_copies(rows)

    def party_types(self) -> list[tuple]:
        individual = "физическое лицо"
        min_date = date(1900, 1, 1)
        return [
            (1, individual, min_date, OPEN_END_DATE),
            (2, individual, min_date, date(2023, 5, 5)),
            (2, individual, date(2023, 5, 5), OPEN_END_DATE),
            (3, individual, min_date, date(2022, 12, 30)),
            (3, "юридическое лицо", date(2023, 1, 1), OPEN_END_DATE),
            (4, individual, min_date, None),
            (5, individual.capitalize(), min_date, OPEN_END_DATE),
            (None, individual, min_date, OPEN_END_DATE),
        ]

    def links(self) -> list[tuple]:
        rows = [
            (
                self.mostly(self.randint(2, 150), [None], 0.05),
                self.key(150),
                self.source(),
            )
            for _ in range(70)
        ]
        chain_links = [(party_id, party_id + 1, "MDMP") for party_id in range(300, 311)]
        cycle_links = [
            (400, 401, "MDMP"),
            (401, 402, "MDMP"),
            (402, 400, "MDMP"),
            (403, 400, "MDMP"),
            (9, 9, "MDMP"),
        ]
        return self.with_copies(rows + chain_links + cycle_links)

    def contacts(self) -> list[tuple]:
        contact_types = [
            "NotificPhone",
            "notificphone",
            "ATMPhone",
            "atmalertline",
            "mobilepersonalphone",
        ]
        contact_types += [
            "MobileWorkNumber",
            "homephone",
            "HomePhone",
            "HomePhone ",
            "Email",
            None,
        ]
        rows = [
            (
                7,
                "+70000000001",
                "HomePhone",
                "good",
                True,
                "MDMP",
                date(2023, 5, 5),
                OPEN_END_DATE,
            )
        ]
        for _ in range(700):
            digits = f"{self.randrange(220):010d}"
            formatted_phone = self.mostly(
                f"+7{digits}",
                [f"8{digits}", f"+7 ({digits[:3]}) {digits[3:]}", digits, "", None],
            )
            quality = self.choice(["good", "GOOD", "not_good", "bad", None])
            value = self.mostly(formatted_phone, ["+70000000000"], 1 / 3)
            is_trusted = self.choice([True, False, None])
            rows.append(
                (
                    self.key(160),
                    value,
                    self.choice(contact_types),
                    quality,
                    is_trusted,
                    self.source(),
                    *self.period(),
                )
            )
        return self.with_copies(rows, copies_of_one=40)

    def all_tables(self) -> dict[str, list[tuple]]:
        return {
            tables.CHANGES: self.changes(),
            tables.ORDERS: self.extract(),
            tables.INITIAL_ORDERS: self.extract(),
            tables.REQUESTS: self.requests(),
            tables.EXPORT_LINES: self.export_lines(),
            tables.EVENTS: self.events(),
            tables.PARTIES: self.parties(),
            tables.PARTY_TYPES: self.party_types(),
            tables.LINKS: self.links(),
            tables.CONTACTS: self.contacts(),
        }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in tables.SCHEMAS:
        parquet.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
