"""Small synthetic tables with a high proportion of edge cases.

Values are drawn from short lists to produce id collisions, duplicate names, timestamp ties and
exact boundary values. All malformed JSON and unparseable strings here are intentional.
"""

import json
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from tests.support import Row

BUDGETS = ["b1", "b2", "b3", "b4", "headless"]
TRANSACTION_IDS = [f"t{number}" for number in range(150)]
STAMPS = [
    "20251231T235959Z",
    "20260308T023000Z",
    "20260601T000000Z",
    "20260701T000000Z",
    "20260801T060000Z",
    "20260825T000000Z",
    "20260831T230026Z",
]
RUN_STAMPS = ["20260831T230026Z", "20260902T110000Z", "20260903T110000Z"]
DATES = [
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-03-31",
        "2026-01-31",
        "2026-02-28",
        "2026/03/01",
    ),
    *(
        "2026-03-04",
        "2026-03-31",
        "2026-04-30",
        "2026-06-01",
        "2026-06-04",
        "2026-08-04",
    ),
    *("2026-09-03", "2026-09-04", "2026-12-31", "2026-02-30", "n/a", "", None),
]
MONTHS = ["2026-01-01", "2026-02-01", "2026-05-01"]
TIMESTAMPS = [
    *("2026-03-08T02:30:00", "2026-05-31T17:00:00-07:00", "2026-06-01T00:00:00Z"),
    *("2026-08-31T23:30:00.250+05:30", "2026-08-31T19:00:00Z", "never", "", None),
]
AMOUNTS = [-9_990, -9_990, -9_990, -100, 9_990, 1, 0, -999_999_999_999_999, None]
PRICES = [
    100.0,
    "100.00",
    0.1,
    0.2,
    " 50 ",
    "1e2",
    0,
    -25.5,
    "12d",
    "1,250.00",
    "nan",
    "",
    None,
]
FLAGS = [False, False, False, None, True]
STATES = [
    "20.5",
    "21",
    " 19.25 ",
    "2e1",
    "0",
    "-4.5",
    "nan",
    "inf",
    "12d",
    "unavailable",
    "",
    None,
]
ENTITIES = {
    "sensor.old_mill_temperature": STATES,
    "sensor.lone_temperature": STATES,
    "sensor.old_mill_energy": STATES,
    "climate.old_mill_thermostat": ["heat", "cool", "unavailable", None],
    "binary_sensor.old_mill_motion": ["on", "on", "on", "ON", "off"],
    "binary_sensorXmill_motion": ["on", None, None],
    "nodot": ["on", "off", None],
}


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for all twelve tables of a data folder."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[Row]]:
        return {
            "budget_headers": [
                {**row, "_budget_id": budget}
                for budget in BUDGETS[:-1]
                for row in self.log(self.header, [budget])
            ],
            "budget_accounts": self.budget_log(self.account, ["a1", "a2", "a3", "a4"]),
            "budget_groups": self.budget_log(self.group, ["g1", "g2"]),
            "budget_categories": self.budget_log(
                self.category, ["c1", "c2", "c3", "c4"]
            ),
            "budget_payees": self.budget_log(self.payee, ["p1", "p2", "p3"]),
            "budget_transactions": self.budget_log(self.transaction, TRANSACTION_IDS),
            "budget_months": self.budget_log(self.month, MONTHS),
            "budget_plan": self.repeated([self.plan_row() for _ in range(25)]),
            "ledger_records": self.repeated(self.ledger_records()),
            "time_entries": self.log(self.time_entry, map(str, range(80))),
            "sensor_states": self.repeated(
                [
                    {**self.report(entity), "_ingested_at": self.choice(STAMPS[3:])}
                    for entity in ENTITIES
                    for _ in range(120)
                ]
            ),
            "api_responses": self.responses(),
        }

    def pick(self, *values: object) -> object:
        return self.choice(values)

    def repeated(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def log(self, make_row: Callable[[str], Row], keys: Iterable[str]) -> list[Row]:
        return self.repeated(
            [
                {**make_row(key), "_ingested_at": ingested_at}
                for key in keys
                for ingested_at in self.sample(STAMPS, self.randint(1, 4))
            ]
        )

    def budget_log(
        self, make_row: Callable[[str], Row], keys: Iterable[str]
    ) -> list[Row]:
        keys = list(keys)
        return [
            {**row, "_budget_id": budget}
            for budget in BUDGETS
            for row in self.log(make_row, keys)
        ]

    def sometimes_broken(self, value: object) -> object:
        text = json.dumps(value)
        return (
            self.pick(text[:-1], text + "}", "", "[]")
            if self.random() < 0.08
            else value
        )

    def header(self, key: str) -> Row:
        return {
            "id": key,
            "name": self.pick("Joint Accounts", "Joint Accounts", "Home", None),
            "first_month": self.choice(DATES),
            "last_month": self.choice(DATES),
            "last_modified_on": self.choice(TIMESTAMPS),
        }

    def account(self, key: str) -> Row:
        return {
            "id": key,
            "name": self.pick("Wallet", "Wallet", "Bank", None),
            "type": self.pick("cash", "checking", None),
            "note": self.pick("shared\nwith ünïcode", None),
            "closed": self.choice(FLAGS),
            "balance": self.choice(AMOUNTS),
            "last_reconciled_at": self.choice(TIMESTAMPS),
            "deleted": self.choice(FLAGS),
        }

    def group(self, key: str) -> Row:
        return {
            "id": key,
            "name": self.pick("Bills", "Fun", "Care", "", None),
            "hidden": self.choice(FLAGS),
            "deleted": self.choice(FLAGS),
        }

    def month_category(self, key: str | None) -> Row:
        names = (
            "Savings",
            "Food",
            " food ",
            "inflow fix",
            "Inflow: Ready to Assign",
            None,
        )
        return {
            "id": key,
            "category_group_id": self.pick("g1", "g2", "lost", None),
            "name": self.choice(names),
            "hidden": self.choice(FLAGS),
            "budgeted": self.choice(AMOUNTS),
            "activity": self.choice(AMOUNTS),
            "balance": self.pick(1_500, 2_250, -10, None),
            "deleted": self.choice(FLAGS),
        }

    def category(self, key: str) -> Row:
        percentage = self.pick(12.5, 13.5, 12.7, -0.5, 3e10, None)
        return {**self.month_category(key), "goal_percentage_complete": percentage}

    def payee(self, key: str) -> Row:
        return {
            "id": key,
            "name": self.pick("Corner Shop", " CORNER SHOP", "Ferry", " ", None),
            "transfer_account_id": self.pick(None, None, "a1"),
            "deleted": self.choice(FLAGS),
        }

    def transaction(self, key: str | None) -> Row:
        paired_id = f"t{int(key[1:]) ^ 1}" if key else None
        is_transfer = key is not None and int(key[1:]) < 40
        return {
            "id": key,
            "date": self.choice(DATES),
            "amount": self.choice(AMOUNTS),
            "memo": self.pick("two\nlines", "", None),
            "cleared": self.pick("cleared", "uncleared", "reconciled", "Cleared", None),
            "flag_color": self.pick(None, None, "", "Blue", "blue"),
            "account_id": self.pick("a1", "a1", "a1", "a2", "a3", "lost", None),
            "payee_id": self.pick("p1", "p1", "p1", "p2", "p3", "lost", None),
            "category_id": self.pick("c1", "c2", "c3", "c4", "lost", None),
            "transfer_account_id": self.pick("a1", "a1", "a2") if is_transfer else None,
            "transfer_transaction_id": self.pick(*[paired_id] * 5, key, "lost", None),
            "matched_transaction_id": self.pick(paired_id, None),
            "import_payee_name_original": self.pick(
                "POS CORNER SH #1 ELY", "FERRY", "*", "", None
            ),
            "deleted": self.choice(FLAGS),
        }

    def month(self, key: str | None) -> Row:
        categories = [
            self.month_category(self.pick("c1", "c2", "c3", None)) for _ in range(4)
        ]
        return {
            "month": key,
            "income": self.choice(AMOUNTS),
            "age_of_money": self.pick(30, None),
            "deleted": self.choice(FLAGS),
            "categories": self.pick(
                categories, categories, [*categories, None], [], None
            ),
        }

    def plan_row(self) -> Row:
        amounts = self.pick([None], [None, 0, 5, 10, -3], [10, 20])
        return {
            "budget_id": self.pick(*BUDGETS, None),
            "category_id": self.pick("c1", "c2", "c3", 'odd, "id"', None),
            **{f"m2026_{month:02}": self.choice(amounts) for month in range(1, 13)},
        }

    def ledger_object(self, key: str | None) -> Row:
        def random_id() -> str:
            return str(self.randint(1, 33))

        def make_line() -> object:
            links = [
                {
                    "TxnId": random_id(),
                    "TxnType": self.pick("Invoice", "Invoice", "Deposit"),
                }
            ] * 2
            linked_txns = self.pick(
                links, [7, *links], [{"TxnType": "Invoice"}, *links], None
            )
            return self.pick(
                *[{"Amount": self.choice(PRICES[:6]), "LinkedTxn": linked_txns}] * 5,
                "x",
            )

        fields = {
            "Id": key,
            "Name": self.pick("Fees", "", 7),
            "DisplayName": self.pick("Acme", " ACME ", "Birch", "", None),
            "Active": self.pick(True, "False", "Y", 0, "maybe", None),
            "ParentRef": self.pick(
                {"value": random_id()}, {"value": random_id()}, {"value": key}, None
            ),
            "CustomerRef": self.pick(
                *[{"value": self.pick("1", "10", "9", "77")}] * 4, "1", None
            ),
            "PrimaryEmailAddr": {
                "Address": self.pick(f" Desk{random_id()}@example.org", "", None)
            },
            "PrimaryPhone": {
                "FreeFormNumber": self.pick(
                    f"555-{random_id()}", f"555{random_id()}", "n/a"
                )
            },
            "TxnDate": self.pick("2026-03-01", self.choice(DATES)),
            "DueDate": self.pick("2026-03-01", "2026-08-31", *self.sample(DATES, 4)),
            "TotalAmt": self.choice(PRICES),
            "Balance": self.choice(PRICES),
            "CurrentBalance": self.choice(PRICES),
            "Line": [make_line() for _ in range(self.randint(0, 5))],
            "MetaData": {
                name: self.choice(TIMESTAMPS)
                for name in ("CreateTime", "LastUpdatedTime")
            },
        }
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def ledger_records(self) -> list[Row]:
        return [
            {
                "id": str(key),
                "entity": entity,
                "payload": self.sometimes_broken(self.ledger_object(str(key))),
                "_ingested_at": self.choice(
                    STAMPS[2:] if entity == "payments" else STAMPS
                ),
            }
            for entity in ("accounts", "customers", "invoices", "payments")
            for key in range(1, 31)
            for _ in range(self.randint(1, 4))
        ]

    def activity(self, key: str | None) -> Row:
        name = self.pick("acme", "Birch ", "Paperwork", "", None)
        return {
            "id": key,
            "name": name,
            "folderId": self.pick("100", "100", "101", None),
        }

    def time_entry(self, key: str | None) -> Row:
        start = datetime(2026, 3, 7, 22) + timedelta(minutes=30 * self.randint(0, 12))
        start += timedelta(seconds=self.pick(0, 0, 59.2), days=self.pick(0, 0, 24))
        stop = start + timedelta(
            seconds=self.pick(0.5, 2, 1_800, 7_200, 200_000, 0, -90)
        )
        stopped_at = self.pick(
            *[stop.isoformat()] * 4, f"{stop.isoformat()}+02:00", "soon", None
        )
        labels = self.sample(
            ["billable", " Billable", "größe 🎁", "", None], self.randint(0, 3)
        )
        tags = [{"label": label, "id": 1} for label in labels]
        note = {
            "text": self.pick("a \\ b", "", None),
            "tags": self.pick(tags, [*tags, 5], "[x", None),
        }
        duration = {"startedAt": start.isoformat(), "stoppedAt": stopped_at}
        return {
            "id": key,
            "activity": self.sometimes_broken(self.activity("10")),
            "duration": self.sometimes_broken(duration),
            "note": self.pick(
                self.sometimes_broken(note), self.sometimes_broken(note), None
            ),
        }

    def report(self, entity: str) -> Row:
        event_time = datetime(2026, 7, 31) + timedelta(
            days=self.pick(0, 0, 1, 4, 31),
            hours=self.pick(0, 23, self.randint(0, 23), self.randint(0, 23)),
            minutes=self.pick(0, 0, 10, 50),
            microseconds=self.pick(0, 0, 1),
        )
        offset_time = f"{(event_time - timedelta(hours=5)).isoformat()}-05:00"
        attributes = {
            "friendly_name": self.pick("Old Mill Tür", None),
            "state_class": self.pick(
                "total_increasing", "total_increasing", "measurement"
            ),
            "temperature": self.pick(21.5, "19", "warm", None),
        }
        time_strings = [f"{event_time.isoformat()}Z"] * 5 + [
            event_time.isoformat(),
            offset_time,
        ]
        return {
            "entity_id": entity,
            "state": self.choice(ENTITIES[entity]),
            "attributes": self.pick(*[self.sometimes_broken(attributes)] * 6, None),
            "last_changed": self.choice(TIMESTAMPS),
            "last_updated": self.pick(*time_strings, "unknown", None),
        }

    def some(self, make_row: Callable[..., Row], *keys: str) -> list | None:
        records = [
            make_row(self.pick(*keys, *keys, None)) for _ in range(self.randint(1, 5))
        ]
        return self.pick(records, records, records, [*records, None], [], None)

    def requests(self) -> Iterable[tuple[str, str, str | None, object]]:
        headers = self.some(self.header, "b1", "new")
        yield "budget", "budget_list", None, {"data": {"budgets": headers}}
        for budget in ("b1", "b1", "b2", "new", None):
            content = {
                "accounts": self.some(self.account, "a1", "a9"),
                "payees": self.some(self.payee, "p1", "p9"),
                "transactions": self.some(
                    self.transaction, "t50", "t51", "t52", "t999"
                ),
                "category_groups": self.some(self.group, "g1"),
                "categories": self.some(self.category, "c1", "c2"),
                "months": self.some(self.month, "2026-05-01", "2026-09-01"),
            }
            cursor = self.pick(7, 3_000_000_000, 12, "8", 1.5, None)
            detail = {"server_knowledge": cursor, "budget": content}
            yield "budget", "budget_detail", budget, {"data": detail}
        for entity in ("accounts", "invoices", "invoices", "payments", "vendors"):
            yield "ledger", "ledger_page", entity, self.some(
                self.ledger_object, "1", "99"
            )
        for folder in ("100", "101"):
            names = ("activities", "inactiveActivities", "archivedActivities")
            activities = {name: self.some(self.activity, "10", "11") for name in names}
            yield "time", "activities", folder, activities
            entries = self.some(self.time_entry, "1", "999")
            yield "time", "time_entries", folder, {"timeEntries": entries}
        yield "sensor", "entity_list", None, [
            *self.sample(list(ENTITIES), 4),
            "sensor.idle",
            None,
        ]
        for entity in ENTITIES:
            series = [
                [self.report(entity) for _ in range(3)]
                for _ in range(self.randint(0, 2))
            ]
            yield "sensor", "state_history", entity, series

    def responses(self) -> list[Row]:
        watermarks = [
            (
                "budget",
                '{"b1": 5, "b2": "6", "b3": 1.0, "b1": 9, "gone": 99999999999999999999}',
            ),
            ("budget", '{"b4": {"payees": 3}, "idle": -4, "b3": null}'),
            ("budget", '[{"b2": 1}]'),
            (
                "ledger",
                '{"invoices": "2026-08-31T18:30:00Z", "customers": "2026-01-01T00:00:00"}',
            ),
            ("sensor", '{"nodot": "2026-09-01T00:00:00-05:00", "sensor.idle": 17}'),
            ("sensor", '{"sensor.lone_temp'),
        ]
        rows = [
            ("store", "marks", key, RUN_STAMPS[0], 200, body)
            for key, body in watermarks
        ]
        failing_runs = {
            s: self.choice(RUN_STAMPS) for s in ("budget", "ledger", "time", "sensor")
        }
        for run_stamp in RUN_STAMPS:
            for source, endpoint, key, payload in self.requests():
                body = json.dumps(payload)
                attempts = [
                    (200, body),
                    *self.pick([], [], [(200, body)], [(429, "slow down")]),
                ]
                if run_stamp == failing_runs[source] and self.random() < 0.4:
                    attempts = [
                        self.pick(
                            (500, body), (None, None), (200, body[:-1]), (200, None)
                        )
                    ]
                rows += [
                    (source, endpoint, key, run_stamp, *attempt) for attempt in attempts
                ]
        columns = ("source", "endpoint", "request_key", "run_stamp", "status", "body")
        indexed_rows = enumerate(self.sample(rows, len(rows)))
        return [
            {"response_id": index, **dict(zip(columns, row))}
            for index, row in indexed_rows
        ]
