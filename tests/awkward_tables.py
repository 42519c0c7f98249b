"""Synthetic tables with frequent key collisions and edge cases.

Values are sampled from small pools, so duplicate keys, ties, nulls, cycles and malformed bodies are common. IDs are
sparse, so every ordered scan crosses block boundaries. The secrets and corrupted bodies are synthetic.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import JUNE

ACCOUNTS = ["acme", "Acme", "brno", "žižkov & syn", "zlin"]
ISSUERS = ["Alfa", "Alfa", "alfa ", "Beta", "", None]
NAMES = [
    "Novak s.r.o.",
    "NOVAK, s. r. o.",
    "Novák s.r.o.",
    "Novak a syn s.r.o.",
    "A.B.C",
    "abc",
    "ab",
    None,
]
AMOUNTS = [
    "100.00",
    "100",
    "-25.5",
    "0",
    "0.0000000001",
    "123456789012.3456789012",
    "1e3",
    " 7 ",
    None,
]
DAYS = [
    "2024-01-31",
    "2024-2-15",
    "2024-11-14",
    "2025-01-01",
    "2025-01-31",
    "2025-03-02",
    "2025-05-02",
    None,
]
TIMESTAMPS = [
    "2025-03-30T02:30:00.000+01:00",
    "2025-03-30T01:30:00Z",
    "2025-03-30T03:00:00+02:00",
    "soon",
    None,
]
TAGS = [
    [],
    ["rent"],
    ["rent", "car"],
    ["x" * 60, "y" * 60],
    "solo",
    [None],
    [["deep", "er"]],
    [7, True, ""],
    None,
]
SECRETS = ["plain", "a:b ", "ž" * 200, "", None]
INVALID_FIELD_OVERRIDES = [
    {"id": "1.5"},
    {"id": "x1"},
    {"subtotal": "1 250,50"},
    {"subtotal": "NaN", "variable_symbol": "VS12"},
    {"issued_on": "31.12.2024"},
    {"issued_on": "2025-02-30T10:00"},
    {"variable_symbol": "VS"},
    {"client_registration_no": "9" * 21, "supplier_registration_no": "9" * 21},
]
EDGE_CASE_BODIES = [
    *[None, "", " ", "[]", "[]", "[]"],
    *['[{"id": 1', "<html>", '{"error": "denied"}', "null", "7", '[1, "a", [2]]'],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "api_accounts": [
            {"account": account, "pages_to_request": pages}
            for account, pages in zip(ACCOUNTS, [None, 4, 2, 9, 0])
        ],
        "api_pages": [
            generator.response(account, resource, page_number)
            for account in [*ACCOUNTS, "unlisted"]
            for resource in ("invoices", "expenses", "subjects")
            for page_number in (1, 2, 4)
        ],
        "raw_imports": [
            generator.raw_page(import_id) for import_id in generator.ids(150)
        ],
        "invoice_staging": generator.staging(),
        "expense_staging": generator.staging(),
        "invoice_ledger": [
            generator.ledger_row(row_id) for row_id in generator.ids(120)
        ],
        "expense_ledger": [
            generator.ledger_row(row_id) for row_id in generator.ids(30)
        ],
        "token_responses": [
            generator.token_response(response_id) for response_id in generator.ids(60)
        ],
        "token_log": [
            generator.token_entry(token_id) for token_id in generator.ids(25)
        ],
        "api_credentials": [
            {
                "account": f"{account} {i}",
                "client_id": client_id,
                "client_secret": secret,
            }
            for account, client_id in zip(
                ACCOUNTS, ["app", "app", "other", "unknown", None]
            )
            for i, secret in enumerate(SECRETS)
        ],
        "token_endpoint": [
            generator.token_reply(reply_id) for reply_id in generator.ids(30)
        ],
    }


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-100_000, 900_000), count)

    def moment(self) -> datetime:
        return JUNE + timedelta(
            seconds=self.choice(
                [0, 0.4, 0.9, 600, 600.5, 3599.9, 3600, 90_000, 700_000]
            )
        )

    def fields(self) -> dict:
        fields = {
            "id": self.choice([*map(str, range(1, 25)), "007", "7.0", None]),
            "num": self.choice(["2025-001", "2025-002", None]),
            "your_name": self.choice(ISSUERS),
            "document_type": self.choice(["invoice", "proforma", None]),
            "status": self.choice(
                ["open", "overdue", "paid", "Paid", "cancelled", None]
            ),
            "variable_symbol": self.choice(["12", "0012", "13", None]),
            "currency": self.choice(["CZK", "czk", " CZK", None]),
            "original_number": self.choice(["F-1", "f-1 ", None]),
            "subject_id": self.choice([*map(str, range(8, 30)), None]),
            "updated_at": self.choice(TIMESTAMPS),
            "tags": self.choice(["rent", "car", None]),
        }
        pools = [
            (
                (
                    "subtotal",
                    "total",
                    "native_subtotal",
                    "native_total",
                    "exchange_rate",
                ),
                AMOUNTS,
            ),
            (("remaining_amount", "remaining_native_amount"), AMOUNTS),
            (("issued_on", "due_on", "paid_on", "received_on"), DAYS),
            (
                ("related_id", "correction_id"),
                [*map(str, range(1, 28)), "none", *[None] * 20],
            ),
            (("your_registration_no", "client_registration_no"), ["01", "1", None]),
            (("supplier_registration_no",), ["01", "1", None, None, None]),
            (("supplier_vat_no", "iban"), [*map(str, range(40)), *[None] * 120]),
        ]
        fields |= {name: self.choice(pool) for names, pool in pools for name in names}
        return fields | (
            self.choice(INVALID_FIELD_OVERRIDES) if self.random() < 0.05 else {}
        )

    def body(self) -> str | None:
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_BODIES)
        documents = [
            self.fields() for _ in range(self.choice([1, 2, 3, 5, 5, 5, 5, 40]))
        ]
        for document in documents:
            document["number"] = self.choice(
                [document["num"], 17, 1.5, {"series": "A"}, "n" * 501]
            )
            document["tags"] = self.choice(TAGS)
            line_item = {
                "name": "Work",
                "quantity": self.choice([2, 0.5, "1.5", "many"]),
                "unit_price": "10.01",
            }
            document["lines"] = self.choice(
                [[line_item], [line_item, line_item, 3], [], line_item, None]
            )
        return json.dumps(documents, ensure_ascii=False, indent=self.choice([None, 1]))

    def response(self, account: str, resource: str, page_number: int) -> dict:
        return {
            "url": f"{account}/{resource}/{page_number}",
            "account": account,
            "resource": resource,
            "page": page_number,
            "http_status": self.choice([*[200] * 20, 299, 300, None]),
            "body": self.body(),
        }

    def raw_page(self, import_id: int) -> dict:
        return {
            "import_id": import_id,
            "response_json": "[]" if self.random() < 0.3 else self.body(),
            "imported_at": self.moment(),
            "account": self.choice(ACCOUNTS[:3]),
            "resource": self.choice(
                ["invoices", "invoices", "expenses", "expenses", "Invoices"]
            ),
            "page": self.choice([1, 1, 2, 5]),
        }

    def staging(self) -> list[dict]:
        rows = []
        versions = [self.fields() for _ in range(120)]
        for import_id in self.ids(60):
            import_metadata = {
                "import_id": import_id,
                "imported_at": self.moment(),
                "account": self.choice(ACCOUNTS),
            }
            rows += [
                {**import_metadata, "pos": pos, **self.choice(versions)}
                for pos in range(6)
            ]
        return rows + self.sample(rows, 40)

    def ledger_row(self, row_id: int) -> dict:
        row = {
            "invoice_id": row_id,
            "expense_id": row_id,
            "id_source": self.choice([*range(1, 18), None, None, None]),
            "your_name": self.choice(ISSUERS),
            "del_flg": self.choice(["Y", "y", "N", None]),
            "client_checked_flg": self.choice(["Y", "N", None]),
            **{
                name: self.choice([JUNE, JUNE - timedelta(1), None])
                for name in ("upd_dt", "crtd_dt", "deleted_dt")
            },
            **{
                name: self.choice(["ann", "bob", None])
                for name in ("upd_by", "crtd_by")
            },
        }
        payload = {
            "num": self.choice(["A", "A-", ""])
            + self.choice(["1", "002", "5", "65535", "65536", "700000", "9" * 19]),
            "document_type": self.choice(["invoice", "proforma", None]),
            "issued_on": self.choice(
                [
                    date(2024, 1, 31),
                    date(2024, 2, 15),
                    date(2025, 1, 1),
                    date(1499, 5, 1),
                    None,
                ]
            ),
            "client_name": self.choice(NAMES),
            "client_ic": self.choice([*"1234567", None]),
            "supplier_ic": self.choice(["01", "1", None]),
            "subtotal": self.choice(
                [Decimal(100), Decimal(-100), Decimal("123456789012.3456789012"), None]
            ),
            "tags": self.choice(["rent", "rent,car", None]),
        }
        return row | (payload if self.random() < 0.8 else {})

    def token_response(self, response_id: int) -> dict:
        valid_body = f'{{"access_token":"made-up-{response_id}"}}'
        return {
            "response_id": response_id,
            "account": self.choice(ACCOUNTS),
            "body": self.choice(
                [
                    valid_body,
                    valid_body,
                    valid_body,
                    valid_body.replace(":", ": "),
                    " " * 3990 + valid_body,
                    None,
                ]
            ),
            "received_at": self.moment(),
            "app_user": self.choice(["ann", None]),
        }

    def token_reply(self, reply_id: int) -> dict:
        credentials = f"{self.choice(['app', 'other'])}:{self.choice(SECRETS)}"
        return {
            "reply_id": reply_id,
            "auth_header": f"Basic {base64.b64encode(credentials.encode()).decode()}",
            "http_status": self.choice([200, 200, 500, None]),
            "body": self.token_response(reply_id)["body"],
        }

    def token_entry(self, token_id: int) -> dict:
        return {
            "token_id": token_id,
            "token": f"made-up-{token_id}" if self.random() < 0.9 else None,
            "crtd_dt": self.moment() if self.random() < 0.9 else None,
            "account": self.choice(ACCOUNTS),
        }
