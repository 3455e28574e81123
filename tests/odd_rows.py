"""Generate random, schema-valid raw tables full of edge cases. All data is synthetic.

Values come from small pools, so ties, duplicates and adjacent intervals are common. Keys are skewed:
one account and one subscription hold a third of the rows. The calendar omits days and a whole month.
"""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import calendar

UNPARSEABLE_DATES = [
    *(
        "",
        "n/a",
        "0000-00-00",
        "0000-01-01",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "2024",
    ),
    *(
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-5 ",
        "2024-01-5T",
        "+2024-1-05",
    ),
    *("02024-1-05", "２０２４-01-05", "2024/01/05", "2024-01-05T10:00:00"),
]
BOUNDARY_DATES = [
    *("2022-12-31", "2023-01-01", "2024-02-29", "2024-09-30", "2024-10-01"),
    *("2024-12-28", "2024-12-29", "2024-12-31", "2025-01-01", "2025-03-01"),
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "1969-12-31", "2999-01-01", "9999-12-31"]
TIMES_OF_DAY = [
    "",
    " 00:00:00",
    " 02:30:00",
    " 23:59:59",
    " 12:00:01",
    " 24:00:00",
    " 10:00",
]
EDGE_CASE_IDS = ["", " ", "A1", "a1 ", "é", "～", "\U0001f600"]
TIERS = ["Starter", "Team", "Business", "team", ""]
FEATURES = ["view", "edit", "export", "audit", "Edit", ""]
PRICES = ["0.00", "0.01", "10.00", "10.00", "25.50", "99.99", "-10.00", "1000000.00"]
TEXTS = [
    "",
    " \n",
    "Too costly",
    "TOO COSTLY. no exports",
    "no exports,\r\nslow",
    "遅い",
    "İ ß",
]
STATEMENTS = [
    "select 1",
    "SELECT  22\n",
    " select\t3 ",
    "É 4",
    "é 5",
    "x ٣ 6",
    "",
    "a\x0bb",
]


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


class EdgeCaseGenerator:
    """Generate tables deterministically from a seed. Even seeds add dates in years 1 and 9999."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rare_days = BOUNDARY_DATES + (EXTREME_DATES if seed % 2 == 0 else [])
        self.account_ids = [f"a{index}" for index in range(30)] + EDGE_CASE_IDS
        self.subscription_ids = [f"s{index}" for index in range(130)] + EDGE_CASE_IDS

    def tables(self) -> dict[str, list[dict]]:
        calendar_rows = [
            row
            for row in calendar("2022-10-15", "2025-01-20")
            if (row["cl_year"], row["cl_month"]) != (2023, 6)
            and self.random.random() < 0.9
        ]
        change_ids = self.random.sample(range(-50, 1000), 200)
        known_account_ids = self.account_ids[:3] + self.account_ids[6:]
        return {
            "accounts": [self._account(account_id) for account_id in known_account_ids],
            "subscriptions": [
                self._subscription(subscription_id)
                for subscription_id in self.subscription_ids
            ],
            "churn_events": self._with_copies([self._churn_event() for _ in range(70)]),
            "feature_usage": self._with_copies([self._usage() for _ in range(2500)]),
            "support_tickets": self._with_copies([self._ticket() for _ in range(400)]),
            "calendar": calendar_rows,
            "plan_features": [
                {"plan_tier": tier, "feature_name": feature}
                for level, tier in enumerate(TIERS[:3])
                for feature in FEATURES[: level + 2]
            ],
            "subscription_changes": self._with_copies(
                [self._change(n) for n in change_ids]
            ),
            "query_history": self._with_copies(
                [self._query(index) for index in range(200)]
            ),
            "landing_archives": [self._archive(index) for index in range(6)],
            "invoices": self._with_copies(
                [self._invoice(index) for index in range(150)]
            ),
            "payments": self._with_copies(
                [self._payment(index) for index in range(900)]
            ),
            "list_prices": [self._list_price(index) for index in range(40)],
        }

    def _pick(self, values):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def _skewed(self, values: list[str]) -> str | None:
        return (
            values[0]
            if self.random.random() < 1 / 3
            else self._pick([*values, "stranger"])
        )

    def _flags(self, *columns: str) -> dict:
        return {column: self._pick([True, False, False]) for column in columns}

    def _money(self) -> Decimal | None:
        return self._pick([Decimal(price) for price in PRICES])

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6) + rows[:1] * 5
        self.random.shuffle(rows)
        return rows

    def _date(self) -> date:
        offset = self.random.randrange(60) * 15 + self.random.choice(
            [0, 0, 0, 1, -1, 7]
        )
        return date(2022, 9, 1) + timedelta(offset)

    def _text(self, day: date) -> str | None:
        random_value = self.random.random()
        if random_value < 0.06:
            return self.random.choice([None, self.random.choice(UNPARSEABLE_DATES)])
        return (
            self.random.choice(self.rare_days)
            if random_value < 0.16
            else day.isoformat()
        )

    def _account(self, account_id: str) -> dict:
        text_columns = ("account_name", "industry", "country", "referral_source")
        return {
            "account_id": account_id,
            **{column: self._pick(["x", "X", "x ", ""]) for column in text_columns},
            "signup_date": self._text(self._date()),
            "plan_tier": self._pick(TIERS),
            "seats": self._pick([0, 5]),
            **self._flags("is_trial", "churn_flag"),
        }

    def _subscription(self, subscription_id: str) -> dict:
        start = self._date()
        duration_days = self.random.choice(
            [-40, -1, 0, 13, 14, 29, 58, 59, 60, 179, 364]
        )
        is_open_ended = self.random.random() < 0.25
        return {
            "subscription_id": subscription_id,
            "account_id": self._skewed(self.account_ids[:-9] + EDGE_CASE_IDS),
            "start_date": self._text(start),
            "end_date": (
                None if is_open_ended else self._text(start + timedelta(duration_days))
            ),
            "plan_tier": self._pick(TIERS),
            "seats": self._pick([0, 3, -1, 2**31 - 1, -(2**31)]),
            "mrr_amount": self._money(),
            "arr_amount": self._pick([Decimal(120), Decimal(0)]),
            "billing_frequency": self._pick(["monthly", "annual"]),
            **self._flags("is_trial", "upgrade_flag", "downgrade_flag"),
            **self._flags("churn_flag", "auto_renew_flag"),
        }

    def _churn_event(self) -> dict:
        return {
            "churn_event_id": f"c{self.random.randrange(150)}",
            "account_id": self._skewed([*self.account_ids, "only churns"]),
            "churn_date": self._text(self._date()),
            "reason_code": self._pick(["too_costly", "switched", ""]),
            "refund_amount_usd": self._money(),
            "feedback_text": self._pick(TEXTS),
            **self._flags(
                "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation"
            ),
        }

    def _usage(self) -> dict:
        day = self._date() + timedelta(self.random.choice([0, 0, 2, 3]))
        delay = timedelta(self.random.choice([0, 0, 3, 4, 500]))
        load_time = min(
            datetime.combine(day, datetime.min.time()) + delay, datetime(2024, 12, 1)
        )
        return {
            "usage_id": self._pick([f"u{self.random.randrange(400)}"]),
            "subscription_id": self._skewed(
                self.subscription_ids[:110] + EDGE_CASE_IDS
            ),
            "usage_date": self._text(day),
            "feature_name": self._pick(FEATURES),
            "usage_count": self._pick([0, 1, 1, 1, 2, 2, 5, -3, 60]),
            "usage_duration_secs": self._pick(
                [-1, 0, self.random.randrange(1000), 2**40]
            ),
            "error_count": self._pick([0, 0, 1]),
            "loaded_at": load_time + timedelta(minutes=self.random.choice([0, 0, 10])),
            **self._flags("is_beta_feature"),
        }

    def _ticket(self) -> dict:
        def make_timestamp_text(day: date) -> str | None:
            text = self._text(day)
            return text and text + self.random.choice(
                TIMES_OF_DAY[:5] * 9 + TIMES_OF_DAY
            )

        submitted = self._date()
        hours = [0.0, -0.0, -1.5, float("inf"), float("nan"), *range(1, 30)]
        return {
            "ticket_id": self._pick([f"t{self.random.randrange(60)}"]),
            "account_id": self._skewed(self.account_ids),
            "submitted_at": make_timestamp_text(submitted),
            "closed_at": make_timestamp_text(
                submitted + timedelta(self.random.choice([-1, 0, 1, 20, 50]))
            ),
            "resolution_time_hours": self._pick(hours),
            "priority": self._pick(["low", "low", "low", " low"]),
            "first_response_time_minutes": self._pick([-5, 0, 17, 2**31 - 1]),
            "satisfaction_score": self._pick([0.0, 1.0, 3.3, 5.0, 5.5, float("nan")]),
            **self._flags("escalation_flag"),
        }

    def _change(self, change_id: int) -> dict:
        subscription_id = self._skewed(self.subscription_ids[::3]) or "new"
        operation = self.random.choice("IUUUDd")
        row = (
            {"subscription_id": subscription_id}
            if operation == "D"
            else self._subscription(subscription_id)
        )
        if operation != "D" and self.random.random() < 0.5:
            row |= {"plan_tier": None, "seats": None, "mrr_amount": None}
            row["end_date"] = self.random.choice([None, "", "n/a"])
        changed_at = datetime(2025, 1, 1) + timedelta(minutes=self.random.randrange(20))
        return row | {"change_id": change_id, "op": operation, "changed_at": changed_at}

    def _query(self, index: int) -> dict:
        # Both dates are DST transitions in the time zone the tests run in.
        dst_midnight = self.random.choice(
            [datetime(2024, 3, 10), datetime(2024, 11, 3)]
        )
        start = dst_midnight + timedelta(
            minutes=self.random.choice([-60, -1, 0, 90, 150])
        )
        seconds = self._pick([-5, 0, 0.000001, 60, 3600, 3600, 86400, 300000.25])
        return {
            "query_id": f"q{index}",
            "user_name": self._skewed(self.account_ids),
            "query_type": self._pick(["SELECT", "COPY"]),
            "warehouse_name": self._pick(["small", "large"]),
            "credits_per_hour": self._pick([0, 1, 1, 16, -2]),
            "start_time": start,
            "end_time": None if seconds is None else start + timedelta(seconds=seconds),
            "execution_status": self._pick(["SUCCESS", "FAILED", "failed"]),
            "query_text": self._pick(
                STATEMENTS + [f"show {'x' * n}" for n in range(20)]
            ),
        }

    def _archive(self, index: int) -> dict:
        content = make_zip(
            {"feature_usage.csv": f"usage_id,usage_count\nu{index % 3},1\nu9,x\n"}
        )
        return {
            "archive_id": index,
            "archive_name": f"{index}.zip",
            "landed_at": datetime(2025, 1, 1 + index),
            "content": content[:-9] if index == 5 else content,
        }

    def _invoice(self, index: int) -> dict:
        start = self._date()
        duration_days = self.random.choice([-1, 0, 20, 30, 70, 364])
        return {
            "invoice_id": 2**40 + index,
            "subscription_id": self._skewed(self.subscription_ids),
            "issued_on": start + timedelta(self.random.choice([-20, 0, 0, 90])),
            "due_on": self._pick(
                [start + timedelta(days) for days in (-1, 0, 1, 29, 30)]
            ),
            "period_start": self._pick([start]),
            "period_end": self._pick([start + timedelta(duration_days)]),
            "amount": self._money(),
        }

    def _payment(self, index: int) -> dict:
        invoice_index = 0 if self.random.random() < 1 / 3 else self._pick(range(160))
        day = date(2024, 3, 31) if self.random.random() < 0.5 else self._date()
        minutes = self.random.choice([0, 1, 59, 60, 150, 1439, 1440])
        return {
            "payment_id": 2**41 + index * 7 % 900,
            "invoice_id": None if invoice_index is None else 2**40 + invoice_index,
            "attempted_at": datetime.combine(day, datetime.min.time())
            + timedelta(minutes=minutes),
            "amount": self._money(),
            "status": self._pick(
                [*["succeeded", "failed"] * 4, "pending", "Succeeded"]
            ),
            "method": self._pick(["card", "transfer"]),
            "failure_code": self._pick(["declined", "expired"]),
        }

    def _list_price(self, index: int) -> dict:
        start = date(2022, 9, 1) + timedelta(self.random.randrange(4) * 225)
        return {
            "price_id": index,
            "plan_tier": self.random.choice(TIERS[:4]),
            "billing_frequency": self.random.choice(["monthly", "annual"]),
            "valid_from": start,
            "valid_to": self.random.choice([None, start, start + timedelta(300)]),
            "seat_price": Decimal(self.random.choice(PRICES[:6])),
        }
