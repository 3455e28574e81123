"""Helpers for building and writing small raw tables in tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from subledger.sources.schemas import RAW_SCHEMAS


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of `table`. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every raw table as an appendable Parquet directory. Unspecified tables are empty."""
    for table in RAW_SCHEMAS:
        append_file(data_dir, table, rows.get(table, []))
    return str(data_dir)


def append_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def calendar(first_day: str, last_day: str) -> list[dict]:
    start = date.fromisoformat(first_day)
    end = date.fromisoformat(last_day)
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [
        {"cl_year": d.year, "cl_month": d.month, "cl_day": d.day, "cl_date": d}
        for d in days
    ]


def make_subscription(
    name: str,
    account: str | None,
    start: str | None,
    end: str | None = None,
    price=10,
    **overrides,
) -> dict:
    dates = {"start_date": start, "end_date": end}
    ids = {"subscription_id": name, "account_id": account}
    return ids | dates | {"mrr_amount": Decimal(price)} | overrides


def make_churn_event(account: str | None, day: str, refund=0, **overrides) -> dict:
    ids = {"churn_event_id": f"{account}-{day}", "account_id": account}
    return ids | {"churn_date": day, "refund_amount_usd": Decimal(refund)} | overrides


def make_usage(
    subscription_id: str | None, day: str | None, count: int = 1, **overrides
) -> dict:
    ids = {"usage_id": f"{subscription_id}-{day}", "subscription_id": subscription_id}
    return (
        ids
        | {"usage_date": day, "usage_count": count, "loaded_at": datetime(2024, 1, 1)}
        | overrides
    )


def make_invoice(
    invoice_number: int,
    subscription: str | None,
    start: str,
    end: str,
    amount,
    **overrides,
) -> dict:
    """Build an invoice row issued on the first day of its billing period."""
    period = {
        "period_start": date.fromisoformat(start),
        "period_end": date.fromisoformat(end),
    }
    ids = {"invoice_id": invoice_number, "subscription_id": subscription}
    return (
        ids
        | period
        | {"issued_on": period["period_start"], "amount": Decimal(amount)}
        | overrides
    )


def make_payment(
    payment_id: int,
    invoice_id: int | None,
    attempted_at: str,
    amount,
    status="succeeded",
) -> dict:
    fields = {"payment_id": payment_id, "invoice_id": invoice_id, "status": status}
    return fields | {
        "attempted_at": datetime.fromisoformat(attempted_at),
        "amount": Decimal(amount),
    }
