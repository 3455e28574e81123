"""Tests for invoices, payments and list prices against hand-computed results."""

from datetime import date
from decimal import Decimal

from subledger.plans import billing
from subledger.sources.stored import StoredTable
from subledger.streaming import stream_failed_payments
from subledger.streaming.payments import failure_cases
from tests.compare import format_rows
from tests.tables import (
    append_file,
    make_invoice,
    make_payment,
    make_subscription,
    write_tables,
)
from tests.tasks import collect_plan_metrics


def test_allocation_truncates_toward_zero_with_remainder_in_last_month(
    spark, tmp_path, warehouse
):
    data = write_tables(
        tmp_path,
        subscriptions=[make_subscription("s", "a", "2024-09-30", price="33.33")],
        invoices=[
            *[make_invoice(1, "s", "2024-10-31", "2024-12-01", 100)] * 2,
            make_invoice(2, "stranger", "2024-11-01", "2025-01-31", "-0.05"),
            make_invoice(3, "s", "2024-10-02", "2024-10-01", 9),
        ],
        payments=[
            *[make_payment(1, 1, "2025-06-01", "99.99")] * 2,
            make_payment(2, 1, "2024-11-01", 1, "failed"),
            make_payment(3, 3, "2024-11-01", 9),
            make_payment(4, None, "2024-11-01", 4),
        ],
    )
    assert format_rows(billing.invoice_reconciliation(spark, data, warehouse)) == [
        "s 2024-09-01 33.33 0.00 0.00 unbilled settled",
        "s 2024-10-01 33.33 33.33 33.33 billed settled",
        "s 2024-11-01 33.33 33.33 33.33 billed settled",
        "s 2024-12-01 33.33 33.34 33.33 overbilled unpaid",
        "stranger 2024-11-01 0.00 -0.01 0.00 underbilled overpaid",
        "stranger 2024-12-01 0.00 -0.01 0.00 underbilled overpaid",
    ]
    assert format_rows(StoredTable(spark, f"{warehouse}/unmatched_billing").read()) == [
        "3 reversed_period 9.00 1 9.00",
        "None no_invoice 0.00 1 4.00",
    ]


def test_receivable_balance_ages_closes_and_reopens(spark, tmp_path):
    data = write_tables(
        tmp_path,
        subscriptions=[make_subscription("s", "a", None)],
        invoices=[
            make_invoice(
                1, "s", "2024-08-01", "2024-08-31", 100, due_on=date(2024, 8, 31)
            ),
            make_invoice(2, "stranger", "2024-12-31", "2024-12-31", 10),
        ],
        payments=[
            make_payment(1, 1, "2024-10-31 23:59", 40),
            make_payment(2, 1, "2024-11-01", 60),
            make_payment(3, 1, "2024-12-05", -25),
            make_payment(4, 2, "2024-10-01", 15),
        ],
    )
    assert format_rows(billing.receivables_aging(spark, data)) == [
        "None 2024-12-31 1 0.00 0.00 0.00 0.00 0.00 -5.00 -5.00",
        "a 2024-08-31 1 100.00 0.00 0.00 0.00 0.00 0.00 100.00",
        "a 2024-09-30 1 0.00 100.00 0.00 0.00 0.00 0.00 100.00",
        "a 2024-10-31 1 0.00 0.00 0.00 60.00 0.00 0.00 60.00",
        "a 2024-12-31 1 0.00 0.00 0.00 0.00 25.00 0.00 25.00",
    ]


def test_uses_latest_list_price_valid_on_start_date(spark, tmp_path):
    product = {"plan_tier": "Team", "billing_frequency": "annual"}
    offer = product | {"valid_from": date(2024, 10, 1), "valid_to": date(2024, 10, 31)}
    start_dates = {
        "in offer": "2024-10-31",
        "after": "2024-11-01",
        "next year": "2025-02-01",
    }
    data = write_tables(
        tmp_path,
        list_prices=[
            product
            | {
                "price_id": 9,
                "valid_from": date(2024, 1, 1),
                "seat_price": Decimal(20),
            },
            offer | {"price_id": 2, "seat_price": Decimal(1)},
            offer | {"price_id": 3, "seat_price": Decimal(10)},
        ],
        subscriptions=[
            *(
                make_subscription(name, "a", start, seats=2, **product)
                for name, start in start_dates.items()
            ),
            make_subscription("unlisted", "a", "2023-12-31", seats=2, **product),
            make_subscription(
                "trial", "a", "2024-11-01", seats=2, is_trial=True, **product
            ),
            make_subscription(
                "in full", "a", "2024-11-01", price=40, seats=2, **product
            ),
        ],
    )
    assert format_rows(billing.underpriced_subscriptions(spark, data)) == [
        "after a Team 10.00 40.00 30.00 0.75 60.00",
        "in offer a Team 10.00 20.00 10.00 0.5 30.00",
        "next year a Team 10.00 40.00 30.00 0.75 0.00",
    ]


def test_late_events_extend_and_split_failure_case(spark, tmp_path, warehouse):
    def append_and_get_cases(*payments: dict) -> list[str]:
        append_file(data, "payments", list(payments))
        cases = stream_failed_payments(spark, data, warehouse)
        return format_rows(cases, "case_id", "failures", "recovered_usd")

    data = write_tables(tmp_path)
    failed = {n: make_payment(n, 1, f"2024-05-0{n}", 10, "failed") for n in (1, 2, 4)}
    other_invoice_failure = make_payment(9, 2, "2024-05-01", 10, "failed")
    assert append_and_get_cases(failed[2], failed[4], other_invoice_failure) == [
        "2 2 None",
        "9 1 None",
    ]
    late_payments = (
        failed[1],
        failed[4],
        make_payment(3, 1, "2024-05-04", 7),
        make_payment(5, 1, "2024-05-05", -7),
    )
    assert append_and_get_cases(*late_payments) == ["1 2 7.00", "4 1 None", "9 1 None"]


def test_sorts_only_invoices_with_failures_without_redundant_sorts(
    spark, as_if_large, tmp_path, warehouse, monkeypatch
):
    def spy_on_failure_cases(charges):
        captured_inputs.append(spark.createDataFrame(charges.toArrow(), charges.schema))
        return failure_cases(charges)

    captured_inputs = []
    monkeypatch.setattr(
        "subledger.streaming.payments.failure_cases", spy_on_failure_cases
    )
    successful_payments = [
        make_payment(100 + n, n, "2024-05-02", 10) for n in range(1, 51)
    ]
    data = write_tables(tmp_path, payments=successful_payments)
    assert stream_failed_payments(spark, data, warehouse).count() == 0

    # Four failure cases: one ends in the next hour, two fall within that hour, one ends the next day.
    times = [
        "09:59",
        "10:00",
        "10:01",
        "10:02",
        "10:03",
        "10:04",
        "10:05",
        "10:06",
        "11:00",
    ]
    late_payments = [
        make_payment(
            n, 1, f"2024-05-01 {time}", n, "succeeded" if n in (3, 5, 7) else "failed"
        )
        for n, time in enumerate(times, 1)
    ]
    append_file(data, "payments", late_payments)
    cases = stream_failed_payments(spark, data, warehouse)
    assert format_rows(cases, "case_id", "failures", "recovered_usd") == [
        "1 2 3.00",
        "4 1 5.00",
        "6 1 7.00",
        "8 2 10.00",
    ]
    assert [charges.count() for charges in captured_inputs] == [0, 10]
    sort_times = collect_plan_metrics(failure_cases(captured_inputs[-1]), "sortTime")
    assert len(sort_times) <= 4
