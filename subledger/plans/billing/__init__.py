"""Reports on invoices, payments and list prices."""

from subledger.plans.billing.pricing import underpriced_subscriptions
from subledger.plans.billing.receivables import receivables_aging
from subledger.plans.billing.reconciliation import (
    invoice_reconciliation,
    unmatched_billing,
)

__all__ = [
    "invoice_reconciliation",
    "receivables_aging",
    "underpriced_subscriptions",
    "unmatched_billing",
]
