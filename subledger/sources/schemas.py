"""Declared schemas of the raw tables. Exported dates remain strings until staging."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_MONEY = DecimalType(18, 2)
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SUBSCRIPTION_COLUMNS = {
    "subscription_id": _TEXT,
    "account_id": _TEXT,
    "start_date": _TEXT,
    "end_date": _TEXT,
    "plan_tier": _TEXT,
    "seats": _INT,
    "mrr_amount": _MONEY,
    "arr_amount": _MONEY,
    "is_trial": _BOOLEAN,
    "upgrade_flag": _BOOLEAN,
    "downgrade_flag": _BOOLEAN,
    "churn_flag": _BOOLEAN,
    "billing_frequency": _TEXT,
    "auto_renew_flag": _BOOLEAN,
}

RAW_SCHEMAS = {
    "accounts": _schema(
        account_id=_TEXT,
        account_name=_TEXT,
        industry=_TEXT,
        country=_TEXT,
        signup_date=_TEXT,
        referral_source=_TEXT,
        plan_tier=_TEXT,
        seats=_INT,
        is_trial=_BOOLEAN,
        churn_flag=_BOOLEAN,
    ),
    "subscriptions": _schema(**_SUBSCRIPTION_COLUMNS),
    "churn_events": _schema(
        churn_event_id=_TEXT,
        account_id=_TEXT,
        churn_date=_TEXT,
        reason_code=_TEXT,
        refund_amount_usd=_MONEY,
        preceding_upgrade_flag=_BOOLEAN,
        preceding_downgrade_flag=_BOOLEAN,
        is_reactivation=_BOOLEAN,
        feedback_text=_TEXT,
    ),
    "feature_usage": _schema(
        usage_id=_TEXT,
        subscription_id=_TEXT,
        usage_date=_TEXT,
        feature_name=_TEXT,
        usage_count=_BIGINT,
        usage_duration_secs=_BIGINT,
        error_count=_BIGINT,
        is_beta_feature=_BOOLEAN,
        loaded_at=_TIMESTAMP,
    ),
    "support_tickets": _schema(
        ticket_id=_TEXT,
        account_id=_TEXT,
        submitted_at=_TEXT,
        closed_at=_TEXT,
        resolution_time_hours=_DOUBLE,
        priority=_TEXT,
        first_response_time_minutes=_INT,
        satisfaction_score=_DOUBLE,
        escalation_flag=_BOOLEAN,
    ),
    "calendar": _schema(cl_year=_INT, cl_month=_INT, cl_day=_INT, cl_date=_DATE),
    "plan_features": _schema(plan_tier=_TEXT, feature_name=_TEXT),
    "subscription_changes": _schema(
        change_id=_BIGINT, op=_TEXT, changed_at=_TIMESTAMP, **_SUBSCRIPTION_COLUMNS
    ),
    "query_history": _schema(
        query_id=_TEXT,
        user_name=_TEXT,
        query_type=_TEXT,
        warehouse_name=_TEXT,
        credits_per_hour=_INT,
        start_time=_TIMESTAMP,
        end_time=_TIMESTAMP,
        execution_status=_TEXT,
        query_text=_TEXT,
    ),
    "landing_archives": _schema(
        archive_id=_BIGINT,
        archive_name=_TEXT,
        landed_at=_TIMESTAMP,
        content=BinaryType(),
    ),
    "invoices": _schema(
        invoice_id=_BIGINT,
        subscription_id=_TEXT,
        issued_on=_DATE,
        due_on=_DATE,
        period_start=_DATE,
        period_end=_DATE,
        amount=_MONEY,
    ),
    "payments": _schema(
        payment_id=_BIGINT,
        invoice_id=_BIGINT,
        attempted_at=_TIMESTAMP,
        amount=_MONEY,
        status=_TEXT,
        method=_TEXT,
        failure_code=_TEXT,
    ),
    "list_prices": _schema(
        price_id=_BIGINT,
        plan_tier=_TEXT,
        billing_frequency=_TEXT,
        valid_from=_DATE,
        valid_to=_DATE,
        seat_price=_MONEY,
    ),
}

# Tables exported by the source systems, which may also be delivered in archives.
EXPORTED_TABLES = (
    "accounts",
    "subscriptions",
    "churn_events",
    "feature_usage",
    "support_tickets",
)


def exported_fields(table: str) -> list[StructField]:
    """Return the fields of `table` as exported by its source system, excluding `loaded_at`."""
    return [field for field in RAW_SCHEMAS[table] if field.name != "loaded_at"]


def exported_columns(table: str) -> list[str]:
    """Return the names of `exported_fields(table)`; the first is the table's ID column."""
    return [field.name for field in exported_fields(table)]
