"""Registry of all jobs, by module and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from subledger import streaming
from subledger.plans import (
    billing,
    cost,
    customers,
    leakage,
    learning,
    loading,
    marts,
    models,
    product,
    quality,
    revenue,
    staging,
)

JOB_MODULES = (
    loading,
    staging,
    models,
    marts,
    quality,
    revenue,
    billing,
    leakage,
    customers,
    product,
    cost,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
