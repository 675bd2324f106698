"""Registry of all plans, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waitlens.plans import (
    audits,
    calendars,
    curation,
    dashboard,
    live,
    models,
    names,
    rides,
    streams,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: member
    for module in (
        curation,
        warehouse,
        dashboard,
        calendars,
        live,
        audits,
        names,
        rides,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
