"""Registry of named queries and streaming jobs, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import queries as models
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.reports import queries as reports
from tillbook.sales import queries as sales
from tillbook.sources.inbox import read_inbox
from tillbook.sources.lake import Lake, create_lake
from tillbook.sources.tables import SalesTables, read_sales_tables, table_path
from tillbook.stock import queries as stock
from tillbook.streaming.alerts import CancellationAlerts, SilenceAlerts
from tillbook.streaming.consolidation import ConsolidationJob
from tillbook.streaming.job import StreamJob
from tillbook.streaming.resends import ResendFilter
from tillbook.streaming.tables import DailySales, OrderUpsert, ProductMart

RESULTS_DIR = "results"

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, plans, quality, reports, stock, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}

STREAMS: dict[str, Callable[[Lake, SalesTables], StreamJob]] = {
    "consolidation": lambda lake, tables: ConsolidationJob(lake, tables.dimensions),
    "product_mart": ProductMart,
    "resend_filter": lambda lake, _: ResendFilter(lake),
    "order_upsert": lambda lake, _: OrderUpsert(lake),
    "daily_sales": lambda lake, _: DailySales(lake),
    "cancellation_alerts": lambda lake, _: CancellationAlerts(lake),
    "silence_alerts": lambda lake, _: SilenceAlerts(lake),
}


def summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def parse_settings(name: str, raw_settings: Mapping[str, str]) -> dict[str, Any]:
    """Parse string settings into keyword arguments using the query's type hints."""
    type_hints = get_type_hints(QUERIES[name])
    valid_keys = [
        key
        for key in type_hints
        if key not in ("spark", "data_dir", "output_root", "return")
    ]
    unknown_keys = sorted(set(raw_settings) - set(valid_keys))
    if unknown_keys:
        choices = ", ".join(valid_keys) or "none"
        raise ValueError(f"{name} has no setting {unknown_keys[0]}; it has: {choices}")
    return {
        key: _parse_value(text, type_hints[key]) for key, text in raw_settings.items()
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_root: str, **settings: Any
) -> DataFrame:
    """Run a query, overwrite `<output_root>/results/<name>` and return the stored result."""
    query = QUERIES[name]
    if "output_root" in inspect.signature(query).parameters:
        settings["output_root"] = output_root
    result_df = query(spark, data_dir, **settings)
    return create_lake(spark, data_dir, output_root).overwrite(
        result_df, RESULTS_DIR, name
    )


def open_stream(
    spark: SparkSession, name: str, data_dir: str, output_root: str
) -> tuple[StreamJob, list[DataFrame]]:
    """Return the named streaming job and a file stream for each of its input tables."""
    job = STREAMS[name](
        create_lake(spark, data_dir, output_root), read_sales_tables(spark, data_dir)
    )
    return job, [
        read_inbox(spark, table_path(data_dir, table), table) for table in job.reads
    ]


def _parse_value(text: str, target_type: Any) -> Any:
    if get_origin(target_type) is tuple:
        return tuple(
            _parse_value(part, get_args(target_type)[0]) for part in text.split(",")
        )
    return {date: date.fromisoformat, int: int}.get(target_type, str)(text)
