"""Runnable jobs for the monthly accounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lucro.plans import accounts
from lucro.sources.tables import Tables


def month_end_stock_value(spark: SparkSession, data_dir: str, month_ends: Sequence[dt.date] | None = None) -> DataFrame:
    """Stock value per product at each month end, by default those of 2024 and 2025."""
    t = Tables(spark, data_dir)
    return accounts.month_end_stock_value(t.import_lines, t.stock_movements, month_ends or accounts.month_ends(2024, 2025))


def import_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return accounts.import_receipt_match(t.import_lines, t.stock_movements)


def sales_tax_return(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return accounts.sales_tax_return(t.sale_orders, t.web_sites, t.countries)


def list_price_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return accounts.list_price_margin(t.listings, t.price_history, t.fx_rates, t.import_lines, t.base_products)
