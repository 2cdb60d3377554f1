"""Runnable constraint checks and configuration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lucro.plans import quality
from lucro.sources.tables import TABLE_NAMES, Tables


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {n: t.get(n) for n in names}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_tables(spark, data_dir, quality.UNIQUE_KEYS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {c for c, _, p, _ in quality.FOREIGN_KEYS} | {p for _, _, p, _ in quality.FOREIGN_KEYS}
    return quality.check_foreign_keys(_tables(spark, data_dir, names))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rules(_tables(spark, data_dir, {t for t, _, _ in quality.VALUE_RULES}))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, data_dir, TABLE_NAMES))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_widths(_tables(spark, data_dir, {t for t, _, _, _ in quality.WIDTH_CHECKS}))


def site_config_json_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.site_config_json_check(Tables(spark, data_dir).web_sites)


def site_config_json_build(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.site_config_json_build(t.web_sites, t.countries)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.load_row_counts(t.base_products, t.import_lines, t.import_charges)
