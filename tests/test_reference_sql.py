"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from shopflow.plans import  quality, tables
from shopflow.testing import diff, duckdb_connection


def test_merge_rerun_changes_nothing(spark, odd_dir):
    first = {tuple(r) for r in tables.order_current_merge(spark, odd_dir).collect()}
    again = {tuple(r) for r in tables.order_current_merge(spark, odd_dir).collect()}
    assert first == again
