"""Every job that has a DuckDB statement returns exactly what the statement returns.

The statements restate each definition over the raw exports; DuckDB runs them on
the same Parquet files the Spark jobs read.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from shoplens.operators import (analyses_sql, cleaning_sql, defects_sql, history_sql, insights_sql, mining_sql,
                                profiles_sql, reports_sql)
from shoplens.plans import queries as Q
from shoplens.streaming import jobs_sql

MODULES = [analyses_sql, cleaning_sql, reports_sql, profiles_sql, defects_sql, mining_sql, jobs_sql,
           insights_sql, history_sql]
TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "report_requests",
          "shop_order_batches"]

#: Shared fragments that are not statements of a job.
FRAGMENTS = {"LOADED_TABLES_SQL", "STATUSES_SQL", "TYPES_SQL"}

STATEMENTS = {name[:-4].lower(): (module, name) for module in MODULES for name in dir(module)
              if name.endswith("_SQL") and name.isupper() and name not in FRAGMENTS
              and hasattr(Q, name[:-4].lower())}


def _normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=repr)


#: Data folders compared: the smallest size, and (where present) the copy with
#: NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    found = {}
    for folder in FOLDERS:
        if not os.path.isdir(f"{data_root}/{folder}"):
            continue
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{folder}/{t}.parquet'")
        found[folder] = con
    return found


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement(spark, ducks, data_root, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    module, attr = STATEMENTS[name]
    expected = ducks[folder].execute(getattr(module, attr)).fetchall()
    got = getattr(Q, name)(spark, f"{data_root}/{folder}").collect()
    assert _rows(got) == _rows(expected)
