"""Every query that carries DuckDB SQL must return the same rows as that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import stintwise.plans as plans_pkg
from tests.oracle import compare


def _oracle_pairs():
    pairs = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"stintwise.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return pairs


@pytest.mark.parametrize("query,sql", _oracle_pairs())
def test_query_matches_sql(spark, sf_dir, query, sql):
    problem = compare(query(spark, sf_dir), sql, sf_dir)
    assert problem is None, problem


@pytest.mark.parametrize("query,sql", _oracle_pairs())
def test_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    """The same comparison over the small copy with nulls, repeats and repeated keys."""
    problem = compare(query(spark, odd_dir), sql, odd_dir)
    assert problem is None, problem
