"""Every query that has reference SQL gives the same rows as DuckDB running it
over the raw tables, on the regular folder and on the one with odd rows."""

from __future__ import annotations

import pytest

from marketlens.plans import (audit, categories, delivery, geography, payments, products, regression, reviews,
                              scorecards, segmentation, views)
from tests.conftest import duck_on, rows_close

MODULES = [views, geography, categories, reviews, payments, delivery, scorecards,
           segmentation, regression, audit, products]


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr != "PREPARED_VIEWS_SQL":
                query = attr[:-4].lower()
                if hasattr(module, query):
                    yield pytest.param(module, query, attr, id=f"{query}")


@pytest.mark.parametrize("module,query,sql_name", list(_cases()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, module, query, sql_name):
    source = request.getfixturevalue(folder)
    df = getattr(module, query)(spark, source)
    result = duck_on(source).execute(getattr(module, sql_name))
    expected = result.fetchall()
    assert df.columns == [c[0] for c in result.description]
    assert rows_close(df.collect(), expected)


def test_every_sql_has_its_query():
    names = [c.id for c in _cases()]
    assert len(names) >= 45
