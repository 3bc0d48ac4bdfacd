"""Every query that has a SQL statement of its result beside it must agree with DuckDB.

A query function ``name`` in ``lakeshore.plans.<module>`` is paired with the
constant ``NAME_SQL`` of the same module. Each pair runs on the scale-0.01
tables and on the small table set with nulls, repeats and repeated keys.
"""

import importlib
import pkgutil

import pytest

import lakeshore.plans
from tests.oracle import compare


def _pairs():
    out = []
    for info in pkgutil.iter_modules(lakeshore.plans.__path__):
        mod = importlib.import_module(f"lakeshore.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    compare(fn(spark, base), sql, base)
