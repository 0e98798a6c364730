"""Scan-based queries cut into many blocks still equal their reference SQL."""

import inspect
import os

import pytest

from eventide.plans.reference import reference_sql
from tests.compare import diff_report, duck, duck_rows, spark_rows
from tests.conftest import data_root
from tests.registry import MODULES

BLOCKED = sorted(
    name
    for m in MODULES
    for name, fn in vars(m).items()
    if callable(fn)
    and not name.startswith(("run_", "_"))
    and "rows_per_block" in inspect.signature(fn).parameters
    and reference_sql(name) is not None
)


@pytest.mark.parametrize("name", BLOCKED)
def test_many_blocks_match_reference(spark, name):
    from tests.registry import plan

    source = os.path.join(data_root(), "sf0.01")
    df = plan(name)(spark, source, rows_per_block=500)
    cols, expected = duck_rows(duck(source), reference_sql(name))
    got = spark_rows(df)
    assert df.columns == cols
    assert got == expected, diff_report(got, expected)
