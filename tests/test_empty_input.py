"""Every query runs on empty tables and returns no rows (the audit returns zero counts)."""

import inspect
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.registry import MODULES

TABLES = ["tag_feed", "chat_feed", "code_feed", "dict_snapshots", "word_lines", "timed_words", "tick_lines", "readings"]

QUERIES = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in MODULES
    for name, fn in vars(m).items()
    if inspect.isfunction(fn)
    and fn.__module__ == m.__name__
    and not name.startswith(("run_", "_"))
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        table = pq.read_table(os.path.join(data_root(), "sf0.001", f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(d, f"{t}.parquet"))
    return str(d)


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_empty_tables(spark, empty_dir, module, name):
    fn = next(getattr(m, name) for m in MODULES if m.__name__.endswith(module))
    rows = fn(spark, empty_dir).collect()
    if name == "lateness_policy_audit":
        assert len(rows) == 15 and all(r.n == 0 for r in rows)
    else:
        assert rows == []
