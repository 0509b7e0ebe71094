"""Every query that has expected-result SQL must return what DuckDB returns for it.

The SQL constants live next to the query code (`<NAME>_SQL` beside
`<name>_job`); DuckDB runs them over views of the same Parquet files.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from tracelens.plans import (
    disk,
    ingest,
    load,
    machines,
    programs,
    quality,
    reliability,
    runs,
    state,
    tasks,
    usage,
    warehouse,
)
from tracelens.streaming import jobs as streaming

MODULES = [machines, tasks, disk, usage, runs, load, reliability, programs, quality, state,
           ingest, warehouse, streaming]
# Jobs that write to the shared folder are covered too; they are just slower.
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


def _canon(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif type(v).__name__ == "Decimal":
                vals.append(int(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: repr(tuple(round(x, 4) if isinstance(x, float) else x
                                                for x in r)))


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if (isinstance(x, (int, float)) and isinstance(y, (int, float))
                    and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)):
                continue
            return False
    return True


def _duck(trace_dir: str):
    con = duckdb.connect()
    for path in glob.glob(f"{trace_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trace(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _duck(folder)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_expected_sql(spark, trace, module, name):
    folder, con = trace
    job = getattr(module, f"{name}_job")
    sql = getattr(module, f"{name.upper()}_SQL")
    df = job(spark, folder)
    got = _canon(tuple(r) for r in df.collect())
    want_rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert _same(got, _canon(want_rows))


def test_every_sql_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("heavy", [2, 8], ids=["all_keys_shared_out", "some_keys_shared_out"])
@pytest.mark.parametrize("name", ["eviction_probability", "task_event_pairs", "machine_downtime",
                                  "task_wait_times_by_class", "machine_state_intervals"])
def test_hot_key_path_matches_sql(spark, trace, monkeypatch, heavy, name):
    from tracelens.operators import sequences

    # Keys with a few rows count as hot, so that their path runs on real data.
    monkeypatch.setattr(sequences, "HEAVY_KEY_ROWS", heavy)
    monkeypatch.setattr(sequences, "HOT_KEY_SAMPLE", 1.0)
    module = machines if name.startswith("machine") else tasks
    test_query_matches_expected_sql(spark, trace, module, name)
