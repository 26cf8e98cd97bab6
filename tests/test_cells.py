"""Wide-column operators against reference SQL and a plain dictionary model."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import cells as C
from tessera.plans import cells as P
from tests.compare import assert_same, duck

CASES = [
    (P.run_refused_puts, P.REFUSED_SQL),
    (P.run_upsert, P.UPSERT_SQL),
    (P.run_delete_cells, P.DELETE_CELLS_SQL),
    (P.run_delete_rows, P.DELETE_ROWS_SQL),
    (P.run_describe, P.DECLARED_SQL),
    (P.run_list_tables, P.LIST_TABLES_SQL),
    (P.live_cells, P.LIVE_SQL),
    (P.run_apply_changes, P.LIVE_SQL),
    (P.run_get, P.GET_SQL),
    (P.run_get_family, P.GET_FAMILY_SQL),
    (P.run_scan, P.SCAN_SQL),
    (P.run_scan_family, P.SCAN_FAMILY_SQL),
    (P.run_scan_where, P.SCAN_WHERE_SQL),
    (P.run_scan_prefix, P.SCAN_PREFIX_SQL),
    (P.run_row_counts, P.ROW_COUNTS_SQL),
    (P.run_decode, P.DECODE_SQL),
    (P.run_map_access, P.MAP_ACCESS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_scan_is_in_unsigned_key_order(spark, mid_dir):
    keys = [(r.table_name, bytes(r.row_key)) for r in P.run_scan(spark, mid_dir).collect()]
    assert keys == sorted(keys)


def test_key_list_lookup_equals_literal_lookup(spark, mid_dir):
    live = P.live_cells(spark, mid_dir)
    keys = spark.createDataFrame([("products", bytearray(k)) for k in P.DEFAULT_KEYS + (b"p1",)],
                                 "table_name string, row_key binary")
    by_join = sorted(map(tuple, C.get_rows_for(live, keys).select("row_key", "family", "qualifier", "value").collect()))
    by_list = sorted(map(tuple, P.run_get(spark, mid_dir).collect()))
    assert by_join == by_list


def test_scan_where_keep_missing(spark):
    # Made-up rows: one matches, one holds another value, one lacks the column.
    k = lambda t: bytearray(t.encode())
    cells = spark.createDataFrame(
        [("t", k("a"), "info", "cat", k("x"), 1), ("t", k("a"), "info", "name", k("A"), 2),
         ("t", k("b"), "info", "cat", k("y"), 3), ("t", k("c"), "info", "name", k("C"), 4)],
        "table_name string, row_key binary, family string, qualifier string, value binary, seq bigint")
    strict = [bytes(r.row_key) for r in C.scan_where(cells, "t", "info", "cat", b"x").collect()]
    loose = [bytes(r.row_key) for r in C.scan_where(cells, "t", "info", "cat", b"x", keep_missing=True).collect()]
    assert strict == [b"a"] and loose == [b"a", b"c"]


def test_prefix_bounds():
    assert C.prefix_bounds(b"p1") == (b"p1", b"p2")
    assert C.prefix_bounds(b"a\xff\xff") == (b"a\xff\xff", b"b")
    assert C.prefix_bounds(b"\xff") == (b"\xff", None)


def test_prefix_range_reaches_the_scan(spark, small_dir):
    plan = P.run_scan_prefix(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "row_key#" in plan and "0x7032" in plan


def test_decode_flags_bad_bytes(spark, mid_dir):
    rows = {(t, bytes(k), f, q): bytes(v) for t, k, f, q, v, _ in duck(mid_dir).execute(P.LIVE_SQL).fetchall()}
    for r in P.run_decode(spark, mid_dir).collect():
        raw = rows[(r.table_name, r.row_key.encode(), r.family, r.qualifier)]
        try:
            text, ok = raw.decode("utf-8"), True
        except UnicodeDecodeError:
            text, ok = None, False
        assert (r.value_text, r.is_utf8) == (text, ok)


def test_catalog_tables_create_and_drop(spark, small_dir):
    created = P.run_create_tables(spark, small_dir).collect()
    declared = {(r.table_name, r.family) for r in P.run_describe(spark, small_dir).collect()}
    assert {(r.table_name, r.family) for r in created} == declared
    assert sum(r.cells for r in created) == P.live_cells(spark, small_dir).count()
    dropped = P.run_drop_tables(spark, small_dir).collect()
    assert not any(r.still_exists for r in dropped)


# ---- dictionary model -----------------------------------------------------------------------

KEYS = [b"k1", b"k10", b"k2"]
FAMS = ["a", "b", "zz"]  # zz is not declared
QUALS = ["x", "y"]


def model(store, changes, declared):
    live = {}
    for t, k, f, q, v, s in store:
        if (t, f) in declared:
            live[(t, k, f, q)] = (v, s)
    for seq, t, k, f, q, v, op in sorted(changes):
        if op == "put" and (t, f) in declared:
            live[(t, k, f, q)] = (v, seq)
        elif op == "delete_cell":
            live.pop((t, k, f, q), None)
        elif op == "delete_row":
            for key in [c for c in live if c[:2] == (t, k)]:
                live.pop(key)
    return {key + val for key, val in live.items()}


change_st = st.tuples(st.sampled_from(KEYS), st.sampled_from(FAMS), st.sampled_from(QUALS),
                      st.sampled_from(["put", "put", "delete_cell", "delete_row"]), st.binary(max_size=2))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(FAMS[:2]), st.sampled_from(QUALS),
                          st.binary(max_size=2)), max_size=6, unique_by=lambda c: c[:3]),
       st.lists(change_st, max_size=12))
def test_apply_equals_dictionary_model(spark, store_cells, change_list):
    store = [("t", k, f, q, v, i) for i, (k, f, q, v) in enumerate(store_cells)]
    changes = []
    for j, (k, f, q, op, v) in enumerate(change_list):
        seq = 100 + j
        if op == "delete_row":
            changes.append((seq, "t", k, None, None, None, op))
        elif op == "delete_cell":
            changes.append((seq, "t", k, f, q, None, op))
        else:
            changes.append((seq, "t", k, f, q, v, op))
    declared = {("t", "a"), ("t", "b")}
    store_df = spark.createDataFrame(store, "table_name string, row_key binary, family string, qualifier string, value binary, seq bigint")
    change_df = spark.createDataFrame(list(reversed(changes)), "seq bigint, table_name string, row_key binary, family string, qualifier string, value binary, op string")
    tables = spark.createDataFrame([("t", ["a", "b", "a"])], "table_name string, families array<string>")
    got = {(r.table_name, bytes(r.row_key), r.family, r.qualifier, bytes(r.value), r.seq)
           for r in C.apply_changes(store_df, change_df, C.declared_families(tables)).collect()}
    want = model(store, changes, declared)
    assert got == {(t, k, f, q, bytes(v), s) for t, k, f, q, v, s in want}
