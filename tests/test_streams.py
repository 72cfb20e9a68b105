"""Stream forms equal the batch jobs over the rows not set aside, whatever the micro-batch cuts,
and a stop/restart in the middle repeats and loses nothing."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from shoplens.plans import cart_changes, logins, order_status, stock_log
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import Tables
from shoplens.streaming import jobs as sj


def split_into_files(src: str, out_dir: str, cuts: list[int]) -> list[str]:
    """Write consecutive slices of ``src`` as separate files with rising modification times."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    bounds = [0] + cuts + [table.num_rows]
    paths = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(out_dir, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def kept_ids(src: str, time_col: str, id_col: str, lateness: dt.timedelta) -> set:
    """Ids of rows not set aside: no more than ``lateness`` behind the largest earlier time."""
    rows = pq.read_table(src, columns=[id_col, time_col]).to_pylist()
    seen, kept = None, set()
    for r in rows:
        ts = r[time_col]
        if not (ts is not None and seen is not None and ts < seen - lateness):
            kept.add(r[id_col])
        if ts is not None:
            seen = ts if seen is None else max(seen, ts)
    return kept


CASES = {
    "stock_movements": (lambda s, t: (sj.stock_rule(t), "variant_id is null"), stock_log.alerts_of,
                        lambda t, rows: stock_log.low_stock_crossings(t, rows)),
    "login_attempts": (lambda s, t: (sj.login_rule(t), "true"), lambda t, df: logins.locks_of(df),
                       lambda t, rows: logins.account_lockouts(t, rows)),
    "cart_changes": (lambda s, t: (sj.cart_rule(t), "true"),
                     lambda t, df: df.select("change_id", "cart_id", "status", "quantity_after"),
                     lambda t, rows: cart_changes.upsert_cart_items(t, rows)),
}


def batch_result(spark, data_dir, table, fn):
    time_col, id_col, lateness = sj.LOGS[table]
    keep = kept_ids(f"{data_dir}/{table}.parquet", time_col, id_col, lateness)
    t = Tables(spark, data_dir)
    ids = spark.createDataFrame([(k,) for k in keep], f"{id_col} long")
    return sorted(tuple(r) for r in fn(t, t.log(table).join(ids, id_col, "left_semi")).collect())


@pytest.mark.parametrize("table", sorted(CASES))
def test_stream_equals_batch_over_kept_rows(spark, sf_dir, tmp_path, table):
    make, result, fn = CASES[table]
    n = pq.ParquetFile(f"{sf_dir}/{table}.parquet").metadata.num_rows
    src = str(tmp_path / "in")
    split_into_files(f"{sf_dir}/{table}.parquet", src, [n // 7, n // 2, n // 2 + 3])
    t = Tables(spark, sf_dir)
    stream = sj.log_stream(spark, sf_dir, table, src, str(tmp_path / "run"))
    rule, condition = make(stream, t)
    got = sorted(tuple(r) for r in result(t, sj.to_the_end(stream, rule, condition)).collect())
    assert got == batch_result(spark, sf_dir, table, fn) and got


def test_restarts_lose_and_repeat_nothing(spark, sf_dir, tmp_path):
    """Files arrive one by one; after each, both queries start anew from their checkpoints."""
    table = "stock_movements"
    _, result, fn = CASES[table]
    n = pq.ParquetFile(f"{sf_dir}/{table}.parquet").metadata.num_rows
    parts = split_into_files(f"{sf_dir}/{table}.parquet", str(tmp_path / "all"), [n // 3, 2 * n // 3])
    live = tmp_path / "live"
    live.mkdir()
    t = Tables(spark, sf_dir)
    seen = []
    for i, p in enumerate(parts):
        os.link(p, live / os.path.basename(p))
        os.utime(live / os.path.basename(p), (1_000_000 + i, 1_000_000 + i))
        stream = sj.log_stream(spark, sf_dir, table, str(live), str(tmp_path / "run"))
        stream.judge_available()
        seen.append(stream.apply(sj.stock_rule(t), "applied").count())
    assert 0 < seen[0] < seen[1] < seen[2]
    stream.end("variant_id is null")
    rows = stream.apply(sj.stock_rule(t), "applied")
    assert rows.count() == rows.select("movement_id").distinct().count() > seen[2]
    assert sorted(tuple(r) for r in result(t, rows).collect()) == batch_result(spark, sf_dir, table, fn)


def test_repeated_batch_counts_once(spark, sf_dir, tmp_path):
    """A batch judged again after a failure leaves its events twice."""
    table = "stock_movements"
    _, result, fn = CASES[table]
    t = Tables(spark, sf_dir)
    stream = sj.log_stream(spark, sf_dir, table, root=str(tmp_path / "run"))
    stream.judge_available()
    again = stream.arrivals().select(*SCHEMAS[table].fieldNames(), "late")
    again.write.partitionBy("late").parquet(f"{stream.arrived}/batch=0/attempt=second")
    stream.end("variant_id is null")
    got = sorted(tuple(r) for r in result(t, stream.apply(sj.stock_rule(t), "applied")).collect())
    assert got == batch_result(spark, sf_dir, table, fn)


def test_late_rows_are_set_aside(spark, odd_dir, tmp_path):
    table = "login_attempts"
    time_col, id_col, lateness = sj.LOGS[table]
    src = str(tmp_path / "in")
    n = pq.ParquetFile(f"{odd_dir}/{table}.parquet").metadata.num_rows
    split_into_files(f"{odd_dir}/{table}.parquet", src, [n // 4, n // 2])
    stream = sj.log_stream(spark, odd_dir, table, src, str(tmp_path / "run"))
    stream.judge_available()
    kept = kept_ids(f"{odd_dir}/{table}.parquet", time_col, id_col, lateness)
    all_ids = {r[id_col] for r in pq.read_table(f"{odd_dir}/{table}.parquet", columns=[id_col]).to_pylist()}
    assert {r[id_col] for r in stream.arrivals().where("not late").collect()} == kept
    assert all_ids - kept <= {r[id_col] for r in stream.set_aside().collect()}
    assert SCHEMAS[table].fieldNames() == stream.set_aside().columns


def test_status_times_of_a_table_in_part_files(spark, odd_dir, tmp_path):
    table = "order_status_history"
    n = pq.ParquetFile(f"{odd_dir}/{table}.parquet").metadata.num_rows
    split_into_files(f"{odd_dir}/{table}.parquet", str(tmp_path / f"{table}.parquet"), [n // 3])
    got = sorted(tuple(r) for r in sj.order_status_times_stream(spark, str(tmp_path)).collect())
    assert got == batch_result(spark, odd_dir, table, lambda t, rows: order_status.order_status_times(t, rows))
