import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.plans.checks import QualityGateError, quality_gate
from ledgerline.plans.etl import latest_changes
from ledgerline.sinks.lake import dated_backup
from ledgerline.sinks.tables import warehouse_init
from ledgerline.sinks.warehouse import ConcurrentWriteError, Warehouse, split_by_age

SCHEMA = "k int, a string, b string"


def test_upsert_overwrites_listed_columns_with_nulls(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1, "a", "x")], SCHEMA), "raw_data.t")
    batch = spark.createDataFrame([(1, None, "y"), (2, "b", "z")], SCHEMA)
    wh.upsert(batch, "raw_data.t", ["k"], update_columns=["a"])
    assert sorted(tuple(r) for r in wh.read("raw_data.t").collect()) == [(1, None, "x"), (2, "b", "z")]


def test_upsert_is_idempotent_and_null_keys_never_match(spark, scratch):
    wh = Warehouse(spark, scratch)
    batch = spark.createDataFrame([(1, "a", "x"), (None, "n", "n")], SCHEMA)
    wh.upsert(batch, "raw_data.t", ["k"])
    first = sorted(map(tuple, wh.read("raw_data.t").collect()), key=str)
    wh.upsert(spark.createDataFrame([(1, "a", "x")], SCHEMA), "raw_data.t", ["k"])
    assert sorted(map(tuple, wh.read("raw_data.t").collect()), key=str) == first
    wh.upsert(spark.createDataFrame([(None, "m", "m"), (None, "o", "o")], SCHEMA), "raw_data.t", ["k"])
    assert wh.read("raw_data.t").where("k IS NULL").count() == 3


def test_first_load_rejects_repeated_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError):
        wh.upsert(spark.createDataFrame([(2, "a", "x"), (2, "b", "y")], SCHEMA), "raw_data.n", ["k"])
    assert not wh.exists("raw_data.n")


def test_upsert_rejects_repeated_keys_and_empty_key_list(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1, "a", "x")], SCHEMA), "raw_data.t")
    with pytest.raises(ValueError):
        wh.upsert(spark.createDataFrame([(2, "a", "x"), (2, "b", "y")], SCHEMA), "raw_data.t", ["k"])
    with pytest.raises(ValueError):
        wh.upsert(spark.createDataFrame([(3, "a", "x")], SCHEMA), "raw_data.t", [])
    assert [tuple(r) for r in wh.read("raw_data.t").collect()] == [(1, "a", "x")]


def test_upsert_with_precedence_keeps_the_newer_row(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k int, v string, ts int"
    wh.upsert(spark.createDataFrame([(1, "new", 5)], schema), "raw_data.p", ["k"], precedence=["ts"])
    wh.upsert(spark.createDataFrame([(1, "old", 3)], schema), "raw_data.p", ["k"], precedence=["ts"])
    assert wh.read("raw_data.p").first()["v"] == "new"


def test_warehouse_init_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = {r["table_name"]: r["created"] for r in warehouse_init(spark, wh).collect()}
    second = {r["table_name"]: r["created"] for r in warehouse_init(spark, wh).collect()}
    assert len(first) == 8 and all(first.values()) and not any(second.values())


def test_append_fills_defaults_by_name(spark, scratch):
    wh = Warehouse(spark, scratch)
    warehouse_init(spark, wh)
    wh.append(spark.createDataFrame([("u1", "Ann")], "user_id string, name string"), "raw_data.users")
    row = wh.read("raw_data.users").first()
    assert row["name"] == "Ann" and row["extraction_timestamp"] is not None and row["age"] is None


def test_retention_archives_strictly_older_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    cutoff = dt.datetime(2025, 1, 1)
    rows = [(1, cutoff), (2, cutoff - dt.timedelta(seconds=1)), (3, None)]
    wh.replace(spark.createDataFrame(rows, "id int, ts timestamp_ntz"), "raw_data.s")
    counts = split_by_age(wh, "raw_data.s", "raw_data.s_archive", "ts", cutoff)
    assert counts == {"archive": 1, "live": 2, "total": 3}
    assert [r["id"] for r in wh.read("raw_data.s_archive").collect()] == [2]


def test_quality_gate_writes_all_metrics_then_raises(spark, scratch):
    wh = Warehouse(spark, scratch)
    users = spark.createDataFrame([("u",)], "user_id string")
    products = spark.createDataFrame([("p",)], "product_id string")
    sales = spark.createDataFrame([("s", Decimal("0.00"))], "sale_id string, total_amount decimal(10,2)")
    with pytest.raises(QualityGateError, match="invalid_sale_amounts"):
        quality_gate(wh, users, products, sales)
    metrics = {r["metric_name"]: r["status"] for r in wh.read("analytics.data_quality_metrics").collect()}
    assert metrics == {"total_users": "pass", "total_products": "pass", "total_sales": "pass",
                       "invalid_sale_amounts": "fail"}


def test_latest_change_wins_and_null_keys_are_quarantined(spark):
    rows = [(1, "P1", "a", dt.datetime(2024, 1, 1)), (2, "P1", "b", dt.datetime(2024, 1, 1)),
            (2, "P1", "b", dt.datetime(2024, 1, 1)), (3, None, "c", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "change_id long, product_id string, name string, change_ts timestamp_ntz")
    for c in ("category", "brand"):
        df = df.withColumn(c, df["name"])
    df = df.withColumn("price", df["change_id"].cast("decimal(10,2)")).withColumn(
        "updated_date", df["change_ts"].cast("date"))
    latest, quarantine = latest_changes(df)
    assert [(r["product_id"], r["name"]) for r in latest.collect()] == [("P1", "b")]
    assert quarantine.count() == 1


def test_dated_backup_path(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    path, rows = dated_backup(df, scratch, "t", dt.datetime(2025, 1, 2, 3, 4, 5))
    assert path == "backups/t/2025/01/02/t_20250102_030405.csv" and rows == 2
    assert spark.read.option("header", True).csv(f"{scratch}/{path}").count() == 2


def test_metadata_is_json(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create("raw_data.k", spark.createDataFrame([], "a int").schema, primary_key=["a", "zz"])
    assert json.loads(json.dumps(wh.metadata("raw_data.k")))["primary_key"] == ["a"]


def test_partitioned_upsert_rewrites_touched_partitions_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = spark.createDataFrame([], "k int, v string, d date").schema
    wh.create("raw_data.pt", schema, primary_key=["k"], partition_by=["d"])
    day = dt.date(2024, 1, 1)
    first = [(i, "a", day + dt.timedelta(days=i % 3)) for i in range(6)]
    wh.upsert(spark.createDataFrame(first, schema), "raw_data.pt", ["k"])
    # key 0 moves from day 0 to day 9, key 1 changes in place, key 7 is new
    batch = [(0, "b", day + dt.timedelta(days=9)), (1, "c", day + dt.timedelta(days=1)), (7, "n", day)]
    wh.upsert(spark.createDataFrame(batch, schema), "raw_data.pt", ["k"])
    got = sorted(tuple(r) for r in wh.read("raw_data.pt").collect())
    want = sorted([(0, "b", day + dt.timedelta(days=9)), (1, "c", day + dt.timedelta(days=1)),
                   (2, "a", day + dt.timedelta(days=2)), (3, "a", day), (4, "a", day + dt.timedelta(days=1)),
                   (5, "a", day + dt.timedelta(days=2)), (7, "n", day)])
    assert got == want
    assert wh.read("raw_data.pt").columns == ["k", "v", "d"]


def test_partitioned_upsert_that_empties_a_partition_rewrites_all(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = spark.createDataFrame([], "k int, v string, d date").schema
    wh.create("raw_data.pe", schema, primary_key=["k"], partition_by=["d"])
    day = dt.date(2024, 1, 1)
    wh.upsert(spark.createDataFrame([(1, "a", day), (2, "a", day + dt.timedelta(days=1))], schema), "raw_data.pe", ["k"])
    wh.upsert(spark.createDataFrame([(1, "b", day + dt.timedelta(days=1))], schema), "raw_data.pe", ["k"])
    assert sorted(tuple(r) for r in wh.read("raw_data.pe").collect()) == [
        (1, "b", day + dt.timedelta(days=1)), (2, "a", day + dt.timedelta(days=1))]


def test_retention_cutoff_ignores_the_session_time_zone(spark, scratch):
    rows = [(1, dt.datetime(2025, 1, 1, 0, 0)), (2, dt.datetime(2024, 12, 31, 23, 59, 59))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for i, zone in enumerate(["UTC", "America/New_York", "Asia/Tokyo"]):
            spark.conf.set("spark.sql.session.timeZone", zone)
            wh = Warehouse(spark, f"{scratch}/{i}")
            wh.replace(spark.createDataFrame(rows, "id int, ts timestamp_ntz"), "raw_data.s")
            counts = split_by_age(wh, "raw_data.s", "raw_data.a", "ts", dt.datetime(2025, 1, 1))
            assert (counts["archive"], counts["live"]) == (1, 1), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_keeps_stored_values_of_columns_the_batch_lacks(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA), "raw_data.t")
    wh.upsert(spark.createDataFrame([(1, "z"), (3, "n")], "k int, a string"), "raw_data.t", ["k"])
    assert sorted(map(tuple, wh.read("raw_data.t").collect())) == [(1, "z", "x"), (2, "b", "y"), (3, "n", None)]


def rows_of(wh, table):
    return sorted(map(tuple, wh.read(table).collect()), key=str)


def stopping_at(step):
    """A file system call count after which every further write fails, as a killed run would."""
    seen = {"n": 0}

    def wrap(method):
        def call(*args, **kwargs):
            seen["n"] += 1
            if seen["n"] > step:
                raise OSError("stopped")
            return method(*args, **kwargs)
        return call

    return wrap


@pytest.mark.parametrize("partition_by", [[], ["b"]])
@pytest.mark.parametrize("step", [0, 1])
def test_a_stopped_upsert_leaves_the_old_table_and_a_retry_completes_it(spark, scratch, monkeypatch, step, partition_by):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(i, "a", "xy"[i % 2]) for i in range(5)], SCHEMA), "raw_data.t", ["k"], partition_by=partition_by)
    before, batch = rows_of(wh, "raw_data.t"), spark.createDataFrame([(4, "b", "y"), (9, "n", "z")], SCHEMA)
    with monkeypatch.context() as patch:
        wrap = stopping_at(step)
        for name in ("_write", "_publish"):
            patch.setattr(wh, name, wrap(getattr(wh, name)))
        with pytest.raises(OSError):
            wh.upsert(batch, "raw_data.t", ["k"])
    assert rows_of(Warehouse(spark, scratch), "raw_data.t") == before
    again = Warehouse(spark, scratch)
    again.upsert(batch, "raw_data.t", ["k"])
    assert rows_of(again, "raw_data.t") == sorted([*before[:4], (4, "b", "y"), (9, "n", "z")], key=str)


@pytest.mark.parametrize("partition_by", [[], ["ts"]])
def test_a_stopped_retention_run_neither_loses_nor_repeats_rows(spark, scratch, monkeypatch, partition_by):
    rows = [(i, dt.datetime(2024, 1, 1 + i // 4, 6 * (i % 4))) for i in range(40)] + [(99, None)]
    for step in range(5):
        wh = Warehouse(spark, f"{scratch}/{step}")
        wh.replace(spark.createDataFrame(rows, "k int, ts timestamp_ntz"), "raw_data.t", partition_by=partition_by)
        cutoff = dt.datetime(2024, 1, 5, 12)
        with monkeypatch.context() as patch:
            wrap = stopping_at(step)
            for name in ("_write", "_publish"):
                patch.setattr(wh, name, wrap(getattr(wh, name)))
            try:
                split_by_age(wh, "raw_data.t", "raw_data.old", "ts", cutoff)
            except OSError:
                assert wh.row_count("raw_data.t") == len(rows)
        again = Warehouse(spark, wh.root)
        split_by_age(again, "raw_data.t", "raw_data.old", "ts", cutoff)
        assert sorted(r["k"] for r in again.read("raw_data.old").collect()) == list(range(18))
        assert sorted(r["k"] for r in again.read("raw_data.t").collect()) == [*range(18, 40), 99]


def test_retention_moves_whole_days_without_writing_live_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(i, dt.datetime(2024, 1, 1 + i)) for i in range(9)]
    wh.replace(spark.createDataFrame(rows, "k int, ts timestamp_ntz"), "raw_data.t", partition_by=["ts"])
    before = {p["path"] for p in wh.metadata("raw_data.t")["data"]}
    assert split_by_age(wh, "raw_data.t", "raw_data.old", "ts", dt.datetime(2024, 1, 4)) == {"archive": 3, "live": 6, "total": 9}
    after = [{p["path"] for p in wh.metadata(t)["data"]} for t in ("raw_data.t", "raw_data.old")]
    assert after[0] | after[1] == before and not after[0] & after[1]
    for i in range(4):  # later versions of the table leave the archived days alone
        wh.upsert(spark.createDataFrame([(20 + i, dt.datetime(2024, 1, 9))], "k int, ts timestamp_ntz"), "raw_data.t", ["k"])
    assert wh.row_count("raw_data.old") == 3 and wh.row_count("raw_data.t") == 10


def test_a_second_writer_is_refused_and_old_data_is_removed(spark, scratch):
    import glob
    wh, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    one = lambda k: spark.createDataFrame([(k, "a", "x")], SCHEMA)
    wh.replace(one(0), "raw_data.t")
    stale = other.metadata("raw_data.t")
    wh.append(one(1), "raw_data.t", notes={"mark": "2024-01-02"})
    with pytest.raises(ConcurrentWriteError):
        other._publish("raw_data.t", stale, data=[])
    assert wh.row_count("raw_data.t") == 2 and wh.note("raw_data.t", "mark") == "2024-01-02"
    opened = wh.read("raw_data.t")
    for k in range(2, 7):
        wh.replace(one(k), "raw_data.t")
        if k == 2:
            assert opened.count() == 2  # a reader keeps the version it opened
    assert len(glob.glob(f"{scratch}/raw_data/t/data-*")) == 2 and wh.tables() == ["raw_data.t"]


def test_part_values_may_hold_any_text(spark, scratch):
    wh = Warehouse(spark, scratch)
    odd = ["a/b=c", "100%", "é ü", "", None, "x:y", "%2F", "plain"]
    wh.replace(spark.createDataFrame([(i, "a", v) for i, v in enumerate(odd)], SCHEMA), "raw_data.t", partition_by=["b"])
    wh.upsert(spark.createDataFrame([(i, "n", v) for i, v in enumerate(odd)], SCHEMA), "raw_data.t", ["k"])
    assert rows_of(wh, "raw_data.t") == sorted(((i, "n", v) for i, v in enumerate(odd)), key=str)


def test_retention_keeps_the_primary_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2024, 1, 1))]
    wh.upsert(spark.createDataFrame(rows, "k int, ts timestamp_ntz"), "raw_data.t", ["k"])
    split_by_age(wh, "raw_data.t", "archive.t", "ts", dt.datetime(2022, 1, 1))
    assert wh.metadata("raw_data.t")["primary_key"] == ["k"] and wh.row_count("raw_data.t") == 1
