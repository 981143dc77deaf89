"""Keyed merges: moved keys, null partitions, untouched files and a stop half way."""

import glob

import pytest

from sellerlens.sources import upsert as merging
from sellerlens.sources.tables import find_tables, load_tables

SCHEMA = "id long, v string, month string"


def _rows(spark, path):
    return sorted(map(tuple, merging.read_table(spark, path, SCHEMA).collect()), key=str)


def _merge(spark, path, rows, **options):
    merging.upsert(spark, path, spark.createDataFrame(rows, SCHEMA), ["id"], "month", **options)


@pytest.fixture()
def table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    _merge(spark, path, [(1, "a", "01"), (2, "b", "02"), (3, "c", None), (None, "d", "02")])
    return path


def test_key_that_changes_its_partition_leaves_no_old_row(spark, table):
    _merge(spark, table, [(1, "new", "02")])
    assert _rows(spark, table) == sorted([(1, "new", "02"), (2, "b", "02"), (3, "c", None), (None, "d", "02")], key=str)


def test_null_partition_and_null_key(spark, table):
    _merge(spark, table, [(4, "e", None), (None, "f", "02")])
    want = [(1, "a", "01"), (2, "b", "02"), (3, "c", None), (4, "e", None), (None, "f", "02")]
    assert _rows(spark, table) == sorted(want, key=str)


def test_merge_without_effect_leaves_files_alone(spark, table):
    before = sorted(glob.glob(f"{table}/month=*/*"))
    _merge(spark, table, [], drop_keys=spark.createDataFrame([(99, "01")], "id long, month string"))
    assert sorted(glob.glob(f"{table}/month=*/*")) == before


@pytest.mark.parametrize("stop_at", ["write_parquet", "finish_note"])
def test_next_merge_finishes_a_stopped_one(spark, table, monkeypatch, stop_at):
    def stop(*args, **options):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        if stop_at == "finish_note":
            notes = merging._note
            m.setattr(merging, "_note", lambda s, p, *merge: notes(s, p, *merge) if merge else stop())
        else:
            m.setattr(merging, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, table, [(1, "new", "02")])
    _merge(spark, table, [(5, "g", "03")])
    want = [(1, "new", "02"), (2, "b", "02"), (3, "c", None), (None, "d", "02"), (5, "g", "03")]
    assert _rows(spark, table) == sorted(want, key=str)


def test_tables_in_several_files_and_in_partitions_are_found_whole(spark, scratch_dir):
    frame = spark.createDataFrame([(1, "x"), (2, "y")], "n long, m string")
    frame.write.partitionBy("m").parquet(f"{scratch_dir}/a/visits.parquet")
    frame.write.parquet(f"{scratch_dir}/b/stays.parquet")
    frame.write.parquet(f"{scratch_dir}/c/stays.parquet")
    assert set(find_tables(spark, scratch_dir)) == {"visits", "stays"}
    tables = load_tables(spark, scratch_dir)
    assert tables["stays"].count() == 4
    assert set(tables["visits"].columns) == {"n", "m"}
