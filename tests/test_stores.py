"""Tests for stored output across reruns, input changes and interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.operators.splitting import SplitRule
from riskloom.plans.run_quality import metrics_record
from riskloom.sources.filesystem import Folder
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.split_store import PeriodStore, SplitStore
from riskloom.sources.tables import write_partitions, write_table
from riskloom.study import ROW_KEY, Preparation, prepare_table
from tests.support import assert_same_rows, get_file_mtimes

PREPARATION = Preparation(["a", "b"], "y", SplitRule("id"))


def create_labelled_df(spark, n_rows=200):
    return spark.range(n_rows).selectExpr(
        "id", "id % 2 y", "id % 7 a", "id b", "int(id % 3) year"
    )


@pytest.fixture
def source(spark, tmp_path):
    create_labelled_df(spark).write.parquet(str(tmp_path / "source"))
    return str(tmp_path / "source")


@pytest.fixture
def store(spark, tmp_path, source):
    split_store = SplitStore(spark, str(tmp_path / "out"))
    assert prepare_table(PREPARATION, source, split_store)
    return split_store


def test_up_to_date_splits_are_not_rewritten(source, store):
    mtimes_before = get_file_mtimes(store.path)
    assert not prepare_table(PREPARATION, source, store)
    assert get_file_mtimes(store.path) == mtimes_before


@pytest.mark.parametrize(
    "change",
    [
        {"splits": SplitRule("id", seed=7)},
        {"features": ["b", "a"]},
        {"scale_on": "all"},
    ],
)
def test_config_change_triggers_rebuild(source, store, change):
    assert prepare_table(replace(PREPARATION, **change), source, store)
    assert store.read().count() == 200


def test_input_change_triggers_rebuild_and_removes_stale_rows(
    spark, source, store, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    create_labelled_df(spark, 1).write.mode("overwrite").parquet(source)
    assert prepare_table(PREPARATION, source, store)
    assert store.read().count() == sum(store.sizes().values()) == 1


@pytest.mark.parametrize(
    "damage",
    [
        lambda table_dir: (table_dir / "_manifest.json").unlink(),
        lambda table_dir: (table_dir / "_manifest.json").write_text("{"),
        lambda table_dir: shutil.rmtree(table_dir / "split=val"),
        lambda table_dir: next(table_dir.glob("split=test/*.parquet")).write_bytes(b""),
    ],
    ids=["no manifest", "cut manifest", "lost split", "cut file"],
)
def test_corrupt_splits_are_rebuilt(source, store, damage):
    damage(Path(store.path))
    assert prepare_table(PREPARATION, source, store)
    assert store.read().count() == 200


def test_reading_one_split_skips_other_partitions(store):
    for file in Path(store.path).glob("split=t*/*.parquet"):
        file.write_bytes(b"not parquet")
    assert len(store.read("val").collect()) == store.sizes()["val"]


def test_scaling_on_train_standardizes_train_split(store):
    train_stats = (
        store.read("train")
        .selectExpr("avg(features[1])", "stddev(features[1])")
        .first()
    )
    assert tuple(train_stats) == pytest.approx((0, 1))


def test_write_period_overwrites_only_target_partition(spark, tmp_path):
    valid_df = PREPARATION.usable(create_labelled_df(spark), keep=["year"])
    scaling = PREPARATION.fit(valid_df)
    prepared_df = PREPARATION.apply(valid_df, scaling)
    period_store = PeriodStore(spark, str(tmp_path), "year")
    period_store.write(prepared_df.filter("year < 2"), scaling)
    mtimes_before = get_file_mtimes(period_store.path)

    period_store.write_period(prepared_df, 2)
    assert period_store.read().count() == 200
    period_store.write_period(prepared_df.filter("id = 2"), 2)
    assert period_store.read().filter("year = 2").count() == 1
    assert mtimes_before.items() <= get_file_mtimes(period_store.path).items()
    assert period_store.scaling() == scaling


def test_write_partitions_preserves_other_partitions(spark, tmp_path):
    write_partitions(create_labelled_df(spark, 6), str(tmp_path), ["year"])
    stored_df = write_partitions(create_labelled_df(spark, 1), str(tmp_path), ["year"])
    assert sorted(row.id for row in stored_df.collect()) == [0, 1, 2, 4, 5]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_keyless_table_assigns_splits_per_row(spark, tmp_path, configure):
    duplicates_df = spark.range(6000).selectExpr("id % 2 AS y", "id % 3000 AS a")
    duplicates_df.write.option("parquet.block.size", 2000).parquet(
        str(tmp_path / "twins")
    )

    def build_store(name):
        store = SplitStore(spark, str(tmp_path / name))
        prepare_table(Preparation(["a"], "y"), str(tmp_path / "twins"), store)
        return store

    baseline = build_store("first")
    assert baseline.sizes() == pytest.approx(
        {"train": 4200, "val": 900, "test": 900}, abs=150
    )
    n_cross_split_pairs = (
        baseline.read().select("features", "split").distinct().count() - 3000
    )
    assert n_cross_split_pairs == pytest.approx(0.465 * 3000, abs=140)
    configure("spark.sql.files.maxPartitionBytes", "3000")
    assignments = [
        store.read().select(ROW_KEY, "split").collect()
        for store in (baseline, build_store("cut"))
    ]
    assert_same_rows(*assignments)


def test_small_upserts_across_key_range_do_not_rewrite_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS v"))
    (initial_dir,) = tmp_path.glob("update-*")
    for value in range(1, 10):
        table.upsert(
            spark.range(0, 50_000, 500).selectExpr(f"{value} AS v", "int(id) AS id")
        )
    assert dict(table.read().groupBy("v").count().collect()) == {0: 49_900, 9: 100}
    assert sorted(table.read(among=spark.range(499, 501)).collect()) == [
        (499, 0),
        (500, 9),
    ]

    folder = Folder(spark, str(tmp_path))
    update_dirs = [name for name in folder.names() if name.startswith("update-")]
    assert sum(map(folder.size, update_dirs)) < 1.2 * folder.size(initial_dir.name)
    assert len(update_dirs) - len(table.unused_folders()) == 3
    assert str(initial_dir) not in table.unused_folders()


def test_interrupted_upsert_preserves_previous_version(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_json", raise_interrupt)
        table.upsert(spark.range(9))
    assert table.read().count() == 3
    table.upsert(spark.range(9))
    assert table.read().count() == 9
