"""Tests that splits are written with concurrent output writers to avoid a sort."""

import pytest

from riskloom.operators.scaling import Scaling
from riskloom.operators.splitting import SplitRule
from riskloom.sources import split_store
from riskloom.sources.tables import write_table
from tests.support import assert_same_rows

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("own, used", [(None, "4"), ("0", "0")])
def test_uses_concurrent_writers_unless_overridden_by_session_config(
    spark, tmp_path, monkeypatch, configure, own, used
):
    def spy_write_table(*args):
        observed_limits.append(spark.conf.get(MAX_WRITERS_SETTING))
        return write_table(*args)

    observed_limits = []
    monkeypatch.setattr(split_store, "write_table", spy_write_table)
    if own:
        configure(MAX_WRITERS_SETTING, own)
    df = SplitRule("id").assign(spark.range(0, 300, numPartitions=2))
    store = split_store.SplitStore(spark, str(tmp_path))
    store.write(df, Scaling([], [], [], 300))

    assert (
        observed_limits == [used] and spark.conf.get(MAX_WRITERS_SETTING, None) == own
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 3
    assert_same_rows(store.read().collect(), df.collect())
