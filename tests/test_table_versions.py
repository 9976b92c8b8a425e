"""Old versions of replaced tables go, but never those that somebody reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake


def _replace(lake, rows):
    return lake.replace("staging", "things", lake.spark.range(rows))


def test_storage_stays_bounded_while_a_reader_reads_on(spark):
    lake = Lake(spark, fresh_dir(spark, "expiry"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    lake.expire_versions()  # nothing is written yet
    folders = [_replace(lake, 1), _replace(lake, 2)]
    with lake.reading("staging", "things") as opened:
        for rows in range(3, 8):
            folders.append(_replace(lake, rows))
            lake.append("staging", "things", spark.range(10))
            lake.expire_versions()
            assert len(lake.stored_versions("staging", "things")) <= 3
        assert opened.count() == 2
        assert lake.stored_versions("staging", "things") == {folders[1], *folders[-2:]}
    assert lake.expire_versions() == [folders[1]]
    assert lake.expire_versions() == []
    assert lake.read("staging", "things").count() == 17


def test_leftovers_of_failed_writes_go_and_foreign_folders_stay(spark):
    lake = Lake(spark, fresh_dir(spark, "expiry"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    other = Lake(spark, lake.root, lake.suffix)
    theirs, ours = _replace(other, 1), _replace(lake, 2)
    with pytest.raises(Exception, match="made to fail"):
        lake.replace("staging", "things", spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")))
    with pytest.raises(Exception, match="made to fail"):  # a table that never came to be
        lake.replace("staging", "never", spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")))
    lake.expire_versions()
    assert lake.stored_versions("staging", "things") == {theirs, ours}
    assert lake.read("staging", "things").count() == 2
