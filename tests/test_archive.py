"""Areas of landed objects: exact restores, moves after new loads, and moves that broke off."""

from __future__ import annotations

import pytest

from landfall.plans import archive
from landfall.session import fresh_dir, run_suffix
from landfall.sources.lake import Lake

# Made-up objects with blank, repeated, padded and marked lines.
OLD = {
    ("data/a.csv", 1): ["\ufeffid,name", "1, x ", "", "", "1, x "],
    ("data/b.csv", 1): ["id"],
    ("data/c.csv", 4): ["ID", "7"],
}
NEW = {("data/a.csv", 2): ["id", "2"], ("data/b.csv", 0): ["old"]}


@pytest.fixture
def lake(spark):
    return Lake(spark, fresh_dir(spark, "archive-test"), suffix=f"_{run_suffix()}")


def lines_of(spark, objects):
    rows = [(*key, n, text) for key, texts in objects.items() for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_path string, generation long, line_no long, line string")


def loads_of(spark, *rows):
    return spark.createDataFrame(rows, "file_path string, generation long, valid_rows long")


def areas(lake):
    return {(r.file_path, r.generation): r.area for r in archive.held_lines(lake).collect()}


def restored(lake, key):
    return [tuple(r) for r in archive.restore_object(lake, *key).collect()]


def test_objects_move_on_and_stay_whole(spark, lake):
    first = loads_of(spark, ("data/a.csv", 1, 2), ("data/b.csv", 1, 0), ("data/c.csv", 4, None))
    assert archive.archive_objects(lake, lines_of(spark, OLD), first) == 3
    assert areas(lake) == {("data/a.csv", 1): "processed", ("data/b.csv", 1): "processed", ("data/c.csv", 4): "raw"}
    assert archive.archive_objects(lake, lines_of(spark, OLD), first) == 0

    # A new generation, an older one that came late, and a file whose header was mended.
    second = loads_of(spark, ("data/a.csv", 2, 1), ("data/c.csv", 4, 1))
    assert archive.archive_objects(lake, lines_of(spark, NEW), second) == 4
    assert areas(lake) == {
        ("data/a.csv", 1): "archived", ("data/a.csv", 2): "processed", ("data/b.csv", 0): "archived",
        ("data/b.csv", 1): "processed", ("data/c.csv", 4): "processed",
    }
    both = OLD | NEW
    assert archive.held_lines(lake).count() == sum(map(len, both.values()))
    for key, texts in both.items():
        assert restored(lake, key) == list(enumerate(texts, 1))


def test_a_move_that_broke_off_is_completed(spark, lake, monkeypatch):
    loads = loads_of(spark, ("data/a.csv", 1, 2), ("data/b.csv", 1, 0))
    archive.archive_objects(lake, lines_of(spark, OLD), loads)

    def fail(*args, **kwargs):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "replace", fail)
        with pytest.raises(OSError):
            archive.archive_objects(lake, lines_of(spark, NEW), loads_of(spark, ("data/a.csv", 2, 1)))
    for key, texts in (OLD | NEW).items():
        assert restored(lake, key) == list(enumerate(texts, 1))
    archive.archive_objects(lake, lines_of(spark, NEW), loads_of(spark, ("data/a.csv", 2, 1)))
    assert archive.held_lines(lake).count() == sum(map(len, (OLD | NEW).values()))
    assert areas(lake)["data/a.csv", 1] == "archived"


def test_nothing_landed(spark, lake):
    assert archive.archive_objects(lake, lines_of(spark, {}), loads_of(spark)) == 0
    assert areas(lake) == {}
