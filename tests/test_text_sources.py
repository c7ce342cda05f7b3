"""Text tables and delivered lines: nothing is lost, and wrong files stop the job."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from echoframe.sources.split_lines import LabelCountMismatch, load_splits, numbered_lines
from echoframe.sources.text_tables import MissingColumn, read_text_table, write_text_table

# Made-up values that plain text fields can't hold as they are.
ODD = ["", " ", None, "\\", "\\\\", "\\N", "\\e", "\\t", "a\tb", "\\\t\\", "line\nline\r\nline\r", '"quoted" \'x\'', "  outer  ",
       "nul\0x", "é ß 中 👍", "#x", ",;|", "\\\\N", "\n", "a\\", " ", '"', "﻿mark"]


def test_text_table_gives_back_every_value(spark, tmp_path):
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, 1 / 3, None, float("inf"), 5.0]
    time = datetime(2020, 3, 29, 1, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [(k, text, numbers[k % len(numbers)], time if k % 3 else None, bool(k % 2)) for k, text in enumerate(ODD)]
    kinds = {"id": "bigint", "odd text": "string", "x": "double", "at": "timestamp", "flag": "boolean"}
    table = spark.createDataFrame(rows, "id long, `odd text` string, x double, at timestamp, flag boolean")
    write_text_table(table.repartition(3), str(tmp_path / "t"))
    assert all(f.suffix == ".gz" for f in (tmp_path / "t").glob("part*"))
    back = read_text_table(spark, str(tmp_path / "t"), kinds)
    assert back.dtypes == table.dtypes
    want = {r.id: repr(tuple(r)) for r in table.collect()}
    assert {r.id: repr(tuple(r)) for r in back.collect()} == want
    fewer = read_text_table(spark, str(tmp_path / "t"), {"x": "double", "odd text": "string"})
    assert sorted(map(repr, map(tuple, fewer.collect()))) == sorted(repr((r[2], r[1])) for r in rows)
    with pytest.raises(MissingColumn, match="other"):
        read_text_table(spark, str(tmp_path / "t"), {"id": "bigint", "other": "string"})


def test_lines_are_numbered_in_file_order_though_files_are_read_in_blocks(spark, tmp_path):
    lines = [f"line {k} " + "x" * (k * 7 % 90) for k in range(5000)]
    (tmp_path / "part-0").write_text("\n".join(lines[:4000]) + "\n")
    (tmp_path / "part-1").write_text("\n".join(lines[4000:]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        rows = numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == list(enumerate(lines))


def _deliver(folder, names, posts, labels):
    folder.mkdir()
    (folder / "names").write_text("\t".join(names) + "\n")
    for split, rows in posts.items():
        kept = [n for n in names if n != "tweet_id" or split != "test"]
        (folder / split).write_text("".join("\t".join(r[n] for n in kept) + "\n" for r in rows))
    (folder / "labels").write_text("".join(f"{x}\n" for x in labels))
    return str(folder / "names"), {s: str(folder / s) for s in posts}, str(folder / "labels")


def test_splits_load_alike_for_every_column_order(spark, tmp_path):
    # Made-up posts; the second has an empty text and a counter that is no number.
    def post(k):
        return {"tweet_id": str(k), "hashtags": "" if k == 2 else f'a "b\\ {k}', "favorites": "n/a" if k == 2 else str(k * 10)}
    posts = {"train": [post(1), post(2)], "validation": [post(3)], "test": [post(4), post(5)]}
    kinds = {"tweet_id": "bigint", "favorites": "bigint", "hashtags": "string"}
    want = [(0, "train", 1, 10, 'a "b\\ 1', 7.0), (1, "train", 2, None, "", 0.0), (2, "validation", 3, 30, 'a "b\\ 3', None),
            (3, "test", None, 40, 'a "b\\ 4', None), (4, "test", None, 50, 'a "b\\ 5', None)]
    for k, names in enumerate((["tweet_id", "hashtags", "favorites"], ["favorites", "tweet_id", "hashtags"])):
        files = _deliver(tmp_path / str(k), names, posts, [7, 0])
        assert [tuple(r) for r in load_splits(spark, *files, kinds).orderBy("row_id").collect()] == want
    with pytest.raises(LabelCountMismatch):
        load_splits(spark, *_deliver(tmp_path / "short", ["tweet_id", "hashtags", "favorites"], posts, [7]), kinds)
    with pytest.raises(ValueError, match="followers"):
        load_splits(spark, *files, kinds | {"followers": "bigint"})
