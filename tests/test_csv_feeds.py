"""Feed files: position binding, quoting, blanks, line ends, ragged lines and full refresh."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cairn.sources.csv_feeds import load_raw_layer, read_raw_csv
from cairn.tables import FEEDS


def write(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_quoting_blanks_and_empty_fields(spark, tmp_path):
    f = write(tmp_path / "a.csv", 'x,y,z\n"p,""q""",00123,são\n,"",  padded  \n')
    rows = read_raw_csv(spark, f, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [('p,"q"', "00123", "são"), (None, None, "  padded  ")]


def test_header_names_are_ignored_and_bom_crlf_leave_no_trace(spark, tmp_path):
    f = write(tmp_path / "b.csv", "\ufeffzz,yy,xx\r\n1,2,3\r\n4,5,6\r\n")
    rows = read_raw_csv(spark, f, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("1", "2", "3"), ("4", "5", "6")]


@pytest.mark.parametrize("line", ["1,2,3,4", "1,2"])
def test_ragged_line_fails_a_full_read(spark, tmp_path, line):
    # A deliberately malformed feed, made up for the test.
    f = write(tmp_path / "c.csv", f"a,b,c\n1,2,3\n{line}\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_raw_csv(spark, f, ["a", "b", "c"]).collect()


def test_repeated_rows_stay_repeated(spark, tmp_path):
    f = write(tmp_path / "d.csv", "a\nx\nx\n")
    assert read_raw_csv(spark, f, ["a"]).count() == 2


def test_load_twice_keeps_one_copy(spark, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    for feed in FEEDS:
        header = ",".join(feed.column_names)
        row = ",".join(["v"] * len(feed.column_names))
        write(feeds / feed.file_name, f"{header}\n{row}\n{row}\n")
    root = str(tmp_path / "wh")
    first = {r.table_name: r.rows for r in load_raw_layer(spark, str(feeds), root).collect()}
    second = {r.table_name: r.rows for r in load_raw_layer(spark, str(feeds), root).collect()}
    assert first == second == {f.raw_name: 2 for f in FEEDS}


def test_round_trip_of_all_feeds_keeps_every_row(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from cairn.sources.tables import read_raw

    feeds_dir = tmp_path / "feeds"
    for feed in FEEDS:
        (
            read_raw(spark, sf001, feed)
            .write.option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(str(feeds_dir / feed.file_name))
        )
    root = str(tmp_path / "wh")
    load_raw_layer(spark, str(feeds_dir), root)
    load_raw_layer(spark, str(feeds_dir), root)
    for feed in FEEDS:
        source = read_raw(spark, sf001, feed).select(
            *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in feed.column_names]
        )
        stored = spark.read.parquet(f"{root}/raw/{feed.raw_name}.parquet")
        assert stored.count() == source.count()
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_ragged_feed_leaves_raw_tables_untouched(spark, tmp_path):
    from cairn.sources.csv_feeds import MalformedFeedError

    feeds = tmp_path / "feeds"
    feeds.mkdir()
    for feed in FEEDS:
        header = ",".join(feed.column_names)
        row = ",".join(["v"] * len(feed.column_names))
        write(feeds / feed.file_name, f"{header}\n{row}\n")
    root = str(tmp_path / "wh")
    load_raw_layer(spark, str(feeds), root)
    # A deliberately ragged line, made up for the test.
    items = FEEDS[2]
    write(feeds / items.file_name, ",".join(items.column_names) + "\nv,v\n")
    with pytest.raises(MalformedFeedError):
        load_raw_layer(spark, str(feeds), root)
    for feed in FEEDS:
        assert spark.read.parquet(f"{root}/raw/{feed.raw_name}.parquet").count() == 1
