"""CSV feeds: declared schema, case-insensitive headers, malformed lines captured, not fatal."""

from datetime import date

import pytest

from snowmart.sources import csv_feeds


def test_malformed_lines_are_captured(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up product extract: CRLF line ends, no final newline, a trailing
    # space in the line code, and one line whose start date is not a date.
    text = ("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
            "1,TL-DR-P00-000001,Drill,10,R ,2020-01-01,\r\n"
            "2,TL-DR-P00-000002,Saw,n/a,M ,not-a-date,\r\n"
            "3,GD-PL-P00-000003,Planter,,,2021-07-01,2019-01-01")
    (folder / "product_versions.csv").write_text(text)
    staged = csv_feeds.stage_feed_csv(spark, str(folder / "product_versions.csv"), "product_versions",
                                      str(tmp_path / "staged"))
    good = staged.filter("_corrupt_record is null").orderBy("prd_id").collect()
    bad = staged.filter("_corrupt_record is not null").collect()
    assert [(r.prd_id, r.prd_cost, r.prd_line, r.prd_start_dt, r.prd_end_dt) for r in good] == [
        (1, "10", "R ", date(2020, 1, 1), None), (3, None, None, date(2021, 7, 1), date(2019, 1, 1))]
    assert len(bad) == 1 and "not-a-date" in bad[0]._corrupt_record


def test_upper_case_headers_read_under_declared_names(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up category extract with the header spelled in capitals.
    (folder / "category_codes.csv").write_text("ID,CAT,SUBCAT,MAINTENANCE\nTL_DR,Tools,Drills,No\n")
    df = csv_feeds.read_feed_csv(spark, str(folder / "category_codes.csv"), "category_codes")
    row = df.select("id", "cat", "subcat", "maintenance").first()
    assert tuple(row) == ("TL_DR", "Tools", "Drills", "No")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_with_line_breaks_in_texts_is_read_by_many_tasks(spark, tmp_path, line_end):
    # Made-up products: texts over several lines, with quotes, blank lines and either line break, and one text over many ranges.
    names = ["plain", "two\nlines", 'a "b"\n\n"c"', "one\r\ntwo", "", None, "x,y", " z "] * 40 + ["long\n" * 2000, "last"]
    quoted = ["" if n is None else '"' + n.replace('"', '""') + '"' for n in names]
    records = [f"{i},,2020-01-01,TL-DR-P00-000001,{n},R " for i, n in enumerate(quoted)]
    path = tmp_path / "p.csv"
    path.write_bytes(line_end.join(["PRD_ID,PRD_END_DT,PRD_START_DT,PRD_KEY,PRD_NM,PRD_LINE", *records]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        assert spark.read.option("lineSep", "\n").text(str(path)).rdd.getNumPartitions() > 8
        back = csv_feeds.read_feed_csv(spark, str(path), "product_versions").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.prd_id, r.prd_nm, r.prd_line, r.prd_start_dt, r.prd_cost, r._corrupt_record) for r in back) == [
        (i, n, "R ", date(2020, 1, 1), None, None) for i, n in enumerate(names)]


def test_lines_are_stored_only_for_files_with_line_breaks_in_texts(spark, tmp_path, monkeypatch):
    kept, store = [], csv_feeds.stored
    monkeypatch.setattr(csv_feeds, "stored", lambda df, name: kept.append(name) or store(df, name))
    folder = tmp_path / "category_codes.csv"
    folder.mkdir()
    # Made-up extracts with CRLF line ends and with another column order.
    (folder / "a.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\r\nTL_DR,Tools,Drills,No\r\n\r\n")
    (folder / "b.csv").write_text("cat,id,subcat,maintenance\n\"Garden, \"\"big\"\"\",GD_PL,,Yes")
    plain = [("GD_PL", 'Garden, "big"', None, "Yes", None), ("TL_DR", "Tools", "Drills", "No", None)]
    assert sorted(map(tuple, csv_feeds.read_feed_csv(spark, str(folder), "category_codes").collect())) == plain
    assert "csv_lines" not in kept
    # A text over two lines, and a record with the same text as the header.
    (folder / "c.csv").write_text('id,cat,subcat,maintenance\nXX_1,"two\nlines",s,No\n')
    (folder / "d.csv").write_text("id,cat,subcat,maintenance\nid,cat,subcat,maintenance\n")
    assert sorted(map(tuple, csv_feeds.read_feed_csv(spark, str(folder), "category_codes").collect())) == [
        *plain, ("XX_1", "two\nlines", "s", "No", None), ("id", "cat", "subcat", "maintenance", None)]
    assert kept.count("csv_lines") == 1


def test_mart_from_csv_extracts_equals_mart_from_parquet(spark, tmp_path):
    from snowmart import model
    from snowmart.plans.mart import build_mart
    from snowmart.sources.feeds import FEED_SCHEMAS, read_feeds
    from tests.feeds import write_feeds
    parquet_dir = write_feeds(spark, str(tmp_path / "parquet"))
    feeds = read_feeds(spark, parquet_dir)
    csv_dir = str(tmp_path / "csv")
    for name in FEED_SCHEMAS:
        csv_feeds.write_feed_csv(getattr(feeds, name), csv_feeds.csv_path(csv_dir, name))
    parsed, corrupt = csv_feeds.stage_feeds_csv(spark, csv_dir, str(tmp_path / "staged"))
    assert all(df.count() == 0 for df in corrupt.values())
    a = build_mart(spark, feeds, str(tmp_path / "from_parquet"))
    b = build_mart(spark, parsed, str(tmp_path / "from_csv"))
    for name in model.TABLES:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name
