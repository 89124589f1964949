"""CSV order-line files are read by their own headers."""

from demandlens.sources.csv_files import read_orders_csv


def test_files_with_different_column_orders(spark, tmp_path):
    # Made-up order lines; the second file orders its columns differently, pads a name and lacks one.
    (tmp_path / "one.csv").write_bytes("型式,容量,納期,数量\nKMX,10,2020/2/1,\\7\n".encode("cp932"))
    (tmp_path / "部品 two.csv").write_bytes("数量,　納期,型式\n\\3,2020/3/1,KMY\n".encode("cp932"))
    (tmp_path / "three.csv").write_bytes("型式,容量,納期,数量\nKMZ,12,2020/4/1,\"\\1,000\"\n".encode("cp932"))
    got = read_orders_csv(spark, str(tmp_path)).select("model", "capacity", "due_date", "quantity")
    assert sorted(map(tuple, got.collect())) == [
        ("KMX", "10", "2020/2/1", "\\7"), ("KMY", None, "2020/3/1", "\\3"), ("KMZ", "12", "2020/4/1", "\\1,000")]


def test_more_files_need_no_more_jobs(spark, tmp_path):
    # Made-up order lines, in two column orders.
    tracker, jobs = spark.sparkContext.statusTracker(), {}
    for count in (4, 60):
        folder = tmp_path / str(count)
        folder.mkdir()
        for i in range(count):
            text = f"型式,数量\nKMX,{i}\n" if i % 2 else f"数量,型式\n{i},KMX\n"
            (folder / f"{i}.csv").write_bytes(text.encode("cp932"))
        spark.sparkContext.setJobGroup(f"read {count} files", "")
        lines = read_orders_csv(spark, str(folder))
        jobs[count] = len(tracker.getJobIdsForGroup(f"read {count} files"))
        assert sorted(int(r.quantity) for r in lines.where("model = 'KMX'").collect()) == list(range(count))
    spark.sparkContext.setJobGroup("tests", "")
    assert jobs[4] == jobs[60]
