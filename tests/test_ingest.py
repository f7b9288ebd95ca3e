"""Landed files, by path, as lines and into named tables.  All file contents are made up for these tests."""

import datetime as dt

from mlcycle.plans import ingest
from mlcycle.sources.catalog import append_to_named_table, ensure_database
from mlcycle.sources.landing import parse_landed_lines, read_landed_csv

UTC = dt.timezone.utc
FIRST = ["customer_id,event_ts,amount,region,label",
         'C1,2025-01-05T08:02:42.000001,1.5,"EMEA, north",1\r',
         " C2,2025-01-05 08:02:42Z,\"115,05\",NA,0,extra",
         "   ",
         "C3,05/01/2025 08:02,n/a,,yes"]
SECOND = ["channel,label,customer_id,amount,event_ts,region", "web,0,C4,2,2025-02-01T00:00:00+01:00,APAC"]
EXPECTED = {
    ("C1", True, 1.5, "EMEA, north", 1, None), (" C2", True, None, "NA", 0, None),
    ("C3", False, None, None, None, None), ("C4", True, 2.0, "APAC", 0, "web")}


def as_lines(spark, **files):
    rows = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def found(df):
    return {(r.customer_id, r.event_ts is not None, r.amount, r.region, r.label, r.channel) for r in df.collect()}


def test_cells_map_by_header_name(spark, tmp_path):
    rows = parse_landed_lines(as_lines(spark, a=FIRST, b=SECOND, only_header=FIRST[:1]))
    assert found(rows) == EXPECTED
    times = {r.customer_id: r.us for r in rows.selectExpr("customer_id", "unix_micros(event_ts) us").collect()}
    at = int(dt.datetime(2025, 1, 5, 8, 2, 42, tzinfo=UTC).timestamp()) * 1_000_000
    assert times == {"C1": at + 1, " C2": at, "C3": None,
                     "C4": int(dt.datetime(2025, 1, 31, 23, tzinfo=UTC).timestamp()) * 1_000_000}
    (tmp_path / "a.csv").write_text("\n".join(FIRST))
    (tmp_path / "b.csv").write_text("\n".join(SECOND))
    assert found(read_landed_csv(spark, str(tmp_path))) == EXPECTED


def test_any_number_of_header_variants(spark):
    files = {f"f{k}": [f"x{k},customer_id", f"1,C{k}"] for k in range(1200)}
    rows = parse_landed_lines(as_lines(spark, **files))
    assert {r.customer_id for r in rows.collect()} == {f"C{k}" for k in range(1200)}


def test_each_file_is_loaded_once(spark):
    lines = as_lines(spark, a=FIRST, only_header=FIRST[:1])
    later = lines.unionByName(as_lines(spark, b=SECOND))
    for landed in (lines, later, later):
        report = {r.file_name: tuple(r)[1:] for r in ingest.ingest_new_files(spark, landed, "loads").collect()}
    assert report == {"a": (3, 1, 2, 0, 1, 2, 1), "only_header": (0,) * 7, "b": (1, 1, 0, 0, 0, 0, 0)}
    bronze = spark.table("loads.bronze")
    assert {(r.customer_id, r.channel, r.source_file) for r in bronze.collect()} == {("C1", None, "a"), ("C4", "web", "b")}
    assert bronze.select("ingest_ts").distinct().count() == 2
    assert [(r.file_name, r.line_no, r.line) for r in spark.table("loads.quarantine").orderBy("line_no").collect()] == [
        ("a", 3, FIRST[2]), ("a", 5, FIRST[4])]
    assert spark.table("loads.training_events").count() == 1


def test_a_repeated_load_replaces_itself(spark):
    ensure_database(spark, "repeats")
    for value, load in ((1, 1), (2, 2), (3, 2)):
        append_to_named_table(spark.createDataFrame([(value,)], "x int"), "repeats.t", load)
    assert sorted(map(tuple, spark.table("repeats.t").collect())) == [(1, 1), (3, 2)]


def test_a_named_table_gains_columns(spark):
    ensure_database(spark, "growing")
    append_to_named_table(spark.createDataFrame([(1,)], "x int"), "growing.t")
    append_to_named_table(spark.createDataFrame([("new", 2)], "y string, x int"), "growing.t")
    assert sorted(map(tuple, spark.table("growing.t").collect())) == [(1, None), (2, "new")]


def test_ingest_job_counts_every_line(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet").toPandas()
    data = lines[(lines.line_no > 1) & (lines.line.str.strip("\r\n ") != "")]
    report = {r.file_name: r for r in ingest.catalog_ingest_job(spark, odd_dir).collect()}
    assert set(report) == set(lines.file_name)
    assert {f: r.n_rows for f, r in report.items() if r.n_rows} == data.groupby("file_name").size().to_dict()
    assert all(r.n_loaded + r.n_rejected == r.n_rows for r in report.values())
    assert ingest.ingest_landed_csv(spark, odd_dir).count() == len(data)
