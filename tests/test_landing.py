"""Landing loads checked against a plain-Python reading of the same lines."""

import csv
import datetime as dt

import pytest
from blotter.schema import INCIDENT_FIELDS, SMALLINT_COLUMNS
from blotter.sources import landing as L

NAMES = [n for n, _ in INCIDENT_FIELDS]
EPOCH = dt.datetime(1970, 1, 1)


def _time(text):
    for fmt in ("%m/%d/%Y %I:%M:%S %p", "%Y-%m-%d %H:%M:%S"):
        try:
            return (dt.datetime.strptime(text, fmt) - EPOCH) // dt.timedelta(milliseconds=1)
        except ValueError:
            pass
    raise ValueError(text)


def _value(name, dtype, text):
    if text == "":
        return None
    kind = dtype.simpleString()
    if name in ("date", "updated_on"):
        return _time(text)
    if kind == "boolean":
        low = text.lower()
        if low not in ("true", "false"):
            raise ValueError(text)
        return low == "true"
    if kind in ("bigint", "int"):
        v = int(text)
        bits = 63 if kind == "bigint" else 31
        if not -(2**bits) <= v < 2**bits:
            raise ValueError(text)
        return v
    if kind == "double":
        return float(text)
    return text


def python_load(rows):
    """Accepted records by the load rules, computed line by line in Python."""
    candidates = []
    for file_name, line_no, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        if line == "" or line.split(",")[0] == "id":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 22:
            continue
        try:
            rec = tuple(_value(n, t, f) for (n, t), f in zip(INCIDENT_FIELDS, fields))
        except ValueError:
            continue
        r = dict(zip(NAMES, rec))
        if any(r[c] is None for c in ("id", "primary_type", "arrest", "domestic")):
            continue
        if r["case_number"] is not None and len(r["case_number"]) > 20:
            continue
        if any(r[c] is not None and not -32768 <= r[c] <= 32767 for c in SMALLINT_COLUMNS):
            continue
        candidates.append(rec)
    distinct = set(candidates)
    per_id = {}
    for rec in distinct:
        per_id[rec[0]] = per_id.get(rec[0], 0) + 1
    return sorted((r for r in distinct if per_id[r[0]] == 1), key=lambda r: r[0])


def test_hand_sized_lines(spark):
    # Made-up lines for the test: quoting, an empty quoted field, a skipped DST hour.
    good = ('1,HA1,09/05/2015 01:30:00 PM,"x ""y""",0100,THEFT,"A, B","",true,false,0101,'
            '1,2,3,06,4,5,2015,2015-03-08 02:30:00,41.8,-87.6,"(41.8, -87.6)"')
    short = "2,HA2,09/05/2015 01:30:00 PM,b"
    bad_date = good.replace("1,HA1,09/05/2015", "3,HA3,13/45/2015")
    header = ",".join(NAMES) + "\r"
    lines = spark.createDataFrame(
        [("f.csv", 1, header), ("f.csv", 2, good + "\r"), ("f.csv", 3, short), ("f.csv", 4, bad_date), ("f.csv", 5, "")],
        "file_name string, line_no long, line string",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    staged = L.csv_ingest(lines).collect()
    assert len(staged) == 1
    r = staged[0]
    assert r.date == dt.datetime(2015, 9, 5, 13, 30)
    assert r.updated_on == dt.datetime(2015, 3, 8, 2, 30)
    assert r.block == 'x "y"' and r.description == "A, B" and r.location_description is None
    wh = L.to_warehouse_types(L.csv_ingest(lines)).collect()[0]
    assert wh.date == 1441459800000 and wh.updated_on == 1425781800000
    reasons = {r.line_no: r.reasons for r in L.parse_records(lines).collect()}
    assert reasons == {2: [], 3: ["field_count"], 4: ["unreadable_date"]}


def test_duplicate_ids_rejected_and_copies_kept_once(spark):
    base = "7,HA7,2015-01-01 00:00:00,b,0100,THEFT,d,STREET,true,false,0101,1,2,3,06,4,5,2015,2015-01-02 00:00:00,41.8,-87.6,x"
    other = base.replace("THEFT", "FRAUD")
    lone = base.replace("7,HA7", "8,HA8")
    lines = spark.createDataFrame(
        [("a.csv", 2, base), ("b.csv", 2, other), ("a.csv", 3, lone), ("b.csv", 3, lone)],
        "file_name string, line_no long, line string",
    )
    accepted, rejected = L.accept_records(L.parse_records(lines))
    assert [r.id for r in accepted.collect()] == [8]
    assert sorted((r.file_name, r.reason) for r in rejected.collect()) == [("a.csv", "duplicate_id"), ("b.csv", "duplicate_id")]


def test_file_checks(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/landing_lines.parquet").collect()]
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line.rstrip("\r") if line.endswith("\r") else line))
    checks = {(r.file_name, r.check): r for r in L.raw_file_verification(
        spark.read.parquet(f"{tables_dir}/landing_lines.parquet"), minimum=500).collect()}
    for f, lines in files.items():
        lines.sort()
        data = [l for n, l in lines if n > 1 and l != ""]
        assert checks[(f, "row_count")].observed == str(len(data))
        header = next(csv.reader([lines[0][1]]))
        assert checks[(f, "header")].observed == str(len(header))
        assert checks[(f, "header")].passed == (len(header) >= 22)
        records = [next(csv.reader([l])) for l in data if l.split(",")[0] != "id"]
        empty = sum(1 for r in records if len(r) < 9 or r[8] == "")
        assert checks[(f, "empty_target")].observed == str(empty)
        years = []
        for r in records:
            try:
                years.append(int(r[17]))
            except (ValueError, IndexError):
                pass
        assert checks[(f, "year_range")].observed == f"{min(years)}-{max(years)}"
        ids = [r[0] for r in records]
        assert checks[(f, "duplicate_ids")].observed == str(len(ids) - len(set(ids)))


def test_row_count_covers_the_whole_download(spark):
    lines = [("a.csv", 1, "id"), ("a.csv", 2, "1"), ("a.csv", 3, "\r"), ("b.csv", 1, "id"), ("b.csv", 2, "2"), ("b.csv", 3, "id")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in L.check_row_count(df, 3, ["a.csv", "c.csv"]).collect())
    assert got == [
        ("", "row_count", "3", "3", True),
        ("a.csv", "file_exists", "1", "", True),
        ("b.csv", "file_exists", "2", "", True),
        ("c.csv", "file_exists", "missing", "", False),
    ]
    assert not L.check_row_count(df, 4).where("check = 'row_count'").first().passed


def test_line_numbers_are_exact_over_several_splits(spark, tmp_path):
    """Small made-up files, the larger one read in many splits."""
    want = []
    for name, count in (("long.csv", 5000), ("short.csv", 3), ("open.csv", 2)):
        lines = [f"{name} {i} é" * (i % 3) + "\r" * (i % 2) for i in range(count)]
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n" * (name != "open.csv")).encode())
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
    (tmp_path / "empty.csv").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        files = L.landed_text(spark.read, str(tmp_path))
        assert files.select("_metadata.file_path", "_metadata.file_block_start").distinct().count() > 10
        got = L.read_landed_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted(want)
