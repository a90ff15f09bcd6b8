"""Streaming ingest: later files can retract an earlier accepted id."""

from blotter.schema import INCIDENT_COLUMNS
from blotter.sources import catalog
from blotter.streaming import landing_stream as LS

HEADER = ",".join(INCIDENT_COLUMNS)
# Made-up incident records for the test.
V1 = "7,HA7,2015-01-01 00:00:00,b,0100,THEFT,d,STREET,true,false,0101,1,2,3,06,4,5,2015,2015-01-02 00:00:00,41.8,-87.6,x"
V2 = V1.replace("THEFT", "FRAUD")
OTHER = V1.replace("7,HA7", "8,HA8").replace(",2015,", ",2016,").replace("2015-01-01", "2016-01-01")


def _land(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(l + "\n" for l in [HEADER, *lines]))


def _run(spark, tmp_path, table):
    q = LS.start_landing_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"), table)
    q.awaitTermination()


def test_later_version_rejects_id(spark, tmp_path):
    catalog.create_database(spark, "stream_unit", str(tmp_path / "db"))
    table = "stream_unit.crimes"
    _land(tmp_path / "landing", "page_0.csv", [V1, OTHER])
    _run(spark, tmp_path, table)
    assert sorted(r.id for r in LS.ingested_rows(spark, table).collect()) == [7, 8]
    _land(tmp_path / "landing", "page_1.csv", [V2, OTHER])
    _run(spark, tmp_path, table)
    rows = LS.ingested_rows(spark, table).collect()
    assert [r.id for r in rows] == [8]
    assert rows[0].year == 2016
    q = LS.quarantined_lines(spark, str(tmp_path / "out")).collect()
    assert sorted((r.file_name, r.reason) for r in q) == [("page_0.csv", "duplicate_id"), ("page_1.csv", "duplicate_id")]


def test_small_files_share_a_batch(spark, tmp_path):
    catalog.create_database(spark, "stream_small", str(tmp_path / "db"))
    for page, line in enumerate([V1, OTHER, OTHER]):
        _land(tmp_path / "landing", f"page_{page}.csv", [line])
    _run(spark, tmp_path, "stream_small.crimes")
    assert [p.name for p in (tmp_path / "out" / "parsed").glob("batch=*")] == ["batch=0"]
    assert sorted(r.id for r in LS.ingested_rows(spark, "stream_small.crimes").collect()) == [7, 8]
