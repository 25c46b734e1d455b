"""Loading CSV deliveries exactly once: reruns and later arrivals add each file once."""

import os

from contrail.plans import ingest
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER_LINE

# Flight lines made up for the test.
ROW = '2,{m},3,"2015-0{m}-0{d}",19310,"JM","N100AA",8002,10871,"EZN",13720,"TGP","0905","0910",14.00,"0920","1100",5.00,"1115","1120",1620.00,'
BAD = '2,5,3,"2015-05-01",19310,"JM","N100AA",8002,10871,"EZN",13720,"TGP","0905","abc",14.00,"0920","1100",5.00,"1115","1120",1620.00,'


def write(folder, name, lines, newline="\n"):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        for line in lines:
            fh.write(line + newline)


def test_reruns_and_late_files_load_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, bad, ckpt = (os.path.join(scratch_dir, n) for n in ("table", "bad", "ckpt"))
    write(landing, "2015-04-b000.csv", [FLIGHT_HEADER_LINE, ROW.format(m=4, d=1), ROW.format(m=4, d=1), ""])
    write(landing, "2015-05-b000.csv", [ROW.format(m=5, d=2), BAD, FLIGHT_HEADER_LINE])
    ingest.ingest_flight_files(spark, landing, table, bad, ckpt, files_per_batch=1)
    ingest.ingest_flight_files(spark, landing, table, bad, ckpt, files_per_batch=1)
    write(landing, "2015-06-b000.csv", [ROW.format(m=6, d=3)], newline="\r\n")
    ingest.ingest_flight_files(spark, landing, table, bad, ckpt, files_per_batch=1)
    ingest.ingest_flight_files(spark, landing, table, bad, ckpt, files_per_batch=1)

    rows = ingest.read_ingested(spark, table)
    assert rows.columns == ["src_file"] + FLIGHT_COLUMNS
    got = sorted((r.src_file, r.MONTH, r.FL_DATE) for r in rows.collect())
    assert got == [
        ("2015-04-b000.csv", 4, "2015-04-01"),
        ("2015-04-b000.csv", 4, "2015-04-01"),
        ("2015-05-b000.csv", 5, "2015-05-02"),
        ("2015-06-b000.csv", 6, "2015-06-03"),
    ]
    quarantined = sorted((r.file_name, r.line_no) for r in ingest.read_quarantine(spark, bad).collect())
    assert quarantined == [("2015-04-b000.csv", 4), ("2015-05-b000.csv", 2), ("2015-05-b000.csv", 3)]
    months = sorted(p for p in os.listdir(table) if p.startswith("MONTH="))
    assert months == ["MONTH=4", "MONTH=5", "MONTH=6"]
