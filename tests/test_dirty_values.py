"""Dirty values neither end a job nor make rows vanish. All rows are made up for the tests."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from vigil.plans import drug_events, drug_products
from vigil.sources import raw

REPORT = ("safetyreportid string, safetyreportversion string, source_quarter string, receivedate string, "
          "receiptdate string, serious string, seriousnessdeath string, sender_organization string, "
          "companynumb string, occurcountry string, patient struct<patientonsetage:string,"
          "drug:array<struct<medicinalproduct:string>>,reaction:array<struct<reactionmeddrapt:string>>>")


def report(case, version, day):
    return (case, version, "2020q1", day, day, "1", None, None, None, None, ("30", [("A",)], [("B",)]))


def test_long_versions_and_padded_dates(spark):
    rows = spark.createDataFrame([
        report("1", "7", "20150101"), report("1", "3000000000", "20150102"),
        report("2", "8", "20150103"), report("2", "1" * 25, "20150104"), report("3", "1", " 20150105 ")], REPORT)
    cases = {r.safetyreportid: (r.safetyreportversion, r.receivedate) for r in drug_events.case_table(rows).collect()}
    assert cases == {"1": (None, dt.date(2015, 1, 2)), "2": (None, dt.date(2015, 1, 4)), "3": (1, None)}
    reasons = {r.receivedate: r.reject_reason for r in drug_events.schema_enforce(rows).collect()}
    assert reasons[None] == "bad_receivedate" and reasons[dt.date(2015, 1, 2)] is None


def test_label_ties_go_to_the_greatest_id_by_code_point(spark):
    labels = spark.createDataFrame([("s", "Bx", "2"), ("s", "ax", "2"), ("s", "zz", "1"),
                                    ("t", "a", "9"), ("t", "b", "10000000000")],
                                   "set_id string, spl_id string, version_number string")
    exact = drug_products.current_labels(labels, F.col("set_id"), fold_case=False)
    assert {r.set_id: r.spl_id for r in exact.collect()} == {"s": "ax", "t": "b"}
    folded = drug_products.current_labels(labels, F.col("set_id"))
    assert {r.set_id: r.spl_id for r in folded.collect()} == {"s": "Bx", "t": "b"}


def test_readers_keep_every_row(spark):
    folder = tempfile.mkdtemp()

    def write(name, data):
        os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)

    write("lists/empty.json", b"[]")
    write("lists/one.json", b'["x"]')
    assert [(r.key, r.value) for r in raw.read_json_entries(spark, os.path.join(folder, "lists")).collect()] == [("0", "x")]

    names = [f"H{i}" for i in range(70)]
    write("reports/wide.csv", (",".join(names) + "\n" + ",".join(str(i) for i in range(70)) + "\n").encode())
    rows = raw.read_reports(spark, os.path.join(folder, "reports"), 0, {"H69": "last", "H1": "id", "H2": "id"},
                            ["id", "last", "absent"]).collect()
    assert [(r.id, r["last"], r.absent) for r in rows] == [("1", "69", None)]

    data, name = b"found", "text.txt"
    for depth in range(5):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            archive.writestr(name, data)
        data, name = packed.getvalue(), f"level{depth}.zip"
    write("archives/deep.zip", data)
    members = raw.expand_archives(raw.read_files(spark, os.path.join(folder, "archives"))).collect()
    assert [(m.member, bytes(m.content)) for m in members] == [("text.txt", b"found")]

    write("access.log", b"not a log line\n")
    row = raw.read_access_logs(spark, os.path.join(folder, "access.log"), "object_store").first()
    assert row.malformed_line == "not a log line" and row.path is None
