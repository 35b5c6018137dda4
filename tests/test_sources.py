import gzip
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from vigil.sources import raw


def folder():
    return tempfile.mkdtemp(prefix="raw-")


def write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_read_delimited_quotes_bom_and_pipes(spark):
    d = folder()
    p = write(os.path.join(d, "a.csv"),
              '﻿id,name,code\n1,"Acme, Inc.","007"\n2,"He said ""hi""",0100\n'.encode())
    rows = raw.read_delimited(spark, p).collect()
    assert rows[0].asDict() == {"id": "1", "name": "Acme, Inc.", "code": "007"}
    assert rows[1].name == 'He said "hi"' and rows[1].code == "0100"
    q = write(os.path.join(d, "b.txt"), b'12|a "quoted|x\x00y\n13|b|z\n')
    rows = raw.read_delimited(spark, q, sep="|", names=["k", "t", "u"], header=False, quote=None).collect()
    assert rows[0].t == 'a "quoted' and rows[0].u == "xy" and rows[1].k == "13"


def test_read_lines_and_json(spark):
    d = folder()
    p = write(os.path.join(d, "l.txt"), b"first  \nsecond\t\n\n")
    assert [r.line for r in raw.read_lines(spark, p).collect()] == ["first", "second", ""]
    j = write(os.path.join(d, "j.json"), b'{"a": "1"}\nnot json\n{"a": "2", "b": "x"}\n')
    got = raw.read_json_lines(spark, j, "a string, b string").collect()
    assert [tuple(r) for r in got] == [("1", None, None), (None, None, "not json"), ("2", "x", None)]
    e = os.path.join(d, "e")
    os.makedirs(e)
    write(os.path.join(e, "o.json"), b'{"k1": {"x": 1}, "k2": "v"}')
    write(os.path.join(e, "l.json"), b'[{"y": 2}, {"y": 3}]')
    got = {(os.path.basename(r.file_path), r.key, r.value) for r in raw.read_json_entries(spark, e).collect()}
    assert got == {("o.json", "k1", '{"x":1}'), ("o.json", "k2", "v"),
                   ("l.json", "0", '{"y":2}'), ("l.json", "1", '{"y":3}')}


def test_read_xml_records_lists(spark):
    d = folder()
    p = write(os.path.join(d, "x.xml"), b"""<root>
      <safetyreport><id>1</id><drug><name>A</name></drug><drug><name>B</name></drug></safetyreport>
      <safetyreport><id>2</id><drug><name>C</name></drug></safetyreport></root>""")
    schema = "id string, drug array<struct<name:string>>"
    rows = raw.read_xml_records(spark, p, "safetyreport", schema).orderBy("id").collect()
    assert [[x.name for x in r.drug] for r in rows] == [["A", "B"], ["C"]]


def test_files_archives_and_decoding(spark):
    d = folder()
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as z:
        z.writestr("inner/foidev.txt", "k|v\n")
    outer = io.BytesIO()
    with zipfile.ZipFile(outer, "w") as z:
        z.writestr("nested.zip", inner.getvalue())
        z.writestr("readme.md", "skip me")
    write(os.path.join(d, "2019q1.zip"), outer.getvalue())
    write(os.path.join(d, "2019q2.xml"), gzip.compress(b"<a/>"))
    write(os.path.join(d, "test_2019q3.zip"), outer.getvalue())
    write(os.path.join(d, "empty.zip"), b"")
    files = raw.read_files(spark, d, kind_pattern=r"(\d{4}q\d)", skip_pattern="test")
    assert sorted(r.kind for r in files.collect()) == ["2019q1", "2019q2"]
    members = raw.expand_archives(files, "*.txt").collect()
    assert [(m.member, bytes(m.content)) for m in members] == [("inner/foidev.txt", b"k|v\n")]
    xml = raw.expand_archives(files, "*.xml").collect()
    assert [bytes(m.content) for m in xml] == [b"<a/>"]
    df = spark.createDataFrame([(bytearray(b"caf\xe9"),), (bytearray(b"ok\xff!"),)], "b binary")
    got = df.select(raw.decode_text(F.col("b"), "ISO-8859-1").alias("l"),
                    raw.decode_text(F.col("b"), "UTF-8").alias("u")).collect()
    assert got[0].l == "café" and got[1].u == "ok!"


def test_read_reports_with_drifting_headers(spark):
    d = folder()
    write(os.path.join(d, "2019.csv"),
          b"Report\nGenerated 2019\n\nReport ID,Date Submitted,Problems\n1,01/02/2019,\"burn, smoke\"\n")
    write(os.path.join(d, "2020.csv"),
          b"Report\nGenerated 2020\n\nREPORT_ID,DATE_SUBMITTED,Reported Problems\n2,03/04/2020,leak\n\n")
    aliases = {"Report ID": "report_id", "REPORT_ID": "report_id", "Date Submitted": "date_submitted",
               "DATE_SUBMITTED": "date_submitted", "Problems": "problems", "Reported Problems": "problems"}
    rows = raw.read_reports(spark, d, 3, aliases, ["report_id", "date_submitted", "problems"]).collect()
    got = sorted((r.report_id, r.date_submitted, r.problems) for r in rows)
    assert got == [("1", "01/02/2019", "burn, smoke"), ("2", "03/04/2020", "leak")]


def test_access_logs_and_links(spark):
    d = folder()
    cdn = write(os.path.join(d, "cdn.log"),
                b"#Version: 1.0\n#Fields: date time ...\n"
                b"2020-01-02\t10:00:00\tIAD\t1234\t1.2.3.4\tGET\thost\t/download/drug/event.zip\t200\t-\tcurl/8%20x\n")
    rows = raw.read_access_logs(spark, cdn, "cdn").collect()
    assert rows[0].path == "/download/drug/event.zip" and rows[0].user_agent == "curl/8 x"
    s3 = write(os.path.join(d, "s3.log"),
               b'owner bucket [06/Feb/2019:00:00:38 +0000] 1.2.3.4 arn req OP key '
               b'"GET /download/food/event.zip HTTP/1.1" 200 - 2662992 3462992 70 10 "-" "Wget/1.2" -\n')
    rows = raw.read_access_logs(spark, s3, "object_store").collect()
    assert (rows[0].date, rows[0].method, rows[0].status, rows[0].bytes) == ("2019-02-06", "GET", "200", "2662992")
    pages = spark.createDataFrame([('<a href="files/a1.zip">x</a><a href="files/a2.zip">', ),
                                   ('<a href="files/a1.zip"> <a href="files/old_a3.zip">',)], "html string")
    links = raw.harvest_links(pages, "html", r'href="([^"]+\.zip)"', exclude="old_")
    assert sorted(r.link for r in links.collect()) == ["files/a1.zip", "files/a2.zip"]


def test_read_xml_records_without_schema_keeps_text(spark):
    d = folder()
    p = write(os.path.join(d, "r.xml"), b"<root><r><code>007</code></r><r><code>010</code></r></root>")
    rows = raw.read_xml_records(spark, p, "r").collect()
    assert sorted(r.code for r in rows) == ["007", "010"]
