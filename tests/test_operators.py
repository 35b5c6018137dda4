import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.codes import identifier_id, report_id_without_check
from vigil.functions.markup import extract_xml_fields, repair_markup
from vigil.operators.joins import backfill_fields, lookup_with_fallback, resolve_keys
from vigil.operators.reshape import pluck, prune_and_unwrap, rename_nested, union_tagged
from vigil.operators.validate import enforce_schema, split_rejects


def test_rename_nested_through_arrays(spark):
    df = spark.createDataFrame([(1, {"a": "x", "b": "y"}, [{"c": "1", "d": "2"}])],
                               "id int, s struct<a:string,b:string>, l array<struct<c:string,d:string>>")
    out = rename_nested(df, {"s.a": "alpha", "s.b": None, "l.c": "code", "id": "key"})
    assert out.schema.simpleString() == "struct<key:int,s:struct<alpha:string>,l:array<struct<code:string,d:string>>>"
    r = out.first()
    assert r.s.alpha == "x" and r.l[0].code == "1"


def test_prune_and_unwrap(spark):
    schema = "k string, ids struct<identifier:array<struct<v:string,t:string>>>, e struct<a:string,b:string>"
    df = spark.createDataFrame([("1", {"identifier": [{"v": "9", "t": ""}, {"v": " ", "t": None}]}, {"a": "", "b": None}),
                                ("", {"identifier": []}, None)], schema)
    out = prune_and_unwrap(df, {"ids": "identifier"}).collect()
    assert out[0].ids == [T.Row(v="9", t=None)] and out[0].e is None
    assert out[1].k is None and out[1].ids is None


def test_pluck_and_union(spark):
    df = spark.createDataFrame([({"x": [{"y": "1"}, {"y": "2"}]}, "z")], "a struct<x:array<struct<y:string>>>, b string")
    r = pluck(df, ["a.x.y", "b", "a.missing"]).first()
    assert r.y == ["1", "2"] and r.b == "z" and r.missing is None
    u = union_tagged({"finished": spark.createDataFrame([("1", "a")], "id string, n string"),
                      "unfinished": spark.createDataFrame([("2",)], "id string")})
    assert sorted((r.id, r.n, r.origin) for r in u.collect()) == [("1", "a", "finished"), ("2", None, "unfinished")]


def test_enforce_schema_rows(spark):
    schema = T.StructType([T.StructField("id", T.StringType(), False), T.StructField("age", T.DoubleType()),
                           T.StructField("n", T.IntegerType()), T.StructField("flag", T.BooleanType())])
    df = spark.createDataFrame([("1", "45.0", "3", "Y", None), ("", "1", "1", "n", None),
                                ("3", "unk", "x", None, None), ("4", "2", "2", "y", "extra")],
                               "id string, age string, n string, flag string, other string")
    got = enforce_schema(df, schema, strict=True, null_on_bad=("age",)).orderBy("n").collect()
    by_id = {r.id: r for r in got}
    assert by_id["1"].age == 45.0 and by_id["1"].flag is True and by_id["1"].reject_reason is None
    assert by_id[None].reject_reason == "missing:id"
    assert by_id["3"].age is None and by_id["3"].reject_reason == "bad_value:n"
    assert by_id["4"].reject_reason == "unknown_field:other"
    ok, bad = split_rejects(enforce_schema(df, schema, strict=True, null_on_bad=("age",)))
    assert ok.count() + bad.count() == df.count()


def test_key_joins(spark):
    reports = spark.createDataFrame([("r1", "a"), ("r2", "b")], "id string, v string")
    walk = spark.createDataFrame([("r1", "c9"), ("r1", "c8")], "id string, case string")
    assert sorted(r.id for r in resolve_keys(reports, walk, "id", "case").collect()) == ["c8", "r2"]
    assert [r.id for r in resolve_keys(reports, walk, "id", "case", keep_unmatched=False).collect()] == ["c8"]
    docs = spark.createDataFrame([("k1", None, []), ("k2", "x", ["p"])], "k string, fei string, pma array<string>")
    legacy = spark.createDataFrame([("k1", "F1", ["P1"]), ("k2", "F2", ["P2"])], "k string, fei string, pma array<string>")
    got = {r.k: (r.fei, r.pma) for r in backfill_fields(docs, legacy, "k", ["fei", "pma"]).collect()}
    assert got == {"k1": ("F1", ["P1"]), "k2": ("x", ["p"])}
    labels = spark.createDataFrame([("L1", "Aspirin; CAFFEINE ;zinc"), ("L2", None)], "id string, names string")
    primary = spark.createDataFrame([("aspirin", "N1")], "name string, value string")
    fallback = spark.createDataFrame([("caffeine", "N2"), ("aspirin", "N9")], "name string, value string")
    got = {r.id: r.matches for r in lookup_with_fallback(labels, "id", "names", primary, fallback).collect()}
    assert got == {"L1": ["N1", "N2"], "L2": []}


def test_markup_and_ids(spark):
    # Made-up label text for the test.
    xml = ('<document xmlns="urn:hl7-org:v3" xmlns:x="urn:x"><id root="ABC-1"/><setId root="SET-9"/>'
           '<versionNumber value="3"/><effectiveTime value="20200101"/><title>Tom & Jerry\x01</title>'
           '<x:manufacturedProduct><code code="12345-678"/></x:manufacturedProduct></document>')
    df = spark.createDataFrame([(xml,), ("<document><id root='x'></document",), (None,)], "xml string")
    rows = extract_xml_fields(df, "xml", {"title": "/document/title"}, {"ndcs": "//manufacturedProduct/code/@code"}).collect()
    assert rows[0].title == "Tom & Jerry" and rows[0].ndcs == ["12345-678"]
    assert rows[1].title is None and rows[2].title is None
    fixed = df.select(repair_markup(F.lit("a & b &amp; c &#38; <n:x>")).alias("t")).first().t
    assert fixed == "a &amp; b &amp; c &#38; <x>"
    out = extract_xml_fields(df.limit(1), "xml", {"v": "/document/versionNumber/@value"}).first()
    assert out.v == "3"
    r = spark.range(1).select(identifier_id(F.lit(" GS1 "), F.lit("00844588018923")).alias("a"),
                              report_id_without_check(F.lit("10003300-1")).alias("b")).first()
    assert r.a == "gs1_00844588018923" and r.b == "10003300"


def test_merge_deltas_inherits_base_text(spark):
    from vigil.operators.ranking import merge_deltas

    base = spark.createDataFrame([("1", "old", "base text"), ("2", "b2", "t2"), ("3", "b3", "t3")],
                                 "k string, v string, text string")
    adds = spark.createDataFrame([("2", "a2", "added"), ("4", "a4", "new")], "k string, v string, text string")
    changes = spark.createDataFrame([("1", "c1", ""), ("2", "c2", None)], "k string, v string, text string")
    got = {r.k: (r.v, r.text) for r in merge_deltas(base, adds, changes, ["k"], inherit=["text"]).collect()}
    assert got == {"1": ("c1", "base text"), "2": ("c2", "t2"), "3": ("b3", "t3"), "4": ("a4", "new")}


def test_downloads_from_both_logs(spark):
    from vigil.plans.usage import downloads_from_logs

    cols = "date string, method string, path string, status string, bytes string, user_agent string"
    cdn = spark.createDataFrame([("2020-01-02", "GET", "/download/drug/event/a.zip", "200", "10", "curl"),
                                 ("2020-01-02", "GET", "/download/drug/event/b.zip", "200", "5", "Googlebot")], cols)
    store = spark.createDataFrame([("2018-01-02", "GET", "/download/food/event/a.zip", "206", "7", None),
                                   ("2020-05-01", "GET", "/download/food/event/a.zip", "200", "9", None),
                                   ("2018-01-03", "HEAD", "/download/food/event/a.zip", "200", "1", None)], cols)
    datasets = spark.createDataFrame([("drug/event", "/download/drug/event/"),
                                      ("food/event", "/download/food/event/")], "dataset string, prefix string")
    got = {r.dataset: (r.downloads, r.bytes) for r in downloads_from_logs(cdn, store, datasets, "2019-12-31").collect()}
    assert got == {"drug/event": (1, 10), "food/event": (1, 7)}


def test_page_fields(spark):
    from vigil.functions.markup import page_fields, terminated_date

    # Made-up recall detail page for the test.
    html = ("<table><tr><th>Recall Number</th><td> Z-1234-2020 </td></tr>"
            "<tr><th>Recall Status<sup>1</sup></th><td>Terminated on 5/6/2021</td></tr></table>")
    r = spark.createDataFrame([(html,)], "h string").select(page_fields(F.col("h")).alias("m")).first()
    assert r.m == {"Recall Number": "Z-1234-2020", "Recall Status 1": "Terminated on 5/6/2021"}
    # Repeated headers, line breaks, entities, a table in a cell and tags that are never closed.
    html = ("<table><tr><th>A&amp;B<br>c</th><td>one<br/>two\nthree &lt;4&gt;&nbsp;</td></tr><tr><th>A&amp;B c</th><td>later</td></tr>"
            "<tr><th>Out</th><td>x<table><tr><th>In</th><td>y</td></tr></table>z</td><td>other</td></tr>"
            "<tr><th>Open<td>cell<tr><td>no header</td></tr><tr><th>Last</th><td>end")
    rows = spark.createDataFrame([(html,), (None,), ("",)], "h string").select(page_fields(F.col("h")).alias("m")).collect()
    assert rows[0].m == {"A&B c": "one two three <4>", "In": "y", "Out": "x In y z", "Open": "cell", "Last": "end"}
    assert rows[1].m is None and rows[2].m == {}
    d = spark.range(1).select(terminated_date(F.lit("Terminated on 5/6/2021")).alias("d")).first().d
    assert str(d) == "2021-05-06"


def test_upc_e_round_trip(spark):
    from vigil.functions.codes import code_is_valid, upc_a_to_e, upc_e_to_a

    # Standard examples: UPC-E and their UPC-A forms.
    pairs = [("04252614", "042100005264"), ("01234565", "012345000065"), ("01234531", "012300000451"),
             ("01234543", "012340000053")]
    df = spark.createDataFrame(pairs, "e string, a string")
    got = df.select(upc_e_to_a(F.col("e")).alias("a2"), upc_a_to_e(F.col("a")).alias("e2"),
                    code_is_valid(F.col("a")).alias("ok")).collect()
    assert [r.a2 for r in got] == [a for _, a in pairs]
    assert [r.e2 for r in got] == [e for e, _ in pairs]
    assert all(r.ok for r in got)


def test_scanned_barcodes(spark):
    from vigil.functions.markup import first_scanned_barcode

    # Made-up scanner report for the test.
    report = ('<barcodes><source href="images/0123-abcd.jpg"><index>'
              '<symbol type="UPC-A" quality="5"><data>012345678905</data></symbol>'
              '<symbol type="EAN-13" quality="87"><data>0012345678905</data></symbol>'
              '<symbol type="EAN-13" quality="10"><data>9999999999999</data></symbol>'
              '</index></source></barcodes>')
    got = first_scanned_barcode(spark.createDataFrame([(report,), ("<x>",)], "xml string")).collect()
    assert [tuple(r) for r in got] == [("0123-abcd", "0012345678905", 87)]


def test_check_digits_standard_examples(spark):
    from vigil.functions.codes import barcode_kind, code_check_digit, code_is_valid

    # Published examples: an EAN-13, an EAN-8 and a UPC-A, each valid, and a
    # copy of each with its last digit changed.
    codes = ["4006381333931", "73513537", "036000291452", "4006381333932", "73513536", "036000291453"]
    rows = spark.createDataFrame([(c,) for c in codes], "c string").select(
        "c", barcode_kind(F.col("c")).alias("k"), code_check_digit(F.col("c")).alias("d"),
        code_is_valid(F.col("c")).alias("ok")).collect()
    got = {r.c: (r.k, r.d, r.ok) for r in rows}
    assert got["4006381333931"] == ("ean_13", 1, True) and got["73513537"] == ("ean_8", 7, True)
    assert got["036000291452"] == ("upc_a", 2, True)
    assert not any(got[c][2] for c in codes[3:])
