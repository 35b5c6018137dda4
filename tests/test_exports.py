import glob
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vigil.plans import exports as X
from vigil.sources.zipped_json import DOCUMENT_FIELDS, ZippedJson

CASES = [
    (X.quarter_partitioned_export, X.QUARTER_EXPORT_SQL),
    (X.chunked_json_export, X.CHUNK_LISTING_SQL),
    (X.changed_partition_detect, X.CHANGED_PARTITIONS_SQL),
    (X.dataset_freshness, X.FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_written_chunks_hold_each_document_once(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "drug-event")
    docs = X._partitioned_documents(spark, sf001)
    written = X.write_chunks(docs, "safetyreportid", out, 500, "drug-event").collect()
    listing = X.chunk_listing(docs, 500, "drug-event").collect()
    key = lambda r: (r.partition, r.file_name, r.skip, r.records, r.total)
    assert sorted(map(key, written)) == sorted(map(key, listing))
    seen = []
    for row in written:
        path = os.path.join(out, row.partition, row.file_name)
        assert os.path.getsize(path) == row.bytes
        with zipfile.ZipFile(path) as z:
            body = json.loads(z.read(z.namelist()[0]))
        assert body["meta"] == {"results": {"skip": row.skip, "limit": row.records, "total": row.total}}
        ids = [d["safetyreportid"] for d in body["results"]]
        assert ids == sorted(ids) and len(ids) == row.records
        assert all("patient" in d for d in body["results"])
        seen.extend(ids)
    assert len(seen) == len(set(seen)) == docs.count()
    assert sorted(os.path.join(r.partition, r.file_name) for r in written) == sorted(
        os.path.relpath(p, out) for p in glob.glob(os.path.join(out, "*", "*.zip")))
    assert not glob.glob(os.path.join(out, "_unfinished*"))
    schema = spark.read.text(os.path.join(out, "schema")).first()[0]
    assert '"safetyreportid"' in schema and '"partition"' not in schema


def test_failed_export_leaves_no_file(spark):
    """A task that finds fewer documents than its file should hold ends the export."""
    out = tempfile.mkdtemp(prefix="export-")
    rows = [("2014q1", "a-0001-of-0001.json.zip", 0, 1, 1, "{}"), ("2014q2", "a-0001-of-0001.json.zip", 0, 3, 3, "{}")]
    spark.dataSource.register(ZippedJson)
    with pytest.raises(Exception, match="instead of 3"):
        spark.createDataFrame(rows, DOCUMENT_FIELDS).repartition(2, "partition").write.format("zipped_json").mode("append").save(out)
    assert os.listdir(out) == []


def test_positions_within_many_partitions(spark, sf001):
    from vigil.operators.paging import SortKey, positions_within

    docs = X._partitioned_documents(spark, sf001).select("partition", "safetyreportid")
    got = positions_within(docs, "partition", [SortKey("safetyreportid")], partitions=13)
    rows = got.collect()
    by = {}
    for r in rows:
        by.setdefault(r.partition, []).append((r.position, r.safetyreportid))
    for part, items in by.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [i for _, i in items] == sorted(i for _, i in items)


def test_quarters_are_written_with_their_schema(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "x")
    ids = X.quarter_partitioned_export(spark, sf001, out)
    assert os.path.isdir(os.path.join(out, "data", "partition=all_other"))
    schema = spark.read.text(os.path.join(out, "schema")).first()[0]
    assert "safetyreportid" in schema
    assert ids.count() == X._partitioned_documents(spark, sf001).count()


def test_export_manifest_matches_partitions(spark, sf001):
    man = {r.partition: r for r in X.export_manifest(spark, sf001).collect()}
    parts = {}
    for r in X.quarter_partitioned_export(spark, sf001).collect():
        parts[r.partition] = parts.get(r.partition, 0) + 1
    assert {p: m.records for p, m in man.items()} == parts
    assert sum(m.size_mb for m in man.values()) > 0
    for p, m in man.items():
        assert m.files == -(-m.records // X.DRUG_EVENT_CHUNK_ROWS)
        assert m.display_name == ("All other data" if p == "all_other" else f"{p[:4]} Q{p[5]}")
        assert m.size_mb >= 0
