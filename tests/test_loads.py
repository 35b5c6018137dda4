import os
import tempfile

import pytest

from vigil.operators.upsert import KeyedTable
from vigil.plans import device_events, drug_events


def actions(df):
    return {r.action: r["count"] for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_device_load_upserts_once(spark, request, which):
    base = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="load-")
    first = actions(device_events.load_device_events(spark, base, root))
    n = device_events.device_event_ingest(spark, base).count()
    assert first == {"insert": n}
    again = actions(device_events.load_device_events(spark, base, root))
    assert again == {"unchanged": n}
    assert KeyedTable(spark, f"{root}/events", "mdr_report_key").read().count() == n


def test_quarantine_split_keeps_every_row(spark, odd):
    root = tempfile.mkdtemp(prefix="load-")
    accepted, rejected = drug_events.load_checked_reports(spark, odd, root)
    total = spark.read.parquet(accepted).count() + spark.read.parquet(rejected).count()
    assert total == spark.read.parquet(f"{odd}/drug_event_reports.parquet").count()
    assert "reject_reason" not in spark.read.parquet(accepted).columns


def files(root):
    """Data files of a table by bucket folder."""
    found = {}
    for folder, _, names in os.walk(os.path.join(root, "data")):
        if "_bucket=" in folder:
            found[os.path.basename(folder)] = {n for n in names if n.endswith(".parquet")}
    return found


def test_untouched_buckets_keep_their_files(spark):
    root = tempfile.mkdtemp(prefix="table-")
    table = KeyedTable(spark, root, "id", buckets=16)
    assert table.read() is None
    docs = spark.range(400).selectExpr("cast(id as string) id", "array(id, null) list", "if(id % 7 = 0, null, 'x') note")
    assert {r.action for r in table.upsert(docs).collect()} == {"insert"}
    before = files(root)
    assert len(before) == 16
    assert {r.action for r in table.upsert(docs).collect()} == {"unchanged"}
    assert files(root) == before
    batch = docs.where("id in ('3', '14')").selectExpr("id", "list", "if(id = '14', 'now set', note) note").union(
        spark.sql("select 'new', array(1L), 'y'"))
    assert dict(map(tuple, KeyedTable(spark, root, "id").upsert(batch).collect())) == {
        "3": "unchanged", "14": "update", "new": "insert"}
    after = files(root)
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    rows = {r.id: r.note for r in table.read().collect()}
    assert len(rows) == 401 and rows["14"] == "now set" and rows["new"] == "y" and rows["7"] is None
    with pytest.raises(ValueError, match="other columns"):
        table.upsert(batch.drop("note"))
