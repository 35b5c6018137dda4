import datetime as dt
import io
import contextlib
import re

import pytest
from pyspark.sql import functions as F

from vigil.operators.paging import SortKey, page, page_after, traverse_pages
from vigil.plans import device_events, drug_events, recalls


def test_cursor_pages_chain_to_full_order(spark):
    # Built rows with null dates and many ties on the date.
    rows = [(f"id{i:03d}", None if i % 7 == 0 else dt.date(2020, 1, 1 + i % 3)) for i in range(110)]
    df = spark.createDataFrame(rows, "id string, day date")
    keys = [SortKey("day", descending=True)]
    full = [(r.position, r.id) for r in traverse_pages(df, keys, "id", 25).orderBy("position").collect()]
    chained, cursor = [], None
    while True:
        got = page_after(df, keys, "id", cursor, 25).orderBy("position").collect()
        chained.extend(r.id for r in got)
        if len(got) < 25 or got[-1].next_cursor is None:
            break
        last = got[-1]
        cursor = (last.day, last.id)
    assert chained == [i for _, i in full]
    assert [p for p, _ in full] == list(range(1, 111))
    skip = page(df, keys, "id", skip=50, limit=25).orderBy("position").collect()
    assert [r.id for r in skip] == chained[50:75]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in drug_events.reaction_term_counts(spark, sf001).collect())
        b = sorted(tuple(r) for r in drug_events.cursor_traversal(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert a == sorted(tuple(r) for r in drug_events.reaction_term_counts(spark, sf001).collect())
        assert b == sorted(tuple(r) for r in drug_events.cursor_traversal(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [drug_events.drug_event_ingest, drug_events.reaction_term_counts,
                                 drug_events.phrase_search, drug_events.any_field_search,
                                 device_events.device_event_ingest, recalls.recall_ingest,
                                 recalls.upsert_changed_documents],
                         ids=lambda j: j.__name__)
def test_core_plans_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "PythonUDF"):
        assert marker not in text
    # Every window over the data is partitioned: its partition list is not empty.
    sections = text.split("\n\n")
    for sec in sections:
        head = sec.strip().splitlines()[0] if sec.strip() else ""
        if re.match(r"^\(\d+\) Window$", head):
            args = next(line for line in sec.splitlines() if line.startswith("Arguments:"))
            parts = re.findall(r"\], \[([^\]]*)\]", args)
            assert parts and parts[0].strip(), args


def test_sort_over_array_elements(spark):
    # Built rows: arrays sort by their largest element descending; empty and
    # NULL arrays count as missing and come last.
    rows = [("a", [1, 9]), ("b", [5]), ("c", []), ("d", None), ("e", [9, 2]), ("f", [3, 4])]
    df = spark.createDataFrame(rows * 1, "id string, vals array<int>")
    key = SortKey("vals", descending=True, over_elements=True)
    got = [r.id for r in traverse_pages(df, [key], "id", 2).orderBy("position").collect()]
    assert got == ["a", "e", "b", "f", "c", "d"]
    first = [r.id for r in page(df, [key], "id", 0, 3).orderBy("position").collect()]
    assert first == ["a", "e", "b"]
    after = page_after(df, [key], "id", (9, "e"), 10).orderBy("position").collect()
    assert [r.id for r in after] == ["b", "f", "c", "d"]
    asc = SortKey("vals", over_elements=True)
    got = [r.id for r in traverse_pages(df, [asc], "id", 4, ).orderBy("position").collect()]
    assert got == ["a", "e", "f", "b", "c", "d"]


def test_sort_over_array_elements_with_buckets(spark):
    import random

    rnd = random.Random(5)
    rows = [(f"r{i:04d}", None if i % 11 == 0 else [rnd.randint(0, 40) for _ in range(rnd.randint(0, 3))])
            for i in range(400)]
    df = spark.createDataFrame(rows, "id string, vals array<int>")
    key = SortKey("vals", descending=True, over_elements=True)
    got = [r.id for r in traverse_pages(df, [key], "id", 50).orderBy("position").collect()]

    def sort_key(row):
        vals = row[1]
        top = max(vals) if vals else None
        return (top is None, -(top or 0), row[0])

    assert got == [r[0] for r in sorted(rows, key=sort_key)]
