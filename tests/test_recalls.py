import pytest

from tests.oracle import assert_same, duck
from vigil.plans import recalls as R

CASES = [
    (R.recall_ingest, R.RECALL_TABLE_SQL),
    (R.recall_ndc_extract, R.NDC_EXTRACT_SQL),
    (R.recall_barcode_extract, R.BARCODE_EXTRACT_SQL),
    (R.barcode_audit, R.BARCODE_AUDIT_SQL),
    (R.recall_view_search, R.RECALL_VIEW_SEARCH_SQL),
    (R.search_match_total, R.SEARCH_MATCH_TOTAL_SQL),
    (R.upsert_changed_documents, R.UPSERT_SQL),
    (R.recall_report_date_counts, R.RECALL_REPORT_DATE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_code_extraction_examples(spark):
    from pyspark.sql import functions as F

    from vigil.functions.codes import extract_barcodes, extract_drug_codes

    df = spark.createDataFrame(
        [("NDC 12345-678-90, 1234-5678-90 and 12345678901 or 1234567890x; 123456789012",),
         ("UPC 6-98997-80615-8 and 3 0603-7039-39 7 and 698997806159",),
         (None,)], "t string")
    got = df.select(extract_drug_codes(F.col("t")).alias("n"), extract_barcodes(F.col("t")).alias("b")).collect()
    assert got[0].n == ["1234-5678-90", "12345-678-90", "1234567890", "12345678901"]
    assert got[1].b == ["306037039397", "698997806158"]
    assert got[2].n == [] and got[2].b == []


def test_address_split(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("Acme Inc.\n12 Main St\nSuite 4\nSpringfield, IL 62701\nUnited States",),
         ("Acme Inc.\nsomewhere",), (None,)], "a string")
    rows = df.select(R.split_address(F.col("a")).alias("x")).select("x.*").collect()
    assert rows[0].street == "12 Main St, Suite 4" and rows[0].city == "Springfield"
    assert rows[0].state == "IL" and rows[0].postal_code == "62701" and rows[0].country == "United States"
    assert rows[0].parsed and not rows[1].parsed and rows[1].raw == "Acme Inc.\nsomewhere"
    assert rows[2].parsed is False
