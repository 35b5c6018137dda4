import pytest

from tests.oracle import assert_same, duck
from vigil.plans import device_events as V

CASES = [
    (V.device_event_line_stitch, V.STITCH_SQL),
    (V.device_event_line_parse, V.PARSE_SQL),
    (V.device_event_weekly_merge, V.MERGE_SQL),
    (V.device_event_ingest, V.DEVICE_INGEST_SQL),
    (V.report_key_repair, V.REPORT_KEY_REPAIR_SQL),
    (V.code_decode, V.CODE_DECODE_SQL),
    (V.device_class_ingest, V.DEVICE_CLASS_SQL),
    (V.device_event_enrichment, V.DEVICE_ENRICHMENT_SQL),
    (V.submission_classify, V.SUBMISSION_CLASSIFY_SQL),
    (V.device_event_first_device, V.FIRST_DEVICE_SQL),
    (V.device_public_projection, V.PUBLIC_PROJECTION_SQL),
    (V.device_dimension_build, V.DEVICE_DIMENSION_SQL),
    (V.device_product_code_counts, V.DEVICE_PRODUCT_CODE_COUNTS_SQL),
    (V.device_narrative_search, V.DEVICE_NARRATIVE_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_stitch_built_rows(spark):
    rows = [("f", 0, "HEADER"), ("f", 1, "12|a|b"), ("f", 2, "tail of 12"), ("f", 3, "   "),
            ("f", 5, " 13.0|c"), ("f", 6, "more"), ("f", 6, "more"), ("g", 1, "x"),
            ("g", 2, "A7|z"), ("g", 9, "MDR_REPORT_KEY|h")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in V.stitch_master_lines(df).collect())
    assert got == [("f", 1, "12|a|b tail of 12"), ("f", 5, " 13.0|c more"),
                   ("g", 2, "A7|z"), ("g", 9, "MDR_REPORT_KEY|h")]
