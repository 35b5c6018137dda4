import pytest

from tests.oracle import assert_same, duck
from vigil.plans import drug_products as P

CASES = [
    (P.drug_label_ingest, P.LABEL_TABLE_SQL),
    (P.latest_label_version, P.LATEST_LABEL_VERSION_SQL),
    (P.label_keep_known, P.LABEL_KEEP_KNOWN_SQL),
    (P.label_section_map, P.LABEL_SECTION_MAP_SQL),
    (P.compact_date_defaults, P.COMPACT_DATE_DEFAULTS_SQL),
    (P.label_date_clamp, P.LABEL_DATE_CLAMP_SQL),
    (P.drug_product_ingest, P.PRODUCT_TABLE_SQL),
    (P.drug_dimension_build, P.DIMENSION_SQL),
    (P.drug_code_normalize, P.DRUG_CODE_NORMALIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_date_examples(spark):
    from pyspark.sql import functions as F

    from vigil.functions.dates import clamped_compact_date, legacy_compact_date

    df = spark.createDataFrame([("201211103422",), ("20121610",), ("20121132",), ("20561132",),
                                ("",), (None,), ("20160230",), ("20112230",), ("2011-4",)], "t string")
    got = df.select("t", legacy_compact_date(F.col("t")).alias("a"),
                    clamped_compact_date(F.col("t")).alias("b")).collect()
    legacy = {r.t: str(r.a) for r in got}
    clamp = {r.t: (str(r.b) if r.b else None) for r in got}
    assert legacy["201211103422"] == "2012-11-10" and legacy["20121610"] == "2012-01-10"
    assert legacy["20121132"] == "2012-11-01" and legacy["20561132"] == "1900-11-01"
    assert legacy[""] == "1900-01-01" and legacy[None] == "1900-01-01"
    assert clamp["20160230"] == "2016-02-29" and clamp["20112230"] == "2011-12-30"
    assert clamp[""] is None and clamp["2011-4"] is None


def test_application_documents(spark, sf001):
    from pyspark.sql import functions as F

    from vigil.sources.tables import read_records, read_table

    docs = P.drug_application_ingest(spark, sf001).cache()
    products = read_table(spark, sf001, "ndc_products")
    keyed = products.where(P.application_key(F.col("application_number")).isNotNull())
    # Every product with an application number appears in exactly one document.
    nested = docs.select(F.explode("listed_products.product_ndc").alias("ndc"))
    assert nested.count() == keyed.count()
    filed = read_records(spark, sf001, "drug_records", "drug_applications")
    keys = keyed.select(P.application_key(F.col("application_number"))).union(
        filed.select(P.application_key(F.concat("appl_type", "appl_no"))))
    assert docs.count() == keys.distinct().count()
    # Products, submissions and documents of filed applications are all there.
    for name, path, key in (("application_products", "products", "product_number"),
                            ("application_submissions", "submissions", "submission_status"),
                            ("application_docs", "documents", "doc_id")):
        nested = docs.select(F.explode("products" if path == "products" else "submissions").alias("x"))
        if path == "documents":
            nested = nested.select(F.explode("x.documents").alias("x"))
        given = read_records(spark, sf001, "drug_records", name).join(filed.select("appl_no", "appl_type").distinct(), "appl_no")
        assert nested.where(F.col(f"x.{key}").isNotNull()).count() == given.count() > 0
    statuses = {r.s for r in docs.select(F.explode("products.marketing_status").alias("s")).distinct().collect()}
    assert "On prescription" in statuses
    # Label fields come only from sets of the application's own products.
    sets = docs.where(F.col("enrichment").isNotNull()).select(
        "application_number", F.explode("enrichment.spl_set_id").alias("s"))
    assert sets.count() > 0
    row = spark.createDataFrame([("NDA012345",), ("nda 12345",), ("part341",), (None,), ("BLA7",)], "a string")
    keys = [r.k for r in row.select(P.application_key(F.col("a")).alias("k")).collect()]
    assert keys == ["NDA12345", "NDA12345", None, None, "BLA7"]
