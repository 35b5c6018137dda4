import pytest

from tests.oracle import assert_same, duck
from vigil.plans import food_events as FE
from vigil.plans import usage as U

CASES = [
    (FE.food_event_ingest, FE.FOOD_EVENT_SQL),
    (FE.food_date_normalize, FE.FOOD_DATE_SQL),
    (FE.search_count_terms, FE.SEARCH_COUNT_TERMS_SQL),
    (FE.food_event_daily_counts, FE.FOOD_DAILY_COUNTS_SQL),
    (U.download_stats, U.DOWNLOAD_STATS_SQL),
    (U.api_usage_report, U.API_USAGE_SQL),
    (U.dataset_status, U.DATASET_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


def test_food_dates_built_rows(spark):
    from pyspark.sql import functions as F

    from vigil.functions.dates import parse_first

    df = spark.createDataFrame([("05/11/2014",), ("20140511",), ("2014-05-11",), ("201405",),
                                ("*",), ("N/A",), ("",), ("02/30/2014",), (" 5/1/2014 ",)], "raw string")
    got = {r.raw: (str(r.p) if r.p else None)
           for r in df.select("raw", parse_first(F.col("raw"), FE.DATE_FORMATS).alias("p")).collect()}
    assert got["05/11/2014"] == got["20140511"] == got["2014-05-11"] == "2014-05-11"
    assert got["201405"] == "2014-05-01" and got[" 5/1/2014 "] == "2014-05-01"
    assert got["*"] is None and got["N/A"] is None and got[""] is None and got["02/30/2014"] is None
