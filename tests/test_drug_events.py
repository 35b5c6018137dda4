import pytest

from tests.oracle import assert_same, duck
from vigil.plans import drug_events as D

CASES = [
    (D.drug_event_ingest, D.CASE_TABLE_SQL),
    (D.drug_event_schema_enforce, D.SCHEMA_ENFORCE_SQL),
    (D.drug_name_normalize, D.NAME_KEY_SQL),
    (D.reaction_term_counts, D.REACTION_TERM_COUNTS_SQL),
    (D.drug_event_daily_counts, D.DAILY_COUNTS_SQL),
    (D.search_daily_counts, D.SEARCH_DAILY_COUNTS_SQL),
    (D.sorted_documents, D.SORTED_DOCUMENTS_SQL),
    (D.skip_limit_page, D.SKIP_LIMIT_PAGE_SQL),
    (D.search_sort_page, D.SEARCH_SORT_PAGE_SQL),
    (D.cursor_page, D.CURSOR_PAGE_SQL),
    (D.cursor_traversal, D.CURSOR_TRAVERSAL_SQL),
    (D.batch_report_counts, D.BATCH_REPORT_COUNTS_SQL),
    (D.match_all_search, D.MATCH_ALL_SQL),
    (D.term_search, D.TERM_SEARCH_SQL),
    (D.phrase_search, D.PHRASE_SEARCH_SQL),
    (D.exact_value_search, D.EXACT_VALUE_SEARCH_SQL),
    (D.wildcard_search, D.WILDCARD_SEARCH_SQL),
    (D.range_search, D.RANGE_SEARCH_SQL),
    (D.field_presence_search, D.FIELD_PRESENCE_SQL),
    (D.boolean_search, D.BOOLEAN_SEARCH_SQL),
    (D.array_element_search, D.ARRAY_ELEMENT_SEARCH_SQL),
    (D.any_field_search, D.ANY_FIELD_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_terms_approx_within_bound(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    exact = dict(con.execute(D.REACTION_TERM_COUNTS_SQL.replace("LIMIT 100", "")).fetchall() and [
        (t, c) for _, t, c in con.execute(D.REACTION_TERM_COUNTS_SQL.replace("LIMIT 100", "")).fetchall()])
    n_cases = con.execute(f"SELECT count(*) FROM ({D.CURRENT_DOCUMENTS_SQL})").fetchone()[0]
    bound = 0.01 * n_cases
    got = {r.term: r["count"] for r in D.top_terms_approx(spark, base).collect()}
    assert len(got) <= 100
    for term, count in got.items():
        assert exact[term] - bound <= count <= exact[term]
    ordered = sorted(exact.values(), reverse=True)
    c100 = ordered[99] if len(ordered) >= 100 else 0
    must = {t for t, c in exact.items() if c > c100 + bound}
    assert must <= set(got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_field_coverage_against_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    got = {r.path: r.documents for r in D.drug_field_coverage(spark, base).collect()}
    docs = f"({D.CURRENT_DOCUMENTS_SQL})"
    want = {
        "safetyreportid": f"SELECT count(*) FROM {docs} WHERE safetyreportid IS NOT NULL",
        "companynumb": f"SELECT count(*) FROM {docs} WHERE companynumb IS NOT NULL",
        "primarysource.qualification": f"SELECT count(*) FROM {docs} WHERE primarysource.qualification IS NOT NULL",
        "patient.patientonsetage": f"SELECT count(*) FROM {docs} WHERE patient.patientonsetage IS NOT NULL",
        "patient.drug.drugindication": f"SELECT count(*) FROM {docs} WHERE len(list_filter(patient.drug, lambda d: d.drugindication IS NOT NULL)) > 0",
        "patient.reaction.reactionoutcome": f"SELECT count(*) FROM {docs} WHERE len(list_filter(patient.reaction, lambda d: d.reactionoutcome IS NOT NULL)) > 0",
    }
    for path, sql in want.items():
        assert got[path] == con.execute(sql).fetchone()[0], path
    assert len(got) == 23
