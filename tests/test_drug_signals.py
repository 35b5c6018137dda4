import math

import pytest

from tests.oracle import assert_same, duck
from vigil.operators.linkage import group_by_shared_keys
from vigil.plans import drug_signals as S


@pytest.mark.parametrize("job,sql", [(S.drug_reaction_signals, S.SIGNALS_SQL), (S.drug_event_duplicates, S.DUPLICATES_SQL)],
                         ids=["signals", "duplicates"])
@pytest.mark.parametrize("which", ["tiny", "sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base), sql)


REPORT = ("safetyreportid string, safetyreportversion string, source_quarter string, receiptdate string, receivedate string, "
          "serious string, seriousnessdeath string, sender_organization string, companynumb string, occurcountry string, "
          "patient struct<patientonsetage:string,patientonsetageunit:string,patientsex:string,"
          "reaction:array<struct<reactionmeddrapt:string>>,drug:array<struct<medicinalproduct:string,drugcharacterization:string>>>")


def report(case, drugs=(), reactions=(), company=None, day="20200101", sex=None, age=None, unit=None, country=None):
    """A made-up report; a drug is a name, with ``?`` before it if it is not suspected."""
    entries = [(d.lstrip("?"), "2" if d.startswith("?") else "1") for d in drugs]
    return (case, "1", "2020q1", "20200101", day, "1", None, "S", company, country, (age, unit, sex, [(r,) for r in reactions], entries))


def test_signal_measures(spark):
    reports = spark.createDataFrame([
        report("1", ["Alpha.", "alpha"], ["rash ", "RASH"]), report("2", ["alpha", "?beta"], ["Rash"]), report("3", ["alpha"], ["cough"]),
        report("4", ["beta", " "], ["rash", None]), report("5", ["beta"], ["cough"]), report("6")], REPORT)
    rows = {(r.drug, r.reaction): r for r in S.reaction_signals(reports).collect()}
    assert set(rows) == {("alpha", "RASH"), ("alpha", "COUGH"), ("beta", "RASH"), ("beta", "COUGH")}
    r = rows["alpha", "RASH"]  # a = 2, b = 1, c = 1, d = 2
    assert (r.n_cases, r.drug_cases, r.reaction_cases, r.expected) == (2, 3, 3, 1.5)
    assert r.prr == pytest.approx(2) and r.ror == pytest.approx(4)
    assert r.ror_low == pytest.approx(math.exp(math.log(4) - 1.96 * math.sqrt(3)))
    assert r.ic == pytest.approx(math.log2(2.5 / 2))


def test_measures_that_would_divide_by_zero_are_null(spark):
    row = S.reaction_signals(spark.createDataFrame([report("1", ["alpha"], ["rash"])], REPORT)).first()
    assert (row.expected, row.prr, row.ror, row.ror_low, row.ic) == (1.0, None, None, None, 0.0)


def test_duplicates_agree_in_five_of_six(spark):
    same = dict(drugs=["alpha", "beta"], reactions=["rash"], sex="1", age="45", unit="801", country="FR")
    reports = spark.createDataFrame([
        report("10", **same), report("9", **{**same, "drugs": ["Beta.", "ALPHA", "alpha"], "age": "45.0", "country": "us"}),
        report("8", **{**same, "country": "us", "sex": "2"}),  # two facts away from 10, linked through 9
        report("7", **{**same, "country": None, "sex": None}),  # missing values agree with nothing
        report("6", company=" ab "), report("5", company="AB"), report("4", company=" "), report("3", company=" "), report("2")], REPORT)
    got = {tuple(r) for r in S.duplicate_cases(reports.union(reports)).collect()}
    assert got == {("10", "10", 3), ("9", "10", 3), ("8", "10", 3), ("5", "5", 2), ("6", "5", 2)}


def test_long_chains_and_common_keys_make_one_group(spark):
    chain = [(n, f"k{k}") for n in range(200) for k in (n, n + 1)]
    crowd = [(n, "common") for n in range(1000, 1500)]
    members = spark.createDataFrame([*chain, *crowd, (5000, "alone"), (5000, "alone"), (5001, None), (None, "common")], "node long, key string")
    got = sorted(tuple(r) for r in group_by_shared_keys(members).collect())
    assert got == [(n, 0, 200) for n in range(200)] + [(n, 1000, 500) for n in range(1000, 1500)]
    assert group_by_shared_keys(members.where("node > 5000")).isEmpty()
