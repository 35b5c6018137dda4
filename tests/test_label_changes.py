import pytest

from tests.oracle import assert_same, duck
from vigil.plans import label_changes as C


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(C.label_version_changes(spark, base), duck(base), C.VERSION_CHANGES_SQL)


def test_neighbouring_versions_are_compared(spark):
    labels = spark.createDataFrame([
        ("a", "S", "9", [("1", "Take  one\n"), ("2", "x"), ("2", "y"), (None, "no code")]),
        ("b", "s", "12", [("1", " Take one"), ("2", "y"), ("2", "x"), ("3", None)]),  # white space alone is no change, order is
        ("c", "s", "12", [("1", "take one"), ("3", None)]), ("d", "s", "20", None), ("e", "other", "1", [("1", "z")])],
        "spl_id string, set_id string, version_number string, sections array<struct<code:string,text:string>>")
    got = sorted(tuple(r) for r in C.version_changes(labels).collect())
    assert got == [
        ("s", "b", "a", "2", "changed", ["x", "y"], ["y", "x"]), ("s", "b", "a", "3", "added", [], [None]),
        ("s", "c", "b", "1", "changed", [" Take one"], ["take one"]), ("s", "c", "b", "2", "removed", ["y", "x"], []),
        ("s", "d", "c", "1", "removed", ["take one"], []), ("s", "d", "c", "3", "removed", [None], [])]
