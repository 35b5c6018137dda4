import pytest

from tests.oracle import assert_same, duck
from vigil.plans import substances as S

RECORD = ("uuid string, approvalID string, names array<struct<name:string,displayName:boolean>>, "
          "codes array<struct<code:string,codeSystem:string>>, "
          "relationships array<struct<type:string,relatedSubstance:struct<approvalID:string>>>")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(S.drug_substance_codes(spark, base), duck(base), S.SUBSTANCE_CODES_SQL)


def test_other_names_count_only_without_a_display_name_and_circles_end(spark):
    def record(uuid, unii, names, *moieties):
        return (uuid, unii, names, [("R" + uuid, "RXCUI"), ("x", "OTHER"), (" ", "RXCUI")],
                [("ACTIVE MOIETY", (m,)) for m in moieties] + [("SALT", ("NO",))])

    records = spark.createDataFrame([
        record("1", "U1", [("Alpha Salt", True)], "U2"), record("2", "U2", [("alpha", True)], "U3", None),
        record("3", "U3", [("beta", True), ("alpha", False)], "U2"), record("4", None, [(" Gamma ", None)], "U1"),
        ("5", "U5", None, None, None)], RECORD)
    products = spark.createDataFrame([("alpha salt; Alpha;alpha ",), ("GAMMA",), ("delta; ;",), (None,)], "substance_name string")
    rows = {r[0]: tuple(r)[1:] for r in S.substance_codes(products, records).collect()}
    assert rows == {
        "ALPHA SALT": (1, "display", ["U1"], ["R1"], ["U2", "U3"]),
        "ALPHA": (1, "display", ["U2"], ["R2"], ["U2", "U3"]),
        "GAMMA": (1, "other", [], ["R4"], ["U1", "U2", "U3"]),
        "DELTA": (1, None, [], [], [])}
