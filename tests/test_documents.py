"""Documents built from several sources, on small made-up rows and on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import device_records, source_records

REPORT = ("safetyreportid string, safetyreportversion string, source_quarter string, receiptdate string, receivedate string, "
          "serious string, seriousnessdeath string, sender_organization string, companynumb string, occurcountry string, "
          "patient struct<reaction:array<struct<reactionmeddrapt:string>>,drug:array<struct<medicinalproduct:string>>>")
PRODUCT = ("product_ndc string, proprietary_name string, proprietary_name_suffix string, nonproprietary_name string, "
           "brand_name string, generic_name string, labeler_name string, application_number string, product_type_name string, "
           "set_id string, package_ndcs array<string>, route_name string, substance_name string, pharm_classes string")


def report(case, reactions, drugs):
    patient = {"reaction": [{"reactionmeddrapt": r} for r in reactions], "drug": [{"medicinalproduct": d} for d in drugs]}
    return (case, "1", "2020q1", "20200102", "20200101", *[None] * 5, patient)


def test_long_quoted_fields(spark):
    line = 'a,"' + "x, " * 40_000 + '""y""",,"unclosed, b'
    fields = spark.createDataFrame([(line,)], "line string").select(source_records.csv_fields(F.col("line"))).first()[0]
    assert fields == ["a", "x, " * 40_000 + '"y"', "", "unclosed", " b"]


def test_recall_pages(spark):
    page = ("<table><tr><th>Recall Number</th><td> Z-1 </td></tr><tr><th>Recall Status<sup>1</sup></th><td>Terminated on "
            "March 05, 2019</td></tr><tr><th>510(K)Number</th><td><a>K2</a> <a>K1</a></td></tr></table>")
    pages = spark.createDataFrame([("1", page), ("2", "<table></table>")], "page_id string, html string")
    legacy = spark.createDataFrame([("Z-1", "0", "P5  K1 exempt"), ("Z-1", "12", None)],
                                   "res_number string, firm_fei_number string, submission_numbers string")
    [row] = device_records.recall_documents(pages, legacy).collect()
    assert row["k_numbers"] == ["K1", "K2"] and row["pma_numbers"] == ["P5"] and row["firm_fei_number"] == "12"
    assert row["date_terminated"] == dt.date(2019, 3, 5)


def test_tobacco_reports(spark):
    # Made-up reports under two headers, one of them cut short.
    lines = [("a", 4, "REPORT_ID (ICSR),DATE_SUBMITTED,TOBACCO_PRODUCTS"), ("a", 5, '1,3/5/2019,"Cigar, little / Snus"'), ("a", 6, "2,"),
             ("b", 3, "x"), ("b", 4, "DATE_SUBMITTED,REPORT ID,REPORTED_PRODUCT_PROBLEMS"), ("b", 5, '5-Mar-19,3,"Says ""burnt"", hot"')]
    found = {r["line_no"] + 10 * (r["file_name"] == "b"): r for r in source_records.tobacco_reports(
        spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert [found[i]["report_id"] for i in (5, 6, 15)] == ["1", None, "3"] and found[6]["reject_reason"] == "field_count"
    assert found[5]["date_submitted"] == found[15]["date_submitted"] == dt.date(2019, 3, 5)
    assert found[5]["tobacco_products"] == ["Cigar, little", "Snus"] and found[15]["product_problems"] == ['Says "burnt", hot']


@pytest.mark.parametrize("job,filled", [
    (device_records.device_approval_ingest, "decision_date"), (source_records.serology_result_ingest, "date_performed"),
    (source_records.tobacco_problem_ingest, "date_submitted"),
    (source_records.product_data_element_ingest, "marketing_start_date")], ids=lambda x: getattr(x, "__name__", x))
def test_most_dates_are_read(spark, tiny, job, filled):
    rows = job(spark, tiny)
    assert rows.where(f"{filled} is not null").count() > 0.5 * rows.count() > 0


def test_animal_drugs_match_by_brand_name_or_else_by_code(spark):
    drug = "struct<brand_name:string,product_ndc:string,route:string,dose_numerator:string,dose_denominator:string,lot_expiration:string>"
    drugs = [(*names, None, "1", "x", "2021") for names in (("Alpha.", None), (None, "NDC12345-6789-01"), ("ALPHA", "12345-6789"), ("other", None))]
    row = ("20200131", "Dog", None, None)
    reports = spark.createDataFrame([("1", "kept.xml", *row, drugs, [("9", "Rash", "2")]), ("2", "gone.xml", *row, drugs, None)], f"""
        unique_aer_id_number string, file_name string, original_receive_date string, species string, age_min string, age_unit string,
        drug array<{drug}>, reaction array<struct<veddra_term_code:string,veddra_term_name:string,number_of_animals_affected:string>>""")
    dim = spark.createDataFrame([("1111-222", "alpha", "a", "L", "s1"), ("12345-6789", "Beta", "b", "L", "s2"), ("5555-555", None, "c", "L", "s3")],
                                "product_ndc string, brand_name string, generic_name string, labeler_name string, set_id string")
    (got,) = source_records.animal_reports(reports, spark.createDataFrame([("gone.xml",)], "file_name string"), dim).collect()
    assert got.unique_aer_id_number == "1"
    assert [d.product and d.product.set_id for d in got.drugs] == ["s1", "s2", "s1", None]
