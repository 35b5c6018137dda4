"""Loads of smaller source files: substances, product data elements, serology tests,
veterinary reports and tobacco problem reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.codes import repair_key
from vigil.functions.dates import parse_date, parse_first
from vigil.functions.text import blank_to_null, name_key, title_case
from vigil.operators.conform import conform_columns
from vigil.operators.sinks import accepted_rows
from vigil.plans.drug_products import dimension_from
from vigil.sources.tables import read_records


def product_data_element_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per package row of the product data element file, with real dates and names in title case."""
    rows = read_records(spark, base_dir, "drug_records", "product_data_elements")
    rows = conform_columns(rows, {"item_code": "package_ndc", "ndc11": "package_ndc11"})
    dates = ["marketing_start_date", "marketing_end_date", "inactivation_date", "reactivation_date"]
    return rows.withColumns({"proprietary_name": title_case(F.col("proprietary_name")),
                             **{name: parse_date(repair_key(F.col(name)), "yyyyMMdd") for name in dates}})


def substance_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per substance, with the names, codes and relations of its record."""
    return read_records(spark, base_dir, "drug_records", "substance_records").select(
        "uuid", F.col("approvalID").alias("unii"), F.col("substanceClass").alias("substance_class"),
        F.col("definitionType").alias("definition_type"), "status",
        F.transform("names", lambda n: F.struct(
            n["name"].alias("name"), n["type"].alias("type"), n["displayName"].alias("display_name"),
            n["languages"].alias("languages"), n["deprecated"].alias("deprecated"))).alias("names"),
        F.transform("codes", lambda c: F.struct(
            c["code"].alias("code"), c["codeSystem"].alias("code_system"), c["type"].alias("type"),
            c["comments"].alias("comments"))).alias("codes"),
        F.transform("relationships", lambda r: F.struct(
            r["type"].alias("type"), r["relatedSubstance"]["approvalID"].alias("unii"),
            r["relatedSubstance"]["refPname"].alias("name"))).alias("relationships"))


def serology_result_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed record per serology test result; ``NA`` and blanks are NULL."""
    rows = read_records(spark, base_dir, "report_records", "serology_rows")
    rows = rows.withColumns({name: F.when(F.trim(name) != "NA", blank_to_null(F.col(name))) for name in rows.columns})
    return rows.withColumns({
        "date_performed": parse_date(F.substring("date_performed", 1, 10), "yyyy-MM-dd"),
        **{name: F.col(name).try_cast("int") for name in ("sample_no", "days_from_symptom", "igm_titer", "igg_titer")}})


def animal_reports(reports: DataFrame, withdrawn: DataFrame, dim: DataFrame) -> DataFrame:
    """One document per veterinary report that was not withdrawn, each drug with its product.

    A product is found by the drug's brand name or else by its code; of several, the
    greatest by names counts.
    """
    reports = reports.join(withdrawn, "file_name", "left_anti")
    product = F.max(F.struct("brand_name", "generic_name", "labeler_name", "set_id"))
    by_code = dim.groupBy("product_ndc").agg(product.alias("of_code"))
    by_name = dim.groupBy(name_key(F.col("brand_name")).alias("name")).agg(product.alias("of_name")).where("name != ''")
    drugs = reports.select("unique_aer_id_number", F.posexplode("drug").alias("place", "drug")).select(
        "unique_aer_id_number", "place", F.col("drug.brand_name").alias("brand_name"),
        F.regexp_extract("drug.product_ndc", r"\d{4,5}-\d{3,4}", 0).alias("product_ndc"), "drug.route",
        F.col("drug.dose_numerator").try_cast("double").alias("dose_numerator"),
        F.col("drug.dose_denominator").try_cast("double").alias("dose_denominator"),
        F.coalesce(parse_first(F.col("drug.lot_expiration"), ["yyyyMMdd", "yyyyMM"]),
                   parse_date(F.concat("drug.lot_expiration", F.lit("01")), "yyyyMM")).alias("lot_expiration"))
    matched = (drugs.withColumn("name", name_key(F.col("brand_name"))).join(by_code, "product_ndc", "left")
               .join(by_name, "name", "left").withColumn("product", F.coalesce("of_name", "of_code")))
    nested = matched.groupBy("unique_aer_id_number").agg(F.sort_array(F.collect_list(
        F.struct("place", "brand_name", "product_ndc", "route", "dose_numerator", "dose_denominator", "lot_expiration",
                 "product"))).alias("drugs"))
    return reports.select(
        "unique_aer_id_number", parse_date(F.col("original_receive_date"), "yyyyMMdd").alias("original_receive_date"),
        "species", F.col("age_min").try_cast("double").alias("age_min"), "age_unit",
        F.transform("reaction", lambda r: F.struct(
            r["veddra_term_code"].alias("term_code"), r["veddra_term_name"].alias("term"),
            r["number_of_animals_affected"].try_cast("int").alias("animals_affected"))).alias("reactions")
    ).join(nested, "unique_aer_id_number", "left")


def animal_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Veterinary reports that were not withdrawn, their drugs with the names of their products."""
    reports, withdrawn = (read_records(spark, base_dir, "report_records", name)
                          for name in ("animal_event_reports", "animal_nullified_cases"))
    return animal_reports(reports, withdrawn, dimension_from(spark, base_dir))


PREAMBLE_LINES = 3


def csv_fields(line: Column) -> Column:
    """Fields of a comma-separated line; quoted ones may hold commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), 1)
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f))


def tobacco_reports(lines: DataFrame) -> DataFrame:
    """One record per line of yearly report files whose headers differ in names and order.

    Lines with fewer or more fields than their file's header have a ``reject_reason``.
    """
    headers = lines.where(F.col("line_no") == PREAMBLE_LINES + 1).select(
        "file_name", F.transform(csv_fields(F.lower("line")), lambda name: F.replace(
            F.trim(F.regexp_replace(name, r"\([^)]*\)", "")), F.lit(" "), F.lit("_"))).alias("names"))
    rows = (lines.where((F.col("line_no") > PREAMBLE_LINES + 1) & (F.trim("line") != "")).join(headers, "file_name", "left")
            .select("file_name", "line_no", "names", csv_fields(F.col("line")).alias("fields")))
    whole = F.coalesce(F.size("names") == F.size("fields"), F.lit(False))

    def field(name: str) -> Column:
        return F.when(whole, blank_to_null(F.get("fields", F.array_position("names", name).cast("int") - 1)))

    def parts(name: str) -> Column:
        return F.split(field(name), " / ")

    return rows.select(
        "file_name", "line_no", field("report_id").alias("report_id"),
        parse_first(field("date_submitted"), ["MM/dd/yyyy", "d-MMM-yyyy", "d-MMM-yy"]).alias("date_submitted"),
        parts("tobacco_products").alias("tobacco_products"), parts("reported_health_problems").alias("health_problems"),
        parts("reported_product_problems").alias("product_problems"), field("nonuser_affected").alias("nonuser_affected"),
        *[field(f"number_{what}").try_cast("int").alias(f"number_{what}")
          for what in ("tobacco_products", "health_problems", "product_problems")],
        F.when(~whole, "field_count").alias("reject_reason"))


def tobacco_problem_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per tobacco problem report that was received whole; the other lines are written apart."""
    lines = read_records(spark, base_dir, "report_records", "tobacco_report_lines")
    return accepted_rows(tobacco_reports(lines), "tobacco-reports")
