"""Device clearances, approvals, registrations, identifiers and recalls.

Each job turns the records of one or more source files into documents and adds the
classification of their product codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.codes import repair_key, submission_class
from vigil.functions.dates import parse_date, parse_first
from vigil.functions.markup import page_fields, terminated_date
from vigil.functions.text import blank_to_null
from vigil.operators.conform import decode_codes
from vigil.operators.ranking import latest_by
from vigil.plans.device_events import classes_with_specialty
from vigil.plans.device_links import facility_listings, with_facilities, with_references
from vigil.sources.tables import read_records, read_table

CLASS_FIELDS = ["device_name", "device_class", "regulation_number", "medical_specialty_description"]


def device_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``product_code`` and its classification as the struct ``classification``."""
    classes = classes_with_specialty(read_table(spark, base_dir, "device_classes"),
                                     read_table(spark, base_dir, "code_lookup"))
    return classes.select("product_code", F.struct(*CLASS_FIELDS).alias("classification"))


def _dates(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: parse_date(F.col(name), "MM/dd/yyyy") for name in names})


def device_clearance_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per premarket clearance, with decision and committee in words and its facilities, recalls and reports."""
    lookup = read_table(spark, base_dir, "code_lookup")
    docs = _dates(read_records(spark, base_dir, "device_records", "device_clearances"), "date_received", "decision_date")
    docs = decode_codes(docs, "decision_code", lookup, "decision_code", "decision_description")
    docs = decode_codes(docs, "advisory_committee", lookup, "medical_specialty", "advisory_committee_description")
    docs = with_references(spark, base_dir, docs, "k_number", "clearance")
    return docs.join(device_classes(spark, base_dir), "product_code", "left")


def device_approval_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per premarket approval or supplement, with its committee in words; copies are dropped."""
    lookup = read_table(spark, base_dir, "code_lookup")
    docs = read_records(spark, base_dir, "device_records", "device_approvals").distinct()
    docs = decode_codes(_dates(docs, "date_received", "decision_date"), "advisory_committee", lookup,
                        "medical_specialty", "advisory_committee_description")
    docs = with_references(spark, base_dir, docs, "pma_number", "approval")
    return docs.join(device_classes(spark, base_dir), "product_code", "left")


def device_registration_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per device listing: its facility, agent, owner, products, names and activities."""
    def records(name: str) -> DataFrame:
        return read_records(spark, base_dir, "device_records", name)

    site = F.struct("registration_number", "fei_number", "name", "reg_status_id", "city", "state_id", "iso_country_code")
    sites = records("registrations").groupBy("reg_key").agg(
        F.max(F.when(F.col("address_type_id") == "F", site)).alias("facility"),
        F.max(F.when(F.col("address_type_id") == "U", site)).alias("us_agent"))
    owners = records("owner_operators").groupBy("reg_key").agg(
        F.max(F.struct("firm_name", "owner_operator_number")).alias("owner_operator"))
    products = (records("listing_products").join(device_classes(spark, base_dir), "product_code", "left")
                .groupBy("key_val").agg(F.sort_array(F.collect_list(F.struct("product_code", "exempt", "classification")))
                                        .alias("products")))
    names = (records("listing_names").select(repair_key(F.col("key_val")).alias("key_val"), "proprietary_name")
             .groupBy("key_val").agg(F.sort_array(F.collect_set("proprietary_name")).alias("proprietary_names")))
    types = (records("listing_types").join(records("establishment_types"), "establishment_type_id", "left")
             .groupBy("registration_listing_id")
             .agg(F.sort_array(F.collect_set(F.coalesce("description", "establishment_type_id"))).alias("establishment_types")))
    number = F.upper(F.trim("premarket_submission_number"))
    docs = _dates(records("registration_listings"), "created_date")
    docs = docs.withColumns({"k_number": F.when(submission_class(number) == "clearance", number),
                             "pma_number": F.when(submission_class(number) == "approval", number)})
    return (docs.join(sites, "reg_key", "left").join(owners, "reg_key", "left").join(products, "key_val", "left")
            .join(names, "key_val", "left").join(types, "registration_listing_id", "left"))


def device_identifier_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per device identifier record, without empty members, with the class of each product code."""
    records = read_records(spark, base_dir, "device_records", "device_identifiers")
    sizes = F.filter("deviceSizes", lambda s: s["size"].isNotNull() | s["sizeText"].isNotNull())
    docs = records.select(
        F.col("publicDeviceRecordKey").alias("public_device_record_key"),
        parse_date(F.col("devicePublishDate"), "yyyy-MM-dd").alias("publish_date"),
        F.col("brandName").alias("brand_name"), F.col("companyName").alias("company_name"),
        F.col("singleUse").try_cast("boolean").alias("is_single_use"),
        F.transform("identifiers", lambda i: F.struct(
            i["deviceId"].alias("id"), i["deviceIdType"].alias("type"), i["deviceIdIssuingAgency"].alias("issuing_agency"),
            i["pkgQuantity"].try_cast("int").alias("package_quantity"))).alias("identifiers"),
        F.transform(sizes, lambda s: F.struct(
            s["sizeType"].alias("type"), s["size"]["value"].alias("value"), s["size"]["unit"].alias("unit"),
            s["sizeText"].alias("text"))).alias("device_sizes"))
    codes = (records.select(F.col("publicDeviceRecordKey").alias("public_device_record_key"),
                            F.posexplode("productCodes").alias("place", "product_code"))
             .join(device_classes(spark, base_dir), "product_code", "left").groupBy("public_device_record_key")
             .agg(F.sort_array(F.collect_list(F.struct("place", F.col("product_code").alias("code"), "classification"))).alias("codes")))
    codes = codes.select("public_device_record_key", F.transform(
        "codes", lambda c: F.struct(c["code"].alias("code"), c["classification"].alias("classification"))).alias("product_codes"))
    return docs.join(codes, "public_device_record_key", "left")


def submissions(words: Column, kind: str) -> Column:
    """Submission numbers of one kind among words separated by white space."""
    return F.filter(F.split(F.coalesce(words, F.lit("")), r"\s+"), lambda w: submission_class(w) == kind)


def recall_documents(pages: DataFrame, legacy: DataFrame) -> DataFrame:
    """One document per recall number from stored web pages, completed from the older recall file.

    Pages without a recall number tell of no recall that could be named; they are left out.
    """
    cell = page_fields(F.col("html"))
    docs = pages.select("page_id", cell.alias("cell")).select(
        "page_id", blank_to_null(F.col("cell")["Recall Number"]).alias("recall_number"),
        parse_first(F.col("cell")["Date Initiated by Firm"], ["MMMM d, yyyy", "MM/dd/yyyy"]).alias("date_initiated"),
        F.col("cell")["Recall Status 1"].alias("status"), F.col("cell")["Recall Event ID"].alias("event_id"),
        blank_to_null(F.regexp_extract(F.col("cell")["Product Classification"], r"Product Code\s+(\w+)", 1)).alias("product_code"),
        F.col("cell")["Product"].alias("product_description"),
        F.col("cell")["Recalling Firm/Manufacturer"].alias("recalling_firm"),
        F.col("cell")["Manufacturer Reason for Recall"].alias("reason_for_recall"),
        F.col("cell")["510(K)Number"].alias("numbers"))
    docs = latest_by(docs.where("recall_number is not null"), ["recall_number"], [F.length("page_id"), F.col("page_id")])
    older = legacy.groupBy(F.trim("res_number").alias("recall_number")).agg(
        F.max(F.when(~F.trim("firm_fei_number").isin("", "0"), F.trim("firm_fei_number"))).alias("firm_fei_number"),
        F.concat_ws(" ", F.collect_set("submission_numbers")).alias("older_numbers"))
    numbers = F.concat_ws(" ", "numbers", "older_numbers")
    return docs.join(older, "recall_number", "left").withColumns({
        "date_terminated": terminated_date(F.col("status")),
        "k_numbers": F.array_sort(F.array_distinct(submissions(numbers, "clearance"))),
        "pma_numbers": F.array_sort(F.array_distinct(submissions(numbers, "approval")))}).drop("numbers", "older_numbers")


def device_recall_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per device recall with the class of its product code and the facilities of its submissions."""
    pages, legacy, listings, sites = (read_records(spark, base_dir, "device_records", name) for name in (
        "device_recall_pages", "device_recall_legacy", "registration_listings", "registrations"))
    docs = with_facilities(recall_documents(pages, legacy), facility_listings(listings, sites))
    return docs.join(device_classes(spark, base_dir), "product_code", "left")
