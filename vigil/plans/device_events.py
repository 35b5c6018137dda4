"""Device adverse event reports: raw master lines -> current master rows ->
nested report documents with devices and narrative texts.

The master file arrives as pipe-delimited text: a base file plus weekly add
and change files. Records may be broken over several physical lines, header
lines repeat inside files, and keys are written as ``' 123.0'``. The jobs
here repair the lines, quarantine malformed records, merge the weekly deltas
into one current row per report key, and nest the device and text tables
under it. Device rows are also linked to the device classification table by
product code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.codes import key_as_long, repair_key, split_submissions, submission_class
from vigil.functions.dates import parse_date
from vigil.operators.assemble import attach_one, nest_children
from vigil.operators.conform import code_table, decode_codes, public_projection
from vigil.operators.lines import split_fields, stitch_lines
from vigil.operators.ranking import latest_by
from vigil.sources.tables import read_records, read_table

# A master record starts with an optional letter, digits and an optional
# ".0" before the first pipe (leading spaces allowed), or is a header line.
RECORD_START = r"^ *[A-Za-z]?[0-9]+(\.0)?\||^MDR_REPORT_KEY\|"
HEADER_KEY = "MDR_REPORT_KEY"
N_FIELDS = 11


def file_kind(file_name: Column) -> Column:
    return (F.when(file_name == "mdrfoi.txt", "base")
            .when(file_name.startswith("mdrfoiAdd"), "add")
            .when(file_name.startswith("mdrfoiChange"), "change"))


def file_date(file_name: Column) -> Column:
    """The 8-digit date in a weekly file name, as text (NULL for the base file)."""
    d = F.regexp_extract(file_name, r"(\d{8})", 1)
    return F.when(d != "", d)


# ---------------------------------------------------------------- operators


def stitch_master_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, first_line_no, record)``: one row per whole master record."""
    return stitch_lines(lines, "file_name", "line_no", "line", F.col("line").rlike(RECORD_START))


def parse_master_records(records: DataFrame) -> DataFrame:
    """Split records into fields, repair the key and give each malformed
    record a ``reject_reason``. Header records are skipped."""
    first = F.split(F.col("record"), r"\|", 2).getItem(0)
    body = records.where(F.upper(first) != HEADER_KEY)
    fields = split_fields(F.regexp_replace(F.col("record"), r"\|$", ""), r"\|", N_FIELDS)
    parsed = body.select("file_name", "first_line_no", fields.alias("_f"))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i - 1)

    key = F.regexp_replace(F.trim(field(1)), r"\.0$", "")
    reason = (F.when(F.size("_f") < N_FIELDS, "field_count")
              .when(~key.rlike(r"^[0-9]+$"), "bad_key"))
    return parsed.select(
        "file_name", "first_line_no",
        key.alias("mdr_report_key"),
        parse_date(field(5), "MM/dd/yyyy").alias("date_received"),
        field(6).alias("event_type"),
        field(10).alias("manufacturer_name"),
        field(11).alias("event_location"),
        reason.alias("reject_reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull())


def with_merge_order(records: DataFrame) -> DataFrame:
    """Accepted records with their integer key, file kind and file date."""
    kind = file_kind(F.col("file_name"))
    return (records.withColumn("source_kind", kind)
            .where(F.col("source_kind").isNotNull())
            .withColumn("mdr_report_key", F.col("mdr_report_key").try_cast("long"))
            .where(F.col("mdr_report_key").isNotNull())
            .withColumn("file_date", file_date(F.col("file_name"))))


def merge_order() -> list[Column]:
    """Precedence of a master record: change beats add beats base, then the
    later file date, then the later record in the file."""
    rank = (F.when(F.col("source_kind") == "change", 2)
            .when(F.col("source_kind") == "add", 1).otherwise(0))
    return [rank, F.col("file_date"), F.col("first_line_no")]

MASTER_COLUMNS = ["mdr_report_key", "source_kind", "file_name", "date_received", "event_type",
                  "manufacturer_name", "event_location"]


def merge_masters(records: DataFrame) -> DataFrame:
    """One current master row per report key: change beats add beats base,
    then the later file date, then the later record in the file.

    ``records`` carries ``source_kind``, ``file_date`` and ``first_line_no``
    (see :func:`with_merge_order`); the result keeps them, so it can be the
    base of the next merge.
    """
    return latest_by(records, ["mdr_report_key"], merge_order())


def master_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "device_event_lines")
    parsed = parse_master_records(stitch_master_lines(lines))
    return merge_masters(with_merge_order(accepted(parsed)))


def device_rows(devices: DataFrame) -> DataFrame:
    """Device rows keyed by the repaired integer report key (rows whose key is
    not an integer are left out), with the sequence number as an integer."""
    return (devices.withColumn("_seq", key_as_long(F.col("device_sequence_number")).try_cast("int"))
            .withColumn("mdr_report_key", key_as_long(F.col("mdr_report_key")))
            .where(F.col("mdr_report_key").isNotNull()))


def assemble_reports(masters: DataFrame, devices: DataFrame, texts: DataFrame,
                     lookup: DataFrame) -> DataFrame:
    """Current master rows with their devices and distinct narrative texts."""
    docs = decode_codes(masters, "event_type", lookup, "event_type", "event_type_text")
    docs = nest_children(
        docs, device_rows(devices), ["mdr_report_key"], "devices",
        [F.col("_seq").alias("sequence"), F.col("device_report_product_code").alias("product_code"),
         F.col("brand_name")])
    txt = (texts.withColumn("_key", key_as_long(F.col("mdr_report_key")))
           .where(F.col("_key").isNotNull()).drop("mdr_report_key"))
    # One text per text key: the longest text, then the smallest (a NULL
    # text counts as shorter than any text).
    ordering = F.struct((-F.coalesce(F.length("text"), F.lit(-1))).alias("len"),
                        F.col("text"), F.col("text_type_code"))
    one_per_key = (txt.groupBy("_key", "mdr_text_key")
                   .agg(F.min_by(F.struct(F.col("text_type_code").alias("type_code"), F.col("text")),
                                 ordering).alias("_best"))
                   .select(F.col("_key").alias("mdr_report_key"), "mdr_text_key",
                           F.col("_best.type_code").alias("type_code"),
                           F.col("_best.text").alias("text")))
    docs = nest_children(
        docs, one_per_key, ["mdr_report_key"], "texts",
        [F.col("mdr_text_key").alias("text_key"), F.col("type_code"), F.col("text")],
        sort_fields=["text_key"])
    return docs.select("mdr_report_key", "date_received", "event_type_text", "devices", "texts")


# ---------------------------------------------------------------- jobs


def device_event_line_stitch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole master records rejoined from broken physical lines."""
    return stitch_master_lines(read_table(spark, base_dir, "device_event_lines"))


def device_event_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every master record split into fields, with a reject reason for malformed ones."""
    return parse_master_records(device_event_line_stitch(spark, base_dir))


def device_event_weekly_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current master row per report key after applying the weekly deltas."""
    return master_rows(spark, base_dir).select(*MASTER_COLUMNS)


def device_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device event documents: master row, nested devices and texts, decoded event type."""
    return assemble_reports(
        master_rows(spark, base_dir).select(*MASTER_COLUMNS),
        read_table(spark, base_dir, "device_event_devices"),
        read_table(spark, base_dir, "device_event_texts"),
        read_table(spark, base_dir, "code_lookup"))


def report_key_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and repaired report key and sequence number, per distinct raw pair."""
    devices = read_table(spark, base_dir, "device_event_devices")
    pairs = devices.select(F.col("mdr_report_key").alias("mdr_report_key_raw"),
                           F.col("device_sequence_number").alias("device_sequence_number_raw")
                           ).distinct()
    return pairs.select("mdr_report_key_raw", "device_sequence_number_raw",
                        repair_key(F.col("mdr_report_key_raw")).alias("mdr_report_key"),
                        repair_key(F.col("device_sequence_number_raw")).alias("device_sequence_number"))


def code_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device operator and narrative type codes with their descriptions."""
    lookup = read_table(spark, base_dir, "code_lookup")
    ops = (read_table(spark, base_dir, "device_event_devices")
           .select(F.lit("device_operator").alias("key_name"), F.col("device_operator").alias("code")))
    types = (read_table(spark, base_dir, "device_event_texts")
             .select(F.lit("text_type_code").alias("key_name"), F.col("text_type_code").alias("code")))
    values = ops.union(types).distinct()
    table = (lookup.select(F.trim("key_name").alias("_kn"), F.trim("code").alias("_code"), "code_desc")
             .groupBy("_kn", "_code").agg(F.min("code_desc").alias("_desc")))
    joined = values.join(table, (F.col("key_name") == F.col("_kn"))
                         & (F.trim(F.col("code")) == F.col("_code")), "left")
    return joined.select("key_name", "code", F.coalesce("_desc", "code").alias("decoded"))


def classes_with_specialty(classes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Device classes with the medical specialty description (NULL when unknown)."""
    table = code_table(lookup, "medical_specialty")
    joined = classes.join(table, F.trim(F.col("medical_specialty")) == F.col("_code"), "left")
    return joined.withColumnRenamed("_desc", "medical_specialty_description").drop("_code")


def device_class_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classification table with its medical specialty decoded."""
    classes = classes_with_specialty(read_table(spark, base_dir, "device_classes"),
                                     read_table(spark, base_dir, "code_lookup"))
    return classes.select("product_code", "device_name", "device_class", "regulation_number",
                          "medical_specialty", "medical_specialty_description")


def enrich_devices(devices: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach classification fields to device rows by exact product code."""
    dim = classes.select(F.col("product_code").alias("_pc"), "device_name", "device_class",
                         "regulation_number", "medical_specialty_description")
    return devices.join(dim, F.col("device_report_product_code") == F.col("_pc"), "left").drop("_pc")


def device_event_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device row with the classification fields of its product code."""
    classes = classes_with_specialty(read_table(spark, base_dir, "device_classes"),
                                     read_table(spark, base_dir, "code_lookup"))
    devices = read_table(spark, base_dir, "device_event_devices")
    out = enrich_devices(devices, classes)
    return out.select("mdr_report_key", "device_sequence_number",
                      F.col("device_report_product_code").alias("product_code"),
                      "device_name", "device_class", "regulation_number",
                      "medical_specialty_description")


def submission_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premarket submission numbers split into clearances, approvals and others."""
    devices = read_table(spark, base_dir, "device_event_devices")
    values = devices.select("pma_pmn_number").where(F.col("pma_pmn_number").isNotNull()).distinct()
    nums = split_submissions(F.col("pma_pmn_number"))

    def of(kind: str) -> Column:
        return F.array_sort(F.array_distinct(F.filter(nums, lambda s: submission_class(s) == kind)))

    return values.select("pma_pmn_number", of("clearance").alias("clearance_numbers"),
                         of("approval").alias("approval_numbers"), of("other").alias("other_numbers"))


def device_event_first_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current master row with its lowest-sequence device, if any."""
    masters = master_rows(spark, base_dir).select("mdr_report_key")
    dev = device_rows(read_table(spark, base_dir, "device_event_devices"))
    fields = [F.col("_seq").alias("sequence"),
              F.col("device_report_product_code").alias("product_code"),
              F.col("brand_name"), F.col("model_number")]
    order = [F.col("_seq"), F.col("device_report_product_code"), F.col("brand_name"),
             F.col("model_number")]
    return attach_one(masters, dev, ["mdr_report_key"], "first_device", fields, order)


def device_public_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device rows without internal or baseline fields, ready to serve."""
    return public_projection(read_table(spark, base_dir, "device_event_devices"))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same results.

STITCH_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM device_event_lines WHERE trim(line) <> ''),
s AS (
  SELECT *, max(CASE WHEN regexp_matches(line, '^ *[A-Za-z]?[0-9]+(\.0)?\||^MDR_REPORT_KEY\|')
                     THEN line_no END)
            OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS owner
  FROM l)
SELECT file_name, owner AS first_line_no, string_agg(line, ' ' ORDER BY line_no) AS record
FROM s WHERE owner IS NOT NULL GROUP BY file_name, owner
"""

PARSE_SQL = rf"""
WITH r AS ({STITCH_SQL}),
b AS (SELECT file_name, first_line_no,
        string_split(regexp_replace(record, '\|$', ''), '|') AS parts
      FROM r WHERE upper(split_part(record, '|', 1)) <> 'MDR_REPORT_KEY'),
f AS (SELECT file_name, first_line_no,
        CASE WHEN len(parts) > 11
             THEN list_concat(parts[1:10], [array_to_string(parts[11:], '|')]) ELSE parts END AS f
      FROM b)
SELECT file_name, first_line_no,
  regexp_replace(trim(f[1]), '\.0$', '') AS mdr_report_key,
  CASE WHEN regexp_full_match(trim(f[5]), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN TRY_CAST(TRY_STRPTIME(trim(f[5]), '%m/%d/%Y') AS DATE) END AS date_received,
  f[6] AS event_type, f[10] AS manufacturer_name, f[11] AS event_location,
  CASE WHEN len(f) < 11 THEN 'field_count'
       WHEN NOT regexp_full_match(regexp_replace(trim(f[1]), '\.0$', ''), '[0-9]+') THEN 'bad_key'
  END AS reject_reason
FROM f
"""

MERGE_SQL = rf"""
WITH p AS ({PARSE_SQL}),
k AS (SELECT *,
        CASE WHEN file_name = 'mdrfoi.txt' THEN 'base'
             WHEN starts_with(file_name, 'mdrfoiAdd') THEN 'add'
             WHEN starts_with(file_name, 'mdrfoiChange') THEN 'change' END AS source_kind,
        TRY_CAST(mdr_report_key AS BIGINT) AS key
      FROM p WHERE reject_reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY
        CASE source_kind WHEN 'change' THEN 2 WHEN 'add' THEN 1 ELSE 0 END DESC,
        nullif(regexp_extract(file_name, '([0-9]{{8}})', 1), '') DESC NULLS LAST,
        first_line_no DESC) AS rn
      FROM k WHERE source_kind IS NOT NULL AND key IS NOT NULL)
SELECT key AS mdr_report_key, source_kind, file_name, date_received, event_type,
  manufacturer_name, event_location
FROM r WHERE rn = 1
"""

_REPAIR_SQL = r"CASE WHEN regexp_full_match(trim({c}), '[0-9]+\.0') THEN regexp_replace(trim({c}), '\.0$', '') ELSE trim({c}) END"
_KEY_SQL = r"CASE WHEN regexp_full_match(" + _REPAIR_SQL + r", '[0-9]+') THEN TRY_CAST(" + _REPAIR_SQL + r" AS BIGINT) END"

REPORT_KEY_REPAIR_SQL = f"""
SELECT mdr_report_key AS mdr_report_key_raw, device_sequence_number AS device_sequence_number_raw,
  {_REPAIR_SQL.format(c='mdr_report_key')} AS mdr_report_key,
  {_REPAIR_SQL.format(c='device_sequence_number')} AS device_sequence_number
FROM (SELECT DISTINCT mdr_report_key, device_sequence_number FROM device_event_devices)
"""

_LOOKUP_SQL = """(SELECT trim(key_name) AS kn, trim(code) AS c, min(code_desc) AS d
                  FROM code_lookup GROUP BY 1, 2)"""

CODE_DECODE_SQL = f"""
WITH v AS (SELECT DISTINCT 'device_operator' AS key_name, device_operator AS code FROM device_event_devices
           UNION SELECT DISTINCT 'text_type_code', text_type_code FROM device_event_texts)
SELECT v.key_name, v.code, coalesce(l.d, v.code) AS decoded
FROM v LEFT JOIN {_LOOKUP_SQL} l ON l.kn = v.key_name AND l.c = trim(v.code)
"""

_CLASSES_SQL = f"""
SELECT c.*, l.d AS medical_specialty_description FROM device_classes c
LEFT JOIN (SELECT c, d FROM {_LOOKUP_SQL} WHERE kn = 'medical_specialty') l
  ON l.c = trim(c.medical_specialty)
"""

DEVICE_CLASS_SQL = f"""
SELECT product_code, device_name, device_class, regulation_number, medical_specialty,
  medical_specialty_description FROM ({_CLASSES_SQL})
"""

DEVICE_ENRICHMENT_SQL = f"""
SELECT d.mdr_report_key, d.device_sequence_number, d.device_report_product_code AS product_code,
  c.device_name, c.device_class, c.regulation_number, c.medical_specialty_description
FROM device_event_devices d LEFT JOIN ({_CLASSES_SQL}) c ON c.product_code = d.device_report_product_code
"""

_NUMS_SQL = "list_filter(list_transform(string_split(pma_pmn_number, ';'), lambda s: trim(s)), lambda s: s <> '')"

SUBMISSION_CLASSIFY_SQL = rf"""
SELECT pma_pmn_number,
  list_sort(list_distinct(list_filter({_NUMS_SQL}, lambda s: regexp_matches(s, '^(K|BK|DEN)')))) AS clearance_numbers,
  list_sort(list_distinct(list_filter({_NUMS_SQL}, lambda s: NOT regexp_matches(s, '^(K|BK|DEN)')
      AND regexp_matches(s, '^(P|N|D[0-9]|BP|H)')))) AS approval_numbers,
  list_sort(list_distinct(list_filter({_NUMS_SQL}, lambda s: NOT regexp_matches(s, '^(K|BK|DEN)')
      AND NOT regexp_matches(s, '^(P|N|D[0-9]|BP|H)') AND NOT regexp_matches(s, '^G')))) AS other_numbers
FROM (SELECT DISTINCT pma_pmn_number FROM device_event_devices WHERE pma_pmn_number IS NOT NULL)
"""

FIRST_DEVICE_SQL = f"""
WITH m AS ({MERGE_SQL}),
d AS (SELECT {_KEY_SQL.format(c='mdr_report_key')} AS key,
        TRY_CAST({_KEY_SQL.format(c='device_sequence_number')} AS INTEGER) AS sequence,
        device_report_product_code AS product_code, brand_name, model_number
      FROM device_event_devices),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY sequence NULLS LAST,
        product_code NULLS LAST, brand_name NULLS LAST, model_number NULLS LAST) AS rn
      FROM d WHERE key IS NOT NULL)
SELECT m.mdr_report_key,
  CASE WHEN r.key IS NOT NULL THEN {{'sequence': r.sequence, 'product_code': r.product_code,
       'brand_name': r.brand_name, 'model_number': r.model_number}} END AS first_device
FROM m LEFT JOIN r ON r.key = m.mdr_report_key AND r.rn = 1
"""

DEVICE_INGEST_SQL = f"""
WITH m AS ({MERGE_SQL}),
et AS (SELECT c, d FROM {_LOOKUP_SQL} WHERE kn = 'event_type'),
d AS (SELECT {_KEY_SQL.format(c='mdr_report_key')} AS key,
        list_sort(list({{'sequence': TRY_CAST({_KEY_SQL.format(c='device_sequence_number')} AS INTEGER),
             'product_code': device_report_product_code, 'brand_name': brand_name}})) AS devices
      FROM device_event_devices GROUP BY 1),
t1 AS (SELECT {_KEY_SQL.format(c='mdr_report_key')} AS key, mdr_text_key, text_type_code, text,
         row_number() OVER (PARTITION BY {_KEY_SQL.format(c='mdr_report_key')}, mdr_text_key
           ORDER BY coalesce(length(text), -1) DESC, text NULLS LAST) AS rn
       FROM device_event_texts),
t AS (SELECT key, list({{'text_key': mdr_text_key, 'type_code': text_type_code, 'text': text}}
        ORDER BY mdr_text_key) AS texts
      FROM t1 WHERE rn = 1 AND key IS NOT NULL GROUP BY key)
SELECT m.mdr_report_key, m.date_received, coalesce(et.d, m.event_type) AS event_type_text,
  coalesce(d.devices, []) AS devices, coalesce(t.texts, []) AS texts
FROM m LEFT JOIN et ON et.c = trim(m.event_type)
LEFT JOIN d ON d.key = m.mdr_report_key
LEFT JOIN t ON t.key = m.mdr_report_key
"""

PUBLIC_PROJECTION_SQL = "SELECT * FROM device_event_devices"


# ---------------------------------------------------------------- device dimension


def submissions_by_code(devices: DataFrame) -> DataFrame:
    """Per product code: the distinct clearance and approval numbers reported
    with devices of that code.

    ``collect_set`` combines on the map side, so the most common product codes
    add one partial set per task, not one hot partition of raw rows.
    """
    nums = devices.select(F.col("device_report_product_code").alias("product_code"),
                          F.explode(split_submissions(F.col("pma_pmn_number"))).alias("_num"))
    nums = nums.where(F.col("product_code").isNotNull() & (F.trim("product_code") != ""))
    kind = submission_class(F.col("_num"))
    g = nums.groupBy("product_code").agg(
        F.collect_set(F.when(kind == "clearance", F.col("_num"))).alias("k_numbers"),
        F.collect_set(F.when(kind == "approval", F.col("_num"))).alias("pma_numbers"))
    return g.select("product_code", F.array_sort("k_numbers").alias("k_numbers"),
                    F.array_sort("pma_numbers").alias("pma_numbers"))


def filed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission numbers per product code from clearances, approvals and device listings,
    in the columns that reported devices have them in."""
    clearances, approvals, listings, products = (read_records(spark, base_dir, "device_records", name) for name in (
        "device_clearances", "device_approvals", "registration_listings", "listing_products"))
    listed = listings.select("key_val", F.upper("premarket_submission_number").alias("number")).join(products, "key_val")
    pairs = (clearances.select("product_code", "k_number").union(approvals.select("product_code", "pma_number"))
             .union(listed.select("product_code", "number")))
    return pairs.toDF("device_report_product_code", "pma_pmn_number")


def registrations_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product code: the distinct registration and facility numbers of the sites that list it."""
    listings, products, sites = (read_records(spark, base_dir, "device_records", name) for name in (
        "registration_listings", "listing_products", "registrations"))
    facilities = sites.where(F.col("address_type_id") == "F").select("reg_key", "registration_number", "fei_number")
    listed = products.where(F.trim("product_code") != "").join(listings.select("key_val", "reg_key"), "key_val")
    return listed.join(facilities, "reg_key").groupBy("product_code").agg(
        F.array_sort(F.collect_set("registration_number")).alias("registration_numbers"),
        F.array_sort(F.collect_set("fei_number")).alias("fei_numbers"))


def device_dimension(classes: DataFrame, submissions: DataFrame, registrations: DataFrame) -> DataFrame:
    """One reference row per product code: classification fields (scalars)
    and the clearance, approval and registration numbers known for the code (sets).

    Sources are reduced to one row per code before a full outer join, so a
    code present in only one source still gets a row.
    """
    cls = classes.where(F.col("product_code").isNotNull() & (F.trim("product_code") != "")).select(
        "product_code", "device_name", "device_class", "regulation_number",
        "medical_specialty_description")
    out = (cls.join(submissions_by_code(submissions), "product_code", "full_outer")
           .join(registrations, "product_code", "full_outer"))
    empty = F.array().cast("array<string>")
    return out.select("product_code", "device_name", "device_class", "regulation_number",
                      "medical_specialty_description",
                      F.coalesce("k_numbers", empty).alias("k_numbers"),
                      F.coalesce("pma_numbers", empty).alias("pma_numbers"),
                      F.coalesce("registration_numbers", empty).alias("registration_numbers"),
                      F.coalesce("fei_numbers", empty).alias("fei_numbers"))


def device_dimension_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device reference rows per product code from classes, clearances, approvals, registrations and reports."""
    classes = classes_with_specialty(read_table(spark, base_dir, "device_classes"),
                                     read_table(spark, base_dir, "code_lookup"))
    reported = read_table(spark, base_dir, "device_event_devices").select("device_report_product_code", "pma_pmn_number")
    return device_dimension(classes, reported.union(filed_submissions(spark, base_dir)), registrations_by_code(spark, base_dir))


DEVICE_DIMENSION_SQL = f"""
WITH c AS ({_CLASSES_SQL}),
l AS (SELECT p.listing_products.product_code AS product_code, r.registration_listings.reg_key AS reg_key,
        upper(r.registration_listings.premarket_submission_number) AS pma_pmn_number
      FROM device_records p JOIN device_records r ON p.listing_products.key_val = r.registration_listings.key_val),
a AS (SELECT device_report_product_code AS product_code, pma_pmn_number FROM device_event_devices
      UNION ALL SELECT device_clearances.product_code, device_clearances.k_number FROM device_records
      UNION ALL SELECT device_approvals.product_code, device_approvals.pma_number FROM device_records
      UNION ALL SELECT product_code, pma_pmn_number FROM l),
n AS (SELECT product_code, unnest({_NUMS_SQL}) AS num
      FROM a WHERE product_code IS NOT NULL AND trim(product_code) <> ''),
g AS (SELECT l.product_code,
        coalesce(list_sort(list_distinct(list(s.registrations.registration_number))), []) AS registration_numbers,
        coalesce(list_sort(list_distinct(list(s.registrations.fei_number))), []) AS fei_numbers
      FROM l JOIN device_records s ON s.registrations.reg_key = l.reg_key AND s.registrations.address_type_id = 'F'
      WHERE trim(l.product_code) <> '' GROUP BY l.product_code),
s AS (SELECT product_code,
        list_sort(list_distinct(list(num) FILTER (WHERE regexp_matches(num, '^(K|BK|DEN)')))) AS k_numbers,
        list_sort(list_distinct(list(num) FILTER (WHERE NOT regexp_matches(num, '^(K|BK|DEN)')
                                                   AND regexp_matches(num, '^(P|N|D[0-9]|BP|H)')))) AS pma_numbers
      FROM n GROUP BY product_code)
SELECT coalesce(c.product_code, s.product_code, g.product_code) AS product_code, c.device_name, c.device_class,
  c.regulation_number, c.medical_specialty_description,
  coalesce(s.k_numbers, []) AS k_numbers, coalesce(s.pma_numbers, []) AS pma_numbers,
  coalesce(g.registration_numbers, []) AS registration_numbers, coalesce(g.fei_numbers, []) AS fei_numbers
FROM (SELECT * FROM c WHERE product_code IS NOT NULL AND trim(product_code) <> '') c
FULL OUTER JOIN s ON s.product_code = c.product_code
FULL OUTER JOIN g ON g.product_code = coalesce(c.product_code, s.product_code)
"""


def device_product_code_counts(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Count request on device reports: current reports per device product code.

    A code repeated among one report's devices counts once. The most common
    codes hold a large share of all devices; the count combines on the map
    side, so they never form one hot shuffle partition.
    """
    from vigil.operators.aggregate import count_terms

    docs = device_event_ingest(spark, base_dir)
    return count_terms(docs, F.col("devices.product_code"), limit)


DEVICE_PRODUCT_CODE_COUNTS_SQL = f"""
WITH d AS ({DEVICE_INGEST_SQL}),
t AS (SELECT DISTINCT mdr_report_key, unnest(list_transform(devices, lambda x: x.product_code)) AS term FROM d),
c AS (SELECT term, count(*) AS count FROM t WHERE term IS NOT NULL AND term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM c ORDER BY count DESC, term LIMIT 100
"""


def load_device_events(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """The device event load: quarantine malformed master records, merge the
    weekly files, assemble the documents and upsert the changed ones into
    the event table under ``out_root``. Returns documents per upsert action."""
    from vigil.operators.sinks import write_split
    from vigil.operators.upsert import upsert_into

    lines = read_table(spark, base_dir, "device_event_lines")
    parsed = parse_master_records(stitch_master_lines(lines))
    run = f"{out_root}/runs/{uuid.uuid4().hex[:12]}"
    accepted_path, _ = write_split(parsed, f"{run}/master")
    masters = merge_masters(with_merge_order(spark.read.parquet(accepted_path))).select(*MASTER_COLUMNS)
    docs = assemble_reports(masters, read_table(spark, base_dir, "device_event_devices"),
                            read_table(spark, base_dir, "device_event_texts"),
                            read_table(spark, base_dir, "code_lookup"))
    return upsert_into(spark, docs, "mdr_report_key", f"{out_root}/events")


def device_narrative_search(spark: SparkSession, base_dir: str,
                            phrase: str = "lonupex quilo") -> DataFrame:
    """Phrase search on device reports: reports whose narrative texts hold
    the phrase's tokens adjacent and in order within one text. Texts are
    searched whole, however long."""
    from vigil.functions import search as S

    docs = device_event_ingest(spark, base_dir)
    return docs.where(S.match_phrase(docs, "texts.text", phrase)).select("mdr_report_key")


DEVICE_NARRATIVE_SEARCH_SQL = f"""
SELECT mdr_report_key FROM ({DEVICE_INGEST_SQL})
WHERE coalesce(list_bool_or(list_transform(texts, lambda t: coalesce(contains(
  ' ' || array_to_string(regexp_extract_all(lower(t.text), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ',
  ' lonupex quilo '), false))), false)
"""
