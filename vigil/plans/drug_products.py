"""Drug labels and the product directory, and the drug dimension built
from them.

Labels come as versions of a document set; the current label of a set is
its highest numeric version. Products point at a label version through the
label id inside their product id. Joining each product to the current label
of its set gives the drug dimension, which other datasets use to attach
product codes and names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.codes import clean_drug_code, drug_code_class, product_part
from vigil.functions.dates import clamped_compact_date, legacy_compact_date, parse_first
from vigil.functions.text import blank_to_null
from vigil.operators.assemble import keep_known, nest_children
from vigil.operators.conform import decode_codes, split_multivalue, zip_ingredients
from vigil.operators.ranking import latest_by
from vigil.sources.tables import read_records, read_table

# Document types served as drug labels: human drugs and cellular therapies.
LABEL_TYPE_PATTERN = "human|cellular"


def version_int(col: Column) -> Column:
    """Label version text as a whole number of any length (NULL when it is not one)."""
    t = F.trim(col)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(38,0)"))


def label_id_of_product(product_id: Column) -> Column:
    """The label id inside a product id: the text after the first ``_``."""
    return F.when(F.instr(product_id, "_") > 0,
                  F.substring(product_id, F.instr(product_id, "_") + 1, 1 << 30))


def brand_with_suffix(name: Column, suffix: Column) -> Column:
    """Proprietary name plus a space and the suffix when the suffix is not blank."""
    suffix = blank_to_null(suffix)
    return F.when(suffix.isNotNull(), F.concat(name, F.lit(" "), suffix)).otherwise(name)


# ---------------------------------------------------------------- labels


def current_labels(labels: DataFrame, key: Column, fold_case: bool = True) -> DataFrame:
    """Highest numeric version per set key; ties go to the greatest label id, by default in lower case."""
    label_id = F.lower(F.col("spl_id")) if fold_case else F.col("spl_id")
    rows = labels.withColumn("_set", key).withColumn("_version", version_int(F.col("version_number")))
    picked = latest_by(rows, ["_set"], [F.col("_version"), label_id, F.col("spl_id")])
    return picked


def label_table(labels: DataFrame) -> DataFrame:
    """Current human or cellular label per document set."""
    eligible = F.lower(F.col("document_type")).rlike(LABEL_TYPE_PATTERN)
    # Sizes are taken before the pick, so section texts never shuffle.
    slim = labels.where(eligible).select(
        "set_id", "spl_id", "version_number", "effective_time", "title",
        (F.coalesce(F.size("source_ndcs"), F.lit(0)) == 0).alias("is_original_packager"),
        F.coalesce(F.size("sections"), F.lit(0)).cast("int").alias("n_sections"))
    cur = current_labels(slim, F.lower(F.col("set_id")))
    return cur.select(
        F.col("_set").alias("set_id"), F.lower(F.col("spl_id")).alias("spl_id"),
        F.col("_version").try_cast("int").alias("version"),
        clamped_compact_date(F.col("effective_time")).alias("effective_date"),
        "title", "is_original_packager", "n_sections")


def sections_by_code(sections: Column) -> Column:
    """Section list -> map from section code to the texts of that code, in list order."""
    coded = F.filter(F.coalesce(sections, F.array()), lambda s: s.getField("code").isNotNull())
    codes = F.array_distinct(F.transform(coded, lambda s: s.getField("code")))
    return F.map_from_entries(F.transform(codes, lambda c: F.struct(
        c.alias("key"),
        F.transform(F.filter(coded, lambda s: s.getField("code") == c),
                    lambda s: s.getField("text")).alias("value"))))


# ---------------------------------------------------------------- products


def product_table(products: DataFrame, packages: DataFrame) -> DataFrame:
    """One document per product with derived fields and its nested packages."""
    p = products.select(
        "product_id", "product_ndc",
        label_id_of_product(F.col("product_id")).alias("spl_id"),
        brand_with_suffix(blank_to_null(F.col("proprietary_name")),
                          F.col("proprietary_name_suffix")).alias("brand_name"),
        (F.col("finished") == "Y").alias("finished"),
        split_multivalue(blank_to_null(F.col("route_name")), ";").alias("route"),
        zip_ingredients(blank_to_null(F.col("substance_name")),
                        blank_to_null(F.col("active_numerator_strength")),
                        blank_to_null(F.col("active_ingred_unit"))).alias("active_ingredients"))
    pk = packages.select("product_id", blank_to_null(F.col("ndc_package_code")).alias("package_ndc"),
                         blank_to_null(F.col("package_description")).alias("description"))
    return nest_children(p, pk, ["product_id"], "packages",
                         [F.col("package_ndc"), F.col("description")])


def drug_dimension(products: DataFrame, packages: DataFrame, labels: DataFrame) -> DataFrame:
    """Products joined to the current label of their document set.

    A product links to a label row by its label id; the row's set gives the
    current label (highest version over all document types). Products
    without a label row are left out. Packages are grouped per product
    before the join, so a product never fans out.
    """
    rows = labels.select(F.lower("spl_id").alias("_spl"), F.lower("set_id").alias("set_id"))
    slim = labels.select("set_id", "spl_id", "version_number",
                         (F.coalesce(F.size("source_ndcs"), F.lit(0)) == 0).alias("is_original_packager"))
    current = current_labels(slim, F.lower(F.col("set_id"))).select(
        F.col("_set").alias("set_id"), F.lower("spl_id").alias("current_spl_id"),
        "is_original_packager")
    p = products.withColumn("_spl", F.lower(label_id_of_product(F.col("product_id"))))
    linked = p.join(rows, "_spl", "inner").join(current, "set_id", "inner")
    codes = (packages.groupBy("product_id")
             .agg(F.array_sort(F.array_distinct(F.collect_list("ndc_package_code"))).alias("package_ndcs")))
    dim = linked.join(codes, "product_id", "left")
    return dim.select(
        "product_id", "product_ndc", "set_id", "current_spl_id",
        brand_with_suffix(F.upper("proprietary_name"), F.upper("proprietary_name_suffix"))
        .alias("brand_name"),
        F.upper("nonproprietary_name").alias("generic_name"),
        "is_original_packager",
        F.coalesce("package_ndcs", F.array().cast("array<string>")).alias("package_ndcs"),
        # Fields kept for name matching and for what is added to matched records.
        "proprietary_name", "proprietary_name_suffix", "nonproprietary_name", "labeler_name",
        "application_number", "product_type_name", "route_name", "substance_name", "pharm_classes")


DIMENSION_COLUMNS = ["product_id", "product_ndc", "set_id", "current_spl_id", "brand_name",
                     "generic_name", "is_original_packager", "package_ndcs"]


def dimension_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return drug_dimension(read_table(spark, base_dir, "ndc_products"),
                          read_table(spark, base_dir, "ndc_packages"),
                          read_table(spark, base_dir, "label_versions"))


# ---------------------------------------------------------------- jobs


def drug_label_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current human or cellular label per set, with its effective date and packager flag."""
    return label_table(read_table(spark, base_dir, "label_versions"))


def latest_label_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest numeric version per set id (as given) over all document types."""
    labels = read_table(spark, base_dir, "label_versions")
    cur = current_labels(labels.select("set_id", "spl_id", "version_number"), F.col("set_id"), fold_case=False)
    return cur.select(F.col("_set").alias("set_id"), "spl_id", F.col("_version").try_cast("int").alias("version"))


def label_keep_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels whose id occurs in the product directory."""
    labels = read_table(spark, base_dir, "label_versions").select(
        "spl_id", "set_id", F.lower("spl_id").alias("_spl"))
    known = read_table(spark, base_dir, "ndc_products").select(
        F.lower(label_id_of_product(F.col("product_id"))).alias("_spl"))
    return keep_known(labels, known, "_spl").select("spl_id", "set_id")


def label_section_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label's sections as a map from section code to texts."""
    labels = read_table(spark, base_dir, "label_versions")
    return labels.select("spl_id", sections_by_code(F.col("sections")).alias("sections_by_code"))


def compact_date_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label timestamps as dates with the legacy defaults for bad parts."""
    times = read_table(spark, base_dir, "label_versions").select("effective_time").distinct()
    return times.select("effective_time", legacy_compact_date(F.col("effective_time")).alias("legacy_date"))


def label_date_clamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label timestamps as dates with bad month and day parts clamped."""
    times = read_table(spark, base_dir, "label_versions").select("effective_time").distinct()
    return times.select("effective_time", clamped_compact_date(F.col("effective_time")).alias("clamped_date"))


def drug_product_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product directory: one document per product with nested packages."""
    return product_table(read_table(spark, base_dir, "ndc_products"),
                         read_table(spark, base_dir, "ndc_packages"))


def drug_dimension_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product joined to the current label of its set."""
    return dimension_from(spark, base_dir).select(*DIMENSION_COLUMNS)


def drug_code_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product and package codes cleaned and classified."""
    packages = read_table(spark, base_dir, "ndc_packages")
    raw = (packages.select(F.explode(F.array("product_ndc", "ndc_package_code")).alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    cleaned = clean_drug_code(F.col("raw"))
    return raw.select("raw", cleaned.alias("cleaned"), product_part(cleaned).alias("product_code"),
                      drug_code_class(cleaned).alias("code_class"))


# ------------------------------------------------------- reference SQL

_VERSION_SQL = "CASE WHEN regexp_full_match(trim(version_number), '[0-9]{1,9}') THEN CAST(trim(version_number) AS INTEGER) END"

_CLAMP_SQL = """CASE WHEN regexp_full_match(substr({c}, 1, 8), '[0-9]{{8}}') AND CAST(substr({c}, 1, 4) AS INTEGER) >= 1 THEN
  make_date(CAST(substr({c}, 1, 4) AS INTEGER), least(greatest(CAST(substr({c}, 5, 2) AS INTEGER), 1), 12),
    least(greatest(CAST(substr({c}, 7, 2) AS INTEGER), 1),
      day(last_day(make_date(CAST(substr({c}, 1, 4) AS INTEGER),
                             least(greatest(CAST(substr({c}, 5, 2) AS INTEGER), 1), 12), 1))))) END"""

LABEL_TABLE_SQL = f"""
SELECT set_id_l AS set_id, spl_id_l AS spl_id, version,
  {_CLAMP_SQL.format(c='effective_time')} AS effective_date, title,
  len(source_ndcs) = 0 AS is_original_packager, CAST(len(sections) AS INTEGER) AS n_sections
FROM (SELECT *, lower(set_id) AS set_id_l, lower(spl_id) AS spl_id_l, {_VERSION_SQL} AS version,
        row_number() OVER (PARTITION BY lower(set_id) ORDER BY {_VERSION_SQL} DESC NULLS LAST,
                           lower(spl_id) DESC, spl_id DESC) AS rn
      FROM label_versions WHERE regexp_matches(lower(document_type), 'human|cellular'))
WHERE rn = 1
"""

LATEST_LABEL_VERSION_SQL = f"""
SELECT set_id, spl_id, version FROM (
  SELECT set_id, spl_id, {_VERSION_SQL} AS version,
    row_number() OVER (PARTITION BY set_id ORDER BY {_VERSION_SQL} DESC NULLS LAST,
                       spl_id DESC) AS rn
  FROM label_versions) WHERE rn = 1
"""

_LABEL_ID_SQL = "CASE WHEN instr(product_id, '_') > 0 THEN substr(product_id, instr(product_id, '_') + 1) END"

LABEL_KEEP_KNOWN_SQL = f"""
SELECT spl_id, set_id FROM label_versions
WHERE lower(spl_id) IN (SELECT lower({_LABEL_ID_SQL}) FROM ndc_products WHERE {_LABEL_ID_SQL} IS NOT NULL)
"""

COMPACT_DATE_DEFAULTS_SQL = """
SELECT effective_time,
  CASE WHEN coalesce(effective_time, '') = '' THEN DATE '1900-01-01' ELSE make_date(
    CASE WHEN regexp_full_match(substr(effective_time, 1, 4), '[0-9]+')
          AND CAST(substr(effective_time, 1, 4) AS INTEGER) BETWEEN 1901 AND 2050
         THEN CAST(substr(effective_time, 1, 4) AS INTEGER) ELSE 1900 END,
    CASE WHEN regexp_full_match(substr(effective_time, 5, 2), '[0-9]+')
          AND CAST(substr(effective_time, 5, 2) AS INTEGER) BETWEEN 1 AND 12
         THEN CAST(substr(effective_time, 5, 2) AS INTEGER) ELSE 1 END,
    CASE WHEN regexp_full_match(substr(effective_time, 7, 2), '[0-9]+')
          AND CAST(substr(effective_time, 7, 2) AS INTEGER) BETWEEN 1 AND 12
         THEN CAST(substr(effective_time, 7, 2) AS INTEGER) ELSE 1 END) END AS legacy_date
FROM (SELECT DISTINCT effective_time FROM label_versions)
"""

LABEL_DATE_CLAMP_SQL = f"""
SELECT effective_time, {_CLAMP_SQL.format(c='effective_time')} AS clamped_date
FROM (SELECT DISTINCT effective_time FROM label_versions)
"""

LABEL_SECTION_MAP_SQL = """
SELECT spl_id, CAST(map_from_entries(coalesce(list_transform(
    list_distinct(list_filter(list_transform(sections, lambda s: s.code), lambda c: c IS NOT NULL)),
    lambda c: {'key': c, 'value': list_transform(list_filter(sections, lambda s: s.code = c), lambda s: s.text)}),
    [])) AS MAP(VARCHAR, VARCHAR[])) AS sections_by_code
FROM label_versions
"""

_BLANK_SQL = "CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END"
_STRIP_SQL = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

PRODUCT_TABLE_SQL = f"""
WITH p AS (
  SELECT product_id, product_ndc, {_LABEL_ID_SQL} AS spl_id,
    CASE WHEN {_BLANK_SQL.format(c='proprietary_name_suffix')} IS NOT NULL
         THEN {_BLANK_SQL.format(c='proprietary_name')} || ' ' || proprietary_name_suffix
         ELSE {_BLANK_SQL.format(c='proprietary_name')} END AS brand_name,
    finished = 'Y' AS finished,
    list_filter(list_transform(string_split(coalesce({_BLANK_SQL.format(c='route_name')}, ''), ';'),
                lambda x: {_STRIP_SQL.format(c='x')}), lambda x: x <> '') AS route,
    CASE WHEN {_BLANK_SQL.format(c='substance_name')} IS NULL THEN []
    ELSE list_transform(range(1, len(string_split(substance_name, ';')) + 1), lambda i: {{
      'name': nullif(trim(string_split(substance_name, ';')[i]), ''),
      'strength': CASE WHEN nullif(trim(string_split(coalesce({_BLANK_SQL.format(c='active_numerator_strength')}, ''), ';')[i]), '') IS NULL THEN NULL
        WHEN nullif(trim(string_split(coalesce({_BLANK_SQL.format(c='active_ingred_unit')}, ''), ';')[i]), '') IS NULL
        THEN trim(string_split(active_numerator_strength, ';')[i])
        ELSE trim(string_split(active_numerator_strength, ';')[i]) || ' ' || trim(string_split(active_ingred_unit, ';')[i]) END}})
    END AS active_ingredients
  FROM ndc_products),
k AS (SELECT product_id, list({{'package_ndc': {_BLANK_SQL.format(c='ndc_package_code')},
        'description': {_BLANK_SQL.format(c='package_description')}}}
        ORDER BY {_BLANK_SQL.format(c='ndc_package_code')} NULLS FIRST,
                 {_BLANK_SQL.format(c='package_description')} NULLS FIRST) AS packages
      FROM ndc_packages GROUP BY product_id)
SELECT p.*, coalesce(k.packages, []) AS packages FROM p LEFT JOIN k USING (product_id)
"""

_CURRENT_ANY_SQL = f"""
SELECT lower(set_id) AS set_id, lower(spl_id) AS current_spl_id, len(source_ndcs) = 0 AS is_original_packager
FROM (SELECT *, row_number() OVER (PARTITION BY lower(set_id) ORDER BY {_VERSION_SQL} DESC NULLS LAST,
        lower(spl_id) DESC, spl_id DESC) AS rn FROM label_versions) WHERE rn = 1
"""

DIMENSION_SQL = f"""
WITH l AS (SELECT lower(spl_id) AS spl, lower(set_id) AS set_id FROM label_versions),
c AS ({_CURRENT_ANY_SQL}),
k AS (SELECT product_id, list_sort(list_distinct(list(ndc_package_code))) AS package_ndcs
      FROM ndc_packages GROUP BY product_id)
SELECT p.product_id, p.product_ndc, l.set_id, c.current_spl_id,
  CASE WHEN {_BLANK_SQL.format(c='p.proprietary_name_suffix')} IS NOT NULL
       THEN upper(p.proprietary_name) || ' ' || upper(p.proprietary_name_suffix)
       ELSE upper(p.proprietary_name) END AS brand_name,
  upper(p.nonproprietary_name) AS generic_name, c.is_original_packager,
  coalesce(k.package_ndcs, []) AS package_ndcs
FROM ndc_products p JOIN l ON l.spl = lower({_LABEL_ID_SQL.replace('product_id', 'p.product_id')})
JOIN c ON c.set_id = l.set_id LEFT JOIN k ON k.product_id = p.product_id
"""

DRUG_CODE_NORMALIZE_SQL = """
SELECT raw, regexp_replace(raw, '[^0-9-]', '', 'g') AS cleaned,
  substr(regexp_replace(raw, '[^0-9-]', '', 'g'), 1, 9) AS product_code,
  CASE WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) = 8 THEN 'product'
       WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) IN (10, 11) THEN 'package' END AS code_class
FROM (SELECT product_ndc AS raw FROM ndc_packages UNION SELECT ndc_package_code FROM ndc_packages)
WHERE raw IS NOT NULL
"""


# ---------------------------------------------------------------- applications

# Application numbers of approved drugs: type prefix and number.
APPLICATION_PATTERN = r"^(NDA|ANDA|BLA)\s*0*([0-9]+)$"


def application_key(number: Column) -> Column:
    """Join key of an application number: its type and its digits without
    leading zeros (``NDA012345`` -> ``NDA12345``); NULL for other numbers
    such as monograph citations (``part341``)."""
    t = F.upper(F.trim(number))
    return F.when(t.rlike(APPLICATION_PATTERN),
                  F.concat(F.regexp_extract(t, APPLICATION_PATTERN, 1),
                           F.regexp_extract(t, APPLICATION_PATTERN, 2)))


def filed_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per application of the application files: sponsors, products with marketing
    status and equivalence code, and submissions with their documents.

    Children are nested per application number before the joins. Documents without a known
    submission keep an entry of their own; children of unknown applications are left out.
    """
    codes = read_records(spark, base_dir, "drug_records", "application_codes").withColumn("code_desc", F.trim("code_desc"))

    def records(name: str) -> DataFrame:
        rows = read_records(spark, base_dir, "drug_records", name)
        return rows.withColumn("number", F.regexp_replace(F.trim("appl_no"), "^0+(?=.)", ""))

    def day(c: str) -> Column:
        return parse_first(F.substring_index(F.trim(c), " ", 1), ["yyyy-MM-dd", "MM/dd/yyyy"])

    product, submission = ["number", "product_no"], ["number", "submission_type", "submission_no"]
    status = (decode_codes(records("application_marketing"), "marketing_status_id", codes, "marketing_status", "status")
              .groupBy(product).agg(F.max("status").alias("_status")))
    equivalence = (decode_codes(records("application_te_codes"), "marketing_status_id", codes, "marketing_status", "status")
                   .groupBy(product).agg(F.max("status").alias("_te_status"),
                                         F.max(blank_to_null(F.col("te_code"))).alias("te_code")))
    form = F.split("form", ";")
    paired = F.size(form) == 2
    item = F.struct(
        F.col("product_no").alias("product_number"), F.col("drug_name").alias("brand_name"),
        F.when(paired, F.trim(F.get(form, F.lit(0)))).otherwise(F.col("form")).alias("dosage_form"),
        F.when(paired, F.trim(F.get(form, F.lit(1)))).when(F.col("form").contains("UNKNOWN"), F.col("form")).alias("route"),
        zip_ingredients(F.col("active_ingredient"), F.col("strength"), F.lit(None).cast("string")).alias("active_ingredients"),
        F.when(F.col("reference_drug") == "0", "No").when(F.col("reference_drug") == "1", "Yes")
        .when(F.col("reference_drug") == "2", "TBD").otherwise(F.col("reference_drug")).alias("reference_drug"),
        F.coalesce("_status", "_te_status").alias("marketing_status"), F.col("te_code"))
    products = (records("application_products").join(status, product, "left").join(equivalence, product, "left")
                .groupBy("number").agg(F.sort_array(F.collect_list(item)).alias("products")))

    docs = (decode_codes(records("application_docs"), "doc_type_id", codes, "doc_type", "type").groupBy(submission)
            .agg(F.sort_array(F.collect_list(F.struct("doc_id", "type", F.col("doc_url").alias("url"), day("doc_date").alias("date"))))
                 .alias("documents")))
    sent = decode_codes(records("application_submissions"), "submission_class_code_id", codes, "submission_class", "submission_class")
    submissions = (sent.join(docs, submission, "full").groupBy("number").agg(F.sort_array(F.collect_list(F.struct(
        "submission_type", F.col("submission_no").alias("submission_number"), "submission_status",
        day("submission_status_date").alias("submission_status_date"), "submission_class", "review_priority", "documents")))
        .alias("submissions")))

    number = F.concat(F.trim("appl_type"), F.trim("appl_no"))
    applications = (records("drug_applications").withColumn("application_key", application_key(number))
                    .where(F.col("application_key").isNotNull()).groupBy("application_key", "number")
                    .agg(F.min(number).alias("_filed_number"), F.collect_set(blank_to_null(F.col("sponsor_name"))).alias("_sponsors")))
    return applications.join(products, "number", "left").join(submissions, "number", "left").drop("number")


def application_documents(filed: DataFrame, products: DataFrame, dim: DataFrame) -> DataFrame:
    """One document per application that is filed or named by a listed product.

    ``filed`` is :func:`filed_applications` output. The products of the directory are nested as
    ``listed_products`` and the label fields of the original packagers' products are summarized
    per application before the joins, so no side fans out.
    """
    p = products.withColumn("application_key", application_key(F.col("application_number"))).where(
        F.col("application_key").isNotNull())
    item = F.struct(
        F.col("product_ndc"),
        brand_with_suffix(blank_to_null(F.col("proprietary_name")), F.col("proprietary_name_suffix"))
        .alias("brand_name"),
        F.col("dosage_form_name").alias("dosage_form"),
        split_multivalue(blank_to_null(F.col("route_name")), ";").alias("route"),
        F.col("marketing_category_name").alias("marketing_category"),
        zip_ingredients(blank_to_null(F.col("substance_name")),
                        blank_to_null(F.col("active_numerator_strength")),
                        blank_to_null(F.col("active_ingred_unit"))).alias("active_ingredients"))
    docs = p.groupBy("application_key").agg(
        F.min("application_number").alias("application_number"),
        F.array_sort(F.array_distinct(F.collect_list("labeler_name"))).alias("sponsor_names"),
        F.sort_array(F.collect_list(item)).alias("listed_products"))

    def ss(c: str) -> Column:
        return F.array_sort(F.array_distinct(F.filter(F.collect_list(c), lambda v: v != "")))

    d = (dim.where(F.col("is_original_packager"))
         .withColumn("application_key", application_key(F.col("application_number")))
         .where(F.col("application_key").isNotNull()))
    label = d.groupBy("application_key").agg(
        ss("brand_name").alias("brand_name"), ss("generic_name").alias("generic_name"),
        ss("labeler_name").alias("manufacturer_name"), ss("product_ndc").alias("product_ndc"),
        ss("current_spl_id").alias("spl_id"), ss("set_id").alias("spl_set_id"))
    out = filed.join(docs, "application_key", "full").join(label, "application_key", "left")
    none = F.array().cast("array<string>")
    sponsors = F.array_union(F.coalesce("_sponsors", none), F.coalesce("sponsor_names", none))
    enrichment = F.when(F.col("spl_set_id").isNotNull(), F.struct(
        "brand_name", "generic_name", "manufacturer_name", "product_ndc", "spl_id", "spl_set_id"))
    return out.select(F.coalesce("application_number", "_filed_number").alias("application_number"),
                      F.array_sort(sponsors).alias("sponsor_names"), "products", "submissions", "listed_products",
                      enrichment.alias("enrichment"))


def drug_application_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug applications with products, submissions and marketing status, one document each, with label fields."""
    products = read_table(spark, base_dir, "ndc_products")
    return application_documents(filed_applications(spark, base_dir), products, dimension_from(spark, base_dir))


def load_labels(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Upsert the current label of every set into the label table under
    ``out_root``; unchanged labels are not rewritten. Returns labels per action."""
    from vigil.operators.upsert import upsert_into

    return upsert_into(spark, drug_label_ingest(spark, base_dir), "set_id", out_root)
