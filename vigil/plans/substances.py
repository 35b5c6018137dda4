"""Registered identifiers of the substances that products name, and what they act as in the body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.sinks import stored
from vigil.sources.tables import read_records, read_table

ACTIVE_MOIETY = "ACTIVE MOIETY"


def name_key(name: Column) -> Column:
    return F.upper(F.trim(name))


def distinct_values(values: Column) -> Column:
    """Sorted distinct values without nulls and blanks; an empty list if there are none."""
    return F.array_sort(F.filter(F.array_distinct(F.coalesce(values, F.array().cast("array<string>"))), lambda v: F.trim(v) != ""))


def named_substances(products: DataFrame) -> DataFrame:
    """Substances of a product directory with the number of products that name each: (``substance``, ``n_products``)."""
    names = F.array_distinct(F.transform(F.split("substance_name", ";"), name_key))
    return (products.select(F.explode(names).alias("substance")).where("substance != ''")
            .groupBy("substance").agg(F.count("*").alias("n_products")))


def matching_records(substances: DataFrame, records: DataFrame) -> DataFrame:
    """Records that have a substance's name: (``substance``, ``uuid``, ``matched_by``).

    Display names count first; the others only for substances that no display name matches.
    """
    names = records.select("uuid", F.explode("names").alias("n")).groupBy(
        name_key(F.col("n.name")).alias("substance"), "uuid").agg(F.coalesce(F.max("n.displayName"), F.lit(False)).alias("display"))
    found = substances.select("substance").join(names, "substance")
    by_display = found.groupBy("substance").agg(F.max("display").alias("any_display"))
    return found.join(by_display, "substance").where("display or not any_display").select(
        "substance", "uuid", F.when(F.col("display"), "display").otherwise("other").alias("matched_by"))


def reached_moieties(matches: DataFrame, records: DataFrame) -> DataFrame:
    """All active moieties that lie behind each substance: (``substance``, ``unii``).

    Follows the relations from record to record, however long the chain; only pairs not yet
    known go on, so circles end.
    """
    relations = records.select("uuid", F.col("approvalID").alias("origin"), F.explode("relationships").alias("r")).where(
        F.col("r.type") == ACTIVE_MOIETY).select("uuid", "origin", F.col("r.relatedSubstance.approvalID").alias("unii")).where(
        F.trim("unii") != "")
    steps = stored(relations.select("origin", "unii").distinct(), "moiety-steps")
    new = stored(matches.join(relations, "uuid").select("substance", "unii").distinct(), "moieties")
    known = new
    while not new.isEmpty():
        ahead = new.withColumnRenamed("unii", "origin").join(steps, "origin").select("substance", "unii").distinct()
        new = stored(ahead.join(known, ["substance", "unii"], "left_anti"), "moieties")
        known = known.union(new)
    return known


def substance_codes(products: DataFrame, records: DataFrame) -> DataFrame:
    """One row per substance that products name, with the identifiers of the records that match its name."""
    substances = named_substances(products)
    matches = stored(matching_records(substances, records), "substance-matches")
    rxcuis = F.transform(F.filter("codes", lambda c: c["codeSystem"] == "RXCUI"), lambda c: c["code"])
    codes = matches.join(records.select("uuid", "approvalID", rxcuis.alias("rxcuis")), "uuid").groupBy("substance").agg(
        F.min("matched_by").alias("matched_by"), F.collect_set("approvalID").alias("uniis"),
        F.flatten(F.collect_set("rxcuis")).alias("rxcuis"))
    moieties = reached_moieties(matches, records).groupBy("substance").agg(F.collect_set("unii").alias("active_moieties"))
    return substances.join(codes, "substance", "left").join(moieties, "substance", "left").select(
        "substance", "n_products", "matched_by",
        *(distinct_values(F.col(name)).alias(name) for name in ("uniis", "rxcuis", "active_moieties")))


def drug_substance_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers and active moieties of every substance in the product directory."""
    return substance_codes(read_table(spark, base_dir, "ndc_products"),
                           read_records(spark, base_dir, "drug_records", "substance_records"))


SUBSTANCE_CODES_SQL = """
WITH RECURSIVE r AS (SELECT substance_records AS s FROM drug_records WHERE substance_records IS NOT NULL),
p AS (SELECT DISTINCT product_id, upper(trim(x)) AS substance
      FROM (SELECT product_id, unnest(string_split(substance_name, ';')) AS x FROM ndc_products)),
subs AS (SELECT substance, count(*) AS n_products FROM p WHERE substance <> '' GROUP BY substance),
names AS (SELECT s.uuid AS uuid, upper(trim(n.name)) AS substance, coalesce(n.displayName, false) AS display
          FROM (SELECT s, unnest(s.names) AS n FROM r)),
found AS (SELECT substance, uuid, bool_or(display) AS display FROM names JOIN subs USING (substance) GROUP BY ALL),
best AS (SELECT substance, uuid, display FROM found f
         WHERE display OR NOT EXISTS (SELECT 1 FROM found g WHERE g.substance = f.substance AND g.display)),
rel AS (SELECT uuid, origin, x.relatedSubstance.approvalID AS unii
        FROM (SELECT s.uuid AS uuid, s.approvalID AS origin, unnest(s.relationships) AS x FROM r)
        WHERE x.type = 'ACTIVE MOIETY' AND trim(x.relatedSubstance.approvalID) <> ''),
reach AS (SELECT substance, unii FROM best JOIN rel USING (uuid)
          UNION SELECT reach.substance, rel.unii FROM reach JOIN rel ON rel.origin = reach.unii),
codes AS (SELECT s.uuid AS uuid, c.code AS code FROM (SELECT s, unnest(s.codes) AS c FROM r)
          WHERE c.codeSystem = 'RXCUI' AND trim(c.code) <> '')
SELECT substance, n_products,
  (SELECT CASE WHEN bool_or(display) THEN 'display' WHEN count(*) > 0 THEN 'other' END FROM best b WHERE b.substance = subs.substance)
    AS matched_by,
  coalesce((SELECT list_sort(list(DISTINCT s.approvalID)) FROM best b JOIN r ON s.uuid = b.uuid
            WHERE b.substance = subs.substance AND trim(s.approvalID) <> ''), []) AS uniis,
  coalesce((SELECT list_sort(list(DISTINCT code)) FROM best b JOIN codes USING (uuid) WHERE b.substance = subs.substance), []) AS rxcuis,
  coalesce((SELECT list_sort(list(DISTINCT unii)) FROM reach WHERE reach.substance = subs.substance), []) AS active_moieties
FROM subs
"""
