"""What each new version of a drug label added, removed or reworded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans.drug_products import LABEL_SECTION_MAP_SQL, sections_by_code
from vigil.sources.tables import read_table


def _wording(texts: Column) -> Column:
    """Texts as they are compared: the amount and kind of white space does not matter."""
    return F.transform(texts, lambda t: F.trim(F.regexp_replace(t, r"\s+", " ")))


def version_changes(labels: DataFrame) -> DataFrame:
    """One row per label version and section code whose texts differ from the version before.

    Only ids are ordered per label; the texts of two neighbours then meet by the id of a
    version, so a label with very many versions is spread like any other.
    """
    order = Window.partitionBy("set_id").orderBy(F.col("version_number").try_cast("long"), "spl_id")
    pairs = (labels.select(F.lower("set_id").alias("set_id"), "spl_id", "version_number").distinct()
             .withColumn("previous_spl_id", F.lag("spl_id").over(order)).where("previous_spl_id is not null").drop("version_number"))
    sections = labels.dropDuplicates(["spl_id"]).select("spl_id", sections_by_code(F.col("sections")).alias("sections"))
    both = (pairs.join(sections.toDF("previous_spl_id", "old"), "previous_spl_id").join(sections.toDF("spl_id", "new"), "spl_id")
            .withColumn("code", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))))
    old, new = F.try_element_at("old", F.col("code")), F.try_element_at("new", F.col("code"))
    empty = F.array().cast("array<string>")
    return both.where(~_wording(old).eqNullSafe(_wording(new))).select(
        "set_id", "spl_id", "previous_spl_id", "code",
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        F.coalesce(old, empty).alias("old_texts"), F.coalesce(new, empty).alias("new_texts"))


def label_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed sections of every label version, to follow warnings and dosage over time."""
    return version_changes(read_table(spark, base_dir, "label_versions"))


_WORDING_SQL = "list_transform({c}, lambda t: trim(regexp_replace(t, '\\s+', ' ', 'g')))"

VERSION_CHANGES_SQL = f"""
WITH v AS (SELECT lower(set_id) AS set_id, spl_id, lag(spl_id) OVER (
             PARTITION BY lower(set_id) ORDER BY TRY_CAST(version_number AS BIGINT), spl_id) AS previous FROM label_versions),
t AS (SELECT spl_id, unnest(map_keys(sections_by_code)) AS code, unnest(map_values(sections_by_code)) AS texts
      FROM ({LABEL_SECTION_MAP_SQL})),
n AS (SELECT v.*, code, texts FROM v JOIN t USING (spl_id) WHERE previous IS NOT NULL),
o AS (SELECT v.*, code, texts FROM v JOIN t ON t.spl_id = v.previous)
SELECT coalesce(n.set_id, o.set_id), spl_id, coalesce(n.previous, o.previous), code,
  CASE WHEN o.spl_id IS NULL THEN 'added' WHEN n.spl_id IS NULL THEN 'removed' ELSE 'changed' END,
  coalesce(o.texts, []), coalesce(n.texts, [])
FROM n FULL JOIN o USING (spl_id, code)
WHERE {_WORDING_SQL.format(c='n.texts')} IS DISTINCT FROM {_WORDING_SQL.format(c='o.texts')}
"""
