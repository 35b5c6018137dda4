"""Safety signals in drug reports, and cases that were probably reported more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.dates import parse_date
from vigil.functions.text import name_key
from vigil.operators.linkage import group_by_shared_keys
from vigil.plans.drug_documents import filled
from vigil.plans.drug_events import CURRENT_DOCUMENTS_SQL, decimal_or_null, flagged_documents, reaction_values
from vigil.sources.tables import read_table

SUSPECT = "1"


def _drug_names(entries: Column) -> Column:
    return filled(F.transform(entries, lambda d: F.trim(name_key(d["medicinalproduct"]))))


def _reactions(reports: DataFrame) -> Column:
    return filled(reaction_values(reports))


def reaction_signals(reports: DataFrame) -> DataFrame:
    """One row per suspect drug and reaction that share a case, with measures of how far they exceed chance.

    ``expected`` is the number of shared cases if drug and reaction were independent;
    ``prr`` and ``ror`` are the proportional and the odds ratio, ``ror_low`` the lower end
    of the latter's 95 % interval, ``ic`` the information component. A ratio is null if
    one of its denominators is zero.
    """
    cases = flagged_documents(reports, {
        "drugs": lambda d: _drug_names(F.filter("patient.drug", lambda e: e["drugcharacterization"] == SUSPECT)),
        "reactions": _reactions})
    # Pairs, and each drug and reaction alone, are counted in one pass; totals then meet
    # the pairs, of which there are at most as many as distinct terms per drug or reaction.
    alone = F.array(F.lit(None).cast("string"))
    terms = cases.select(F.explode(F.concat(F.coalesce("drugs", F.array()), alone)).alias("drug"), "reactions").select(
        "drug", F.explode(F.concat(F.coalesce("reactions", F.array()), alone)).alias("reaction"))
    counts = terms.groupBy("drug", "reaction").agg(F.count("*").alias("n_cases")).withColumns({
        "drug_cases": F.max(F.when(F.col("reaction").isNull(), F.col("n_cases"))).over(Window.partitionBy("drug")),
        "reaction_cases": F.max(F.when(F.col("drug").isNull(), F.col("n_cases"))).over(Window.partitionBy("reaction"))})
    total = flagged_documents(reports, {}).agg(F.count("*").cast("double")).scalar()
    a = F.col("n_cases").cast("double")
    b, c = F.col("drug_cases") - a, F.col("reaction_cases") - a
    d = total - a - b - c
    ror = F.try_divide(a * d, b * c)
    spread = F.sqrt(sum((F.try_divide(F.lit(1.0), n) for n in (b, c, d)), F.try_divide(F.lit(1.0), a)))
    expected = (a + b) * (a + c) / total
    return counts.where("drug is not null and reaction is not null").select(
        "drug", "reaction", "n_cases", "drug_cases", "reaction_cases", expected.alias("expected"),
        F.try_divide(a / (a + b), F.try_divide(c, c + d)).alias("prr"), ror.alias("ror"),
        F.exp(F.ln(ror) - 1.96 * spread).alias("ror_low"), F.log2((a + 0.5) / (expected + 0.5)).alias("ic"))


def drug_reaction_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which suspect drugs and reactions are reported together more often than chance."""
    return reaction_signals(read_table(spark, base_dir, "drug_event_reports"))


def _compared(col: Column) -> Column:
    """Value as it is compared between cases; null if blank."""
    value = F.upper(F.trim(col))
    return F.when(value != "", value)


def duplicate_cases(reports: DataFrame) -> DataFrame:
    """Cases that probably report an event that another case reports too, with their group.

    Two cases are linked by the same company number, or if at least five of six agree:
    receive day, sex, age with its unit, country, set of drugs, set of reactions. Missing
    values agree with nothing. Each case gets one key per five of the six, so links are
    found by equal keys and no two cases are ever compared.
    """
    age = F.concat(decimal_or_null(F.col("patient.patientonsetage")).cast("string"), F.lit(" "),
                   _compared(F.col("patient.patientonsetageunit")))
    flags = {"sex": lambda d: _compared(F.col("patient.patientsex")), "age": lambda d: age,
             "drugs": lambda d: F.to_json(_drug_names(F.col("patient.drug"))), "terms": lambda d: F.to_json(_reactions(d))}
    cases = flagged_documents(reports, flags, ties=list(flags))
    facts = [parse_date(F.col("receivedate"), "yyyyMMdd", strip=False).cast("string"), F.col("sex"), F.col("age"),
             _compared(F.col("occurcountry")), *(F.when(F.col(c) != "[]", F.col(c)) for c in ("drugs", "terms"))]
    # Each key starts with the place of the fact it leaves out; concat is null if a part is.
    fives = [F.sha1(F.concat(F.lit(str(i)), *(F.concat(F.lit("\n"), f) for j, f in enumerate(facts) if j != i))) for i in range(len(facts))]
    company = F.concat(F.lit("company "), _compared(F.col("companynumb")))
    keys = cases.select(F.col("safetyreportid").alias("node"), F.explode(F.array(company, *fives)).alias("key"))
    return group_by_shared_keys(keys.where("key is not null")).select(
        F.col("node").alias("safetyreportid"), F.col("group").alias("group_id"), "group_size")


def drug_event_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of current cases that probably report the same event under different ids."""
    return duplicate_cases(read_table(spark, base_dir, "drug_event_reports"))


_NAME_SQL = (r"trim(regexp_replace(lower(regexp_replace(x.medicinalproduct, '^[\s\x{a0}\p{Z}]+|[\s\x{a0}\p{Z}]+$', '', 'g')), "
             r"'[^a-z \-]', '', 'g'))")


def _drugs_sql(entries: str) -> str:
    return f"list_sort(list_distinct(list_filter(list_transform({entries}, lambda x: {_NAME_SQL}), lambda n: n <> '')))"


_TERMS_SQL = ("list_sort(list_distinct(list_filter(list_transform(patient.reaction, lambda r: trim(upper(r.reactionmeddrapt))), "
              "lambda n: n <> '')))")

SIGNALS_SQL = f"""
WITH c AS (SELECT safetyreportid AS id, {_TERMS_SQL} AS reactions,
             {_drugs_sql("list_filter(patient.drug, lambda e: e.drugcharacterization = '1')")} AS drugs
           FROM ({CURRENT_DOCUMENTS_SQL})),
d AS (SELECT id, unnest(drugs) AS drug FROM c), r AS (SELECT id, unnest(reactions) AS reaction FROM c),
p AS (SELECT drug, reaction, count(*) AS n_cases FROM d JOIN r USING (id) GROUP BY ALL),
m AS (SELECT *, n_cases::DOUBLE AS a, drug_cases - n_cases::DOUBLE AS b, reaction_cases - n_cases::DOUBLE AS c, (SELECT count(*) FROM c) AS n
      FROM p JOIN (SELECT drug, count(*) AS drug_cases FROM d GROUP BY drug) USING (drug)
      JOIN (SELECT reaction, count(*) AS reaction_cases FROM r GROUP BY reaction) USING (reaction)),
t AS (SELECT *, n - a - b - c AS d, (a + b) * (a + c) / n AS expected, a * (n - a - b - c) / nullif(b * c, 0) AS ror FROM m)
SELECT drug, reaction, n_cases, drug_cases, reaction_cases, expected, (a / (a + b)) / nullif(c / nullif(c + d, 0), 0) AS prr, ror,
  exp(ln(nullif(ror, 0)) - 1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_low,
  log2((a + 0.5) / (expected + 0.5)) AS ic
FROM t
"""

_SAME_SQL = "nullif(upper(trim({c})), '')"
_FACTS = ["day", "sex", "age", "country", "drugs", "terms"]

DUPLICATES_SQL = f"""
WITH RECURSIVE c AS (
  SELECT safetyreportid AS id, {_SAME_SQL.format(c='companynumb')} AS company,
    CASE WHEN regexp_full_match(receivedate, '[0-9]{{8}}') THEN TRY_CAST(TRY_STRPTIME(receivedate, '%Y%m%d') AS DATE) END::VARCHAR AS day,
    {_SAME_SQL.format(c='patient.patientsex')} AS sex, {_SAME_SQL.format(c='occurcountry')} AS country,
    CASE WHEN regexp_full_match(trim(patient.patientonsetage), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(trim(patient.patientonsetage) AS DOUBLE)::VARCHAR END || ' ' || {_SAME_SQL.format(c='patient.patientonsetageunit')} AS age,
    nullif({_drugs_sql('patient.drug')}::VARCHAR, '[]') AS drugs, nullif({_TERMS_SQL}::VARCHAR, '[]') AS terms
  FROM ({CURRENT_DOCUMENTS_SQL})),
k AS (SELECT id, 'company ' || company AS key FROM c
      {' '.join(f"UNION ALL SELECT id, '{left}' || " + " || '~' || ".join(f for f in _FACTS if f != left) + " FROM c" for left in _FACTS)}),
e AS (SELECT DISTINCT x.id AS a, y.id AS b FROM k x JOIN k y USING (key)),
g AS (SELECT a AS id, b AS other FROM e UNION SELECT g.id, e.b FROM g JOIN e ON e.a = g.other)
SELECT id AS safetyreportid, min(other) AS group_id, count(*) AS group_size FROM g GROUP BY id HAVING count(*) > 1
"""
