"""Outbreaks: positive cases that follow from one another.

Two cases belong together when a traced contact of one tested positive soon after, or
when one person tested positive twice within days. Such links can form long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.operators.graph import connected_components
from campusflow.plans.cases import CASE_CONTACTS_SQL, trace_cases
from campusflow.session import work_path
from campusflow.sources.tables import Tables

INCUBATION_DAYS = 10


def case_sources(cases: DataFrame, contacts: DataFrame, days: int = INCUBATION_DAYS) -> DataFrame:
    """(case_id, source_id): cases whose person was a contact of another case up to ``days`` before the test."""
    met = contacts.select(F.col("case_id").alias("source_id"), "contact_date", F.col("student_id").alias("person_id"))
    return (cases.select("case_id", "person_id", "test_date").join(met, "person_id")
            .filter(F.datediff("test_date", "contact_date").between(0, days)).select("case_id", "source_id").distinct())


def repeat_tests(cases: DataFrame, days: int = INCUBATION_DAYS) -> DataFrame:
    """(case_id, source_id): each case and the one before it of the same person, if at most ``days`` apart.

    Neighbours are enough to connect all cases of a person that lie close together.
    """
    person = Window.partitionBy("person_id").orderBy("test_date", "case_id")
    return (cases.filter("person_id is not null")
            .select("case_id", "test_date", F.lag("case_id").over(person).alias("source_id"), F.lag("test_date").over(person).alias("before"))
            .filter(F.datediff("test_date", "before") <= days).select("case_id", "source_id"))


def outbreaks(cases: DataFrame, contacts: DataFrame, days: int = INCUBATION_DAYS) -> DataFrame:
    """Every case with its outbreak, named after the least case in it, and the outbreak's size and dates."""
    sources = case_sources(cases, contacts, days)
    links = sources.unionByName(repeat_tests(cases, days))
    group = connected_components(links, "case_id", "source_id").select(F.col("node").alias("case_id"), "component")
    grouped = (cases.select("case_id", "test_date").join(group, "case_id", "left")
               .select("case_id", "test_date", F.coalesce("component", "case_id").alias("outbreak_id")))
    totals = grouped.groupBy("outbreak_id").agg(
        F.count("*").alias("n_cases"), F.min("test_date").alias("first_test_date"), F.max("test_date").alias("last_test_date"))
    counted = sources.groupBy("case_id").agg(F.count("*").alias("n_sources"))
    return (grouped.join(totals, "outbreak_id").join(counted, "case_id", "left")
            .select("case_id", "outbreak_id", "n_cases", "first_test_date", "last_test_date",
                    F.coalesce("n_sources", F.lit(0).cast("long")).alias("n_sources")))


def outbreak_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbreaks among all registered cases. The contacts are traced once and stored, since links and counts use them."""
    t = Tables(spark, root)
    path = work_path(spark, "outbreak_contacts")
    trace_cases(t.positive_cases, t).write.parquet(path)
    return outbreaks(t.positive_cases, spark.read.parquet(path))


OUTBREAK_SQL = f"""
WITH RECURSIVE source AS (
  SELECT DISTINCT b.case_id, c.case_id AS source_id FROM positive_cases b JOIN ({CASE_CONTACTS_SQL}) c
  ON c.student_id = b.person_id AND b.test_date - c.contact_date BETWEEN 0 AND 10),
link AS (
  SELECT case_id AS a, source_id AS b FROM source UNION SELECT source_id, case_id FROM source
  UNION SELECT x.case_id, y.case_id FROM positive_cases x JOIN positive_cases y ON x.person_id = y.person_id AND abs(x.test_date - y.test_date) <= 10),
reach AS (
  SELECT case_id AS a, case_id AS b FROM positive_cases
  UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT r.a AS case_id, min(r.b) AS outbreak_id, count(*) AS n_cases, min(p.test_date) AS first_test_date, max(p.test_date) AS last_test_date,
       (SELECT count(*) FROM source s WHERE s.case_id = r.a) AS n_sources
FROM reach r JOIN positive_cases p ON p.case_id = r.b GROUP BY r.a
"""
