"""How well the academic trend model would have done in the past.

Every term of a series is scored against the line through the terms before it. The
models of all terms come from running sums over a series, so the history is read and
shuffled once, not once for each term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.operators.models import flag_outliers, interval_columns, model_columns, model_sums
from campusflow.plans.trends import CATEGORY_AVERAGE_SQL, SERIES_KEYS, category_averages, spine_position
from campusflow.sources.tables import Tables


def past_flags(averages: DataFrame, first_year: int = 2016, min_points: int = 7, z: float = 2.58) -> DataFrame:
    """Each average that had an interval at the time, with its bounds, its flag and the next term's average.

    A series needs ``min_points`` averages up to the term, and some spread before it.
    """
    points = (averages.withColumn("x", spine_position(first_year)).filter((F.col("x") >= 1) & F.col("avg_score").isNotNull()))
    series = Window.partitionBy(*SERIES_KEYS).orderBy("x")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    x, y = F.col("x"), F.col("avg_score")
    known = points.select(
        *SERIES_KEYS, "file_year", "term", "x", y.alias("actual"), *model_sums(x, y, over=before),
        F.when(F.lead("x").over(series) == x + 1, F.lead("avg_score").over(series)).alias("next_score"))
    fitted = known.filter(F.col("_n") >= min_points - 1).select(
        *SERIES_KEYS, "file_year", "term", "x", "actual", "next_score", *model_columns())
    scored = fitted.filter("rho is not null").select(
        *SERIES_KEYS, "file_year", "term", "actual", "next_score", *interval_columns(x.cast("double"), z))
    return (scored.filter("lower is not null")
            .withColumn("flag", flag_outliers(F.col("actual"), F.col("lower"), F.col("upper"))))


def backtest_report(flags: DataFrame) -> DataFrame:
    """Per term and category: series scored, results flagged, and low ones that the next term confirmed."""
    low, followed = F.col("flag") == "LOW", F.col("next_score").isNotNull()
    counted = flags.groupBy("file_year", "term", "category").agg(
        F.count("*").alias("n_series"), F.count_if(low).alias("n_low"), F.count_if(F.col("flag") == "HIGH").alias("n_high"),
        F.count_if(low & followed).alias("n_low_next"),
        F.count_if(low & (F.col("next_score") < F.col("lower"))).alias("n_low_confirmed"))
    return counted.select("file_year", "term", "category", "n_series", "n_low", "n_high",
                          ((F.col("n_low") + F.col("n_high")) / F.col("n_series")).alias("outside_rate"),
                          "n_low_next", "n_low_confirmed")


def trend_flags_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return backtest_report(past_flags(category_averages(Tables(spark, root).results)))


BACKTEST_SQL = f"""
WITH p AS (SELECT *, (file_year - 2016) * 4 + term AS x FROM ({CATEGORY_AVERAGE_SQL}) WHERE file_year >= 2016),
m AS (
  SELECT t.student_id, t.category, t.file_year, t.term, t.x, t.avg_score AS actual, count(*) AS n,
         regr_slope(b.avg_score, b.x) AS slope, regr_intercept(b.avg_score, b.x) AS base, avg(b.x) AS mean_x,
         regr_sxx(b.avg_score, b.x) AS sxx, regr_syy(b.avg_score, b.x) AS syy, regr_sxy(b.avg_score, b.x) AS sxy
  FROM p t JOIN p b ON b.student_id = t.student_id AND b.category = t.category AND b.x < t.x
  GROUP BY ALL HAVING count(*) >= 6 AND min(b.avg_score) < max(b.avg_score)),
e AS (
  SELECT *, base + slope * x AS mid,
         2.58 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1 + 1.0 / n + power(x - mean_x, 2) / sxx) AS reach FROM m)
SELECT e.file_year, e.term, e.category, count(*) AS n_series,
       count(*) FILTER (e.actual < mid - reach) AS n_low, count(*) FILTER (e.actual > mid + reach) AS n_high,
       count(*) FILTER (e.actual < mid - reach OR e.actual > mid + reach) / count(*) AS outside_rate,
       count(*) FILTER (e.actual < mid - reach AND f.avg_score IS NOT NULL) AS n_low_next,
       count(*) FILTER (e.actual < mid - reach AND f.avg_score < mid - reach) AS n_low_confirmed
FROM e LEFT JOIN p f ON f.student_id = e.student_id AND f.category = e.category AND f.x = e.x + 1 GROUP BY ALL
"""
