"""Watching over current students: results and attendance against their own past.

Attendance is put on the same 0 to 100 scale as results and goes through the same
model, so that a student who suddenly stays away is found like one whose grades drop.

The fitted series are read several times: for the percentiles, for the extremes and for the
last term. They are written to the session's shared checkpoint folder once, so that neither the
plan nor the work on results and attendance is repeated for each reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from campusflow.plans import params, trends
from campusflow.plans.attendance import STUDENT_ATTENDANCE_RATES_SQL, attendance_rates
from campusflow.plans.trends import SERIES_KEYS
from campusflow.session import checkpoint_dir
from campusflow.sources.tables import Tables

ATTENDANCE = "Attendance"


def attendance_averages(rates: DataFrame) -> DataFrame:
    """Attendance rates as one more category of term averages, in percent, rounded half-up to 2 decimals."""
    hundredths = F.floor((F.lit(20_000) * F.col("attended") + F.col("expected")) / (2 * F.col("expected")).cast("decimal(38,0)"))
    return rates.select("student_id", "file_year", "term", F.lit(ATTENDANCE).alias("category"),
                        (hundredths.cast("double") / 100).alias("avg_score"))


def wellbeing_flags(averages: DataFrame, student_years: DataFrame, year: int, term: int, first_year: int = 2016) -> DataFrame:
    """One row per current student and category with a flag in the target term.

    ``margin_flag`` tells that the last average lies outside what the student's own past
    predicts, ``trend_flag`` that its slope is among the extreme ones of the category.
    All series are fitted, since the extremes need everyone; students who left are dropped
    afterwards. ``n_low`` counts a student's rows with 'LOW' in either flag.
    """
    checkpoint_dir(averages.sparkSession)
    stats = trends.series_statistics(averages, year, term, first_year).checkpoint()
    slopes = trends.slope_flags(stats, (year - first_year) * 4 + term).select(*SERIES_KEYS, "beta", "trend_flag")
    current = student_years.filter((F.col("file_year") == year) & (F.col("status") != "LEF")).select("student_id").distinct()
    flagged = (trends.prediction_flags(stats).join(slopes, SERIES_KEYS, "left").join(current, "student_id", "left_semi")
               .filter(F.col("margin_flag").isNotNull() | F.col("trend_flag").isNotNull()))
    low = F.coalesce(F.col("margin_flag") == "LOW", F.lit(False)) | F.coalesce(F.col("trend_flag") == "LOW", F.lit(False))
    return flagged.select(*SERIES_KEYS, "actual", "predicted", "lower", "upper", "beta", "margin_flag", "trend_flag",
                          F.count_if(low).over(Window.partitionBy("student_id")).cast("int").alias("n_low"))


def student_wellbeing_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Flags for the latest term with results."""
    t = Tables(spark, root)
    year, term = params.latest_term(trends.valid_results(t.results))
    rates = attendance_rates(spark, t.class_timetable, t.student_classes, t.student_years, t.absence_events, t.period_log)
    averages = trends.category_averages(t.results).unionByName(attendance_averages(rates))
    return wellbeing_flags(averages, t.student_years, year, term)


# Sums are taken over whole hundredths, so that a series that never changes has a slope of exactly 0.
WELLBEING_SQL = f"""
WITH avgs AS (
  SELECT student_id, category, (file_year - 2016) * 4 + term AS x, CAST(round(avg_score * 100) AS BIGINT) AS h FROM ({trends.CATEGORY_AVERAGE_SQL})
  UNION ALL
  SELECT student_id, 'Attendance', (file_year - 2016) * 4 + term, (20000 * attended + expected) // (2 * expected) FROM ({STUDENT_ATTENDANCE_RATES_SQL})),
last AS (SELECT (k // 10 - 2016) * 4 + k % 10 AS z, k // 10 AS y FROM (SELECT max(file_year * 10 + term) AS k FROM ({trends.VALID_RESULTS_SQL}))),
fit AS (
  SELECT student_id, category, max(h) FILTER (x = z) AS a, count(*) FILTER (x < z) AS n, sum(x) FILTER (x < z) AS sx, sum(h) FILTER (x < z) AS sh,
         sum(x * h) FILTER (x < z) AS sxh, sum(x * x) FILTER (x < z) AS sxx, any_value(z) AS z, any_value(y) AS y
  FROM avgs, last WHERE x BETWEEN 1 AND z GROUP BY ALL HAVING count(*) >= 7 AND a IS NOT NULL),
line AS (SELECT *, (n * sxh - sx * sh) / (n * sxx - sx * sx) / 100 AS beta, (sh * sxx - sx * sxh) / (n * sxx - sx * sx) / 100 AS alpha FROM fit),
rest AS (SELECT a.student_id, a.category, sum(power(a.h / 100 - alpha - beta * a.x, 2)) AS sse
         FROM avgs a JOIN line USING (student_id, category) WHERE a.x BETWEEN 1 AND z - 1 GROUP BY ALL),
edge AS (SELECT category, quantile_cont(beta, 0.05) AS lo, quantile_cont(beta, 0.95) AS hi
         FROM (SELECT category, beta, unnest(range(z)) FROM line) GROUP BY category),
scored AS (
  SELECT student_id, category, a / 100 AS actual, alpha + beta * z AS predicted, beta, y,
         2.58 * sqrt(sse / (n - 2)) * sqrt(1 + 1 / n + power(z - sx / n, 2) / (sxx - sx * sx / n)) AS margin,
         CASE WHEN beta <= lo THEN 'LOW' WHEN beta >= hi THEN 'HIGH' END AS trend_flag
  FROM line JOIN rest USING (student_id, category) JOIN edge USING (category)),
flagged AS (
  SELECT *, CASE WHEN actual < round(predicted - margin, 9) THEN 'LOW' WHEN actual > round(predicted + margin, 9) THEN 'HIGH' END AS margin_flag
  FROM scored s WHERE EXISTS (SELECT 1 FROM student_years k WHERE k.student_id = s.student_id AND k.file_year = s.y AND k.status <> 'LEF'))
SELECT student_id, category, actual, predicted, predicted - margin AS lower, predicted + margin AS upper, beta, margin_flag, trend_flag,
       CAST(count(*) FILTER (margin_flag = 'LOW' OR trend_flag = 'LOW') OVER (PARTITION BY student_id) AS INT) AS n_low
FROM flagged WHERE margin_flag IS NOT NULL OR trend_flag IS NOT NULL
"""
