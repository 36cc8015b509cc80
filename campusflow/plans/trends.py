"""Academic trend flags: per student and subject category, a line through the
term averages, the last term scored against it, and extreme slopes flagged.

Data flow, with the shuffles it costs:

1. Filter and score results (column expressions, no shuffle).
2. Average per (student, year, term, category) plus 'Overall' - one
   aggregation with map-side partial sums; each row is expanded to its
   category and 'Overall', the same plan as grouping sets.
3. Per (student, category) series: eligibility, the model's sufficient
   statistics over training terms and the held-out target value, all in one
   aggregation keyed by the series.
4. Slope percentiles per category, a handful of rows, broadcast back.

A term's position on the dense (year, term) spine is computed arithmetically,
x = (year - first_year) * 4 + term, so gaps count in x without building and
joining the spine. The spine is only materialised, with ``sequence``, when the
dense rows themselves are the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import scales
from campusflow.operators.models import (category_percentiles, flag_outliers, interval_columns,
                                         model_columns, model_sums, percentile_flag)
from campusflow.plans import params
from campusflow.sources.tables import Tables

SERIES_KEYS = ["student_id", "category"]


def valid_results(results: DataFrame) -> DataFrame:
    """Results usable for trend models.

    Drops blank, NULL and 'N/A' results, comment and text types, rows without
    a term from 1 to 4 and rows without a class year level. A NULL in any
    tested column drops the row.
    """
    r = F.col("result")
    keep = (r.isNotNull() & (F.trim(r) != "") & (r != "N/A")
            & ~F.col("result_type").startswith("$Text") & (F.col("result_type") != "Comment")
            & F.col("term").between(1, 4) & F.col("class_year_level").isNotNull())
    return results.filter(F.coalesce(keep, F.lit(False)))


def normalize_scores(results: DataFrame) -> DataFrame:
    """Adds ``score`` (0-100, decimal(5,1)) and ``category`` to results."""
    sc = scales.score("result_type", "result")
    return results.withColumn("score", sc).withColumn("category", scales.category("result_type", "score"))


def through_period(results: DataFrame, year: int, term: int, first_year: int = 2016) -> DataFrame:
    """Rows with term 1-4 and (first_year, 1) <= (file_year, term) <= (year, term)."""
    key = F.col("file_year") * 10 + F.col("term")
    return results.filter(F.col("term").between(1, 4)
                          & key.between(first_year * 10 + 1, year * 10 + term))


def tenths(score: F.Column) -> F.Column:
    """A one-decimal score as a whole number of tenths."""
    return (score * 10).cast("bigint")


def half_up_mean(total_tenths: F.Column, n: F.Column) -> F.Column:
    """Mean of scores given in tenths, rounded half-up to 2 decimals, exactly
    (integer arithmetic; scores are not negative)."""
    hundredths = F.floor((F.lit(20) * total_tenths + n) / (F.lit(2) * n).cast("decimal(38,0)"))
    return (hundredths.cast("double") / 100).alias("avg_score")


def category_averages(results: DataFrame) -> DataFrame:
    """Mean score per (student, year, term, category), plus an 'Overall' row per
    student and term over all of that term's scores, rounded half-up to 2
    decimals. Input rows are scored results; NULL scores are left out.
    """
    scored = normalize_scores(valid_results(results)).filter(F.col("score").isNotNull())
    expanded = scored.select("student_id", "file_year", "term", "score",
                             F.explode(F.array(F.col("category"), F.lit("Overall"))).alias("category"))
    return (expanded.groupBy("student_id", "file_year", "term", "category")
            .agg(F.sum(tenths(F.col("score"))).alias("_t"), F.count(F.lit(1)).alias("_n"))
            .select("student_id", "file_year", "term", "category", half_up_mean(F.col("_t"), F.col("_n"))))


def spine_position(first_year: int) -> F.Column:
    return (F.col("file_year") - F.lit(first_year)) * 4 + F.col("term")


def series_statistics(averages: DataFrame, year: int, term: int, first_year: int = 2016,
                      min_points: int = 7, scale: int | None = None) -> DataFrame:
    """One row per eligible (student, category) series with the model fitted on
    every spine point before the target and the target point itself.

    A series is eligible with at least ``min_points`` averages on the spine
    and an average at the target term.
    """
    last_x = (year - first_year) * 4 + term
    on_spine = (averages.withColumn("x", spine_position(first_year))
                .filter(F.col("x").between(1, last_x)))
    y, x = F.col("avg_score"), F.col("x")
    stats = (on_spine.groupBy(*SERIES_KEYS)
             .agg(F.count(y).alias("_points"),
                  F.max(F.when(x == last_x, y)).alias("actual"),
                  *model_sums(x, y, scale, where=x < last_x)))
    eligible = stats.filter((F.col("_points") >= min_points) & F.col("actual").isNotNull())
    return eligible.select(*SERIES_KEYS, F.lit(last_x).alias("x"), "actual", *model_columns(scale))


def dense_series(averages: DataFrame, year: int, term: int, first_year: int = 2016,
                 min_points: int = 7) -> DataFrame:
    """Eligible series laid onto the dense spine, one row per spine point.

    Each series holds at most one average per spine point, so its points are
    gathered into a bounded array and expanded with ``sequence``; no join.
    """
    last_x = (year - first_year) * 4 + term
    on_spine = (averages.withColumn("x", spine_position(first_year))
                .filter(F.col("x").between(1, last_x) & F.col("avg_score").isNotNull()))
    series = (on_spine.groupBy(*SERIES_KEYS)
              .agg(F.map_from_entries(F.collect_list(F.struct("x", "avg_score"))).alias("_pts"))
              .filter((F.size("_pts") >= min_points) & F.col("_pts")[last_x].isNotNull()))
    dense = series.select(*SERIES_KEYS, "_pts", F.explode(F.sequence(F.lit(1), F.lit(last_x))).alias("x"))
    return dense.select(
        *SERIES_KEYS,
        (F.lit(first_year) + F.floor((F.col("x") - 1) / 4)).cast("int").alias("file_year"),
        (((F.col("x") - 1) % 4) + 1).cast("int").alias("term"),
        F.col("x").cast("int").alias("x"),
        F.col("_pts")[F.col("x")].alias("avg_score"))


def series_models(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("n") > 0).select(
        *SERIES_KEYS, "n", "mean_x", "mean_y", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy",
        "alpha", "beta", "rho")


def prediction_flags(stats: DataFrame, z: float = 2.58, scale: int | None = None) -> DataFrame:
    """The target point of each series scored against its line."""
    cols = interval_columns(F.col("x").cast("double"), z, scale)
    scored = stats.select(*SERIES_KEYS, F.col("x").cast("int").alias("x"), "actual", *cols)
    return scored.withColumn("margin_flag", flag_outliers(F.col("actual"), F.col("lower"), F.col("upper")))


def slope_flags(stats: DataFrame, spine_length: int, low: float = 0.05, high: float = 0.95,
                accuracy: int | None = None) -> DataFrame:
    """Per category percentiles of the slopes, and LOW/HIGH trend flags.

    Each series' slope counts once per spine point, which changes the exact
    interpolation; every series shares the spine, so this is a constant number
    of repeats. The percentile table has one row per category and is
    broadcast back.
    """
    betas = stats.filter(F.col("beta").isNotNull()).select(*SERIES_KEYS, "beta")
    pct = category_percentiles(betas, ["category"], "beta", low, high, repeats=spine_length, accuracy=accuracy)
    out = betas.join(F.broadcast(pct), "category")
    return out.select(*SERIES_KEYS, "beta", F.col("p_low").alias("p05"), F.col("p_high").alias("p95"),
                      percentile_flag(F.col("beta"), F.col("p_low"), F.col("p_high")).alias("trend_flag"))


def trend_flags(results: DataFrame, student_years: DataFrame, year: int, term: int,
                as_of_year: int | None = None, entity: int | None = None, detailed: bool = False,
                min_points: int = 7, first_year: int = 2016, min_level: int = 7, z: float = 2.58,
                low: float = 0.05, high: float = 0.95, scale: int | None = 2) -> DataFrame:
    """Trend and last-result flags for current students.

    Current students are those with a student_years row in ``as_of_year``
    (default ``year``), not left, in ``min_level`` or above. Everything is fitted for all
    of them; ``entity`` selects one student only at the end, because the slope
    percentiles need every series. ``scale`` rounds model values at each stage
    (2 decimals, as the published reports do); ``None`` keeps full precision.
    With ``detailed``, one row per spine point is returned.
    """
    cohort_year = year if as_of_year is None else as_of_year
    current = (student_years.filter((F.col("file_year") == cohort_year) & (F.col("status") != "LEF")
                                    & (F.col("year_level") >= min_level))
               .select("student_id").distinct())
    scoped = through_period(results, year, term, first_year).join(current, "student_id", "left_semi")
    averages = category_averages(scoped)
    stats = series_statistics(averages, year, term, first_year, min_points, scale)
    spine_length = (year - first_year) * 4 + term
    margins = prediction_flags(stats, z, scale)
    slopes = slope_flags(stats, spine_length, low, high).select(*SERIES_KEYS, "p05", "p95", "trend_flag")
    out = (stats.select(*SERIES_KEYS, "n", "alpha", "beta", "rho")
           .join(margins, SERIES_KEYS).join(slopes, SERIES_KEYS, "left"))
    if entity is not None:
        out = out.filter(F.col("student_id") == entity)
    if detailed:
        dense = dense_series(averages, year, term, first_year, min_points)
        out = dense.join(out.drop("x"), SERIES_KEYS)
    return out


# ---------------------------------------------------------------- bindings


def _target(t: Tables) -> tuple[int, int]:
    return params.latest_term(valid_results(t.results))


def grading_scale_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    """Every result with its 0-100 score and category."""
    r = normalize_scores(Tables(spark, root).results)
    return r.select("result_seq", "result_type", "result", "score", "category")


def valid_results_filter_job(spark: SparkSession, root: str) -> DataFrame:
    r = valid_results(Tables(spark, root).results)
    return r.select("result_seq", "student_id", "file_year", "term", "class_code", "result_type", "result")


def results_through_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Results from 2016 through the latest term in the data."""
    t = Tables(spark, root)
    y, term = params.latest_term(t.results)
    return through_period(t.results, y, term).select("result_seq", "student_id", "file_year", "term")


def category_average_with_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return category_averages(Tables(spark, root).results)


def dense_term_series_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, term = _target(t)
    return dense_series(category_averages(t.results), y, term)


def linear_model_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, term = _target(t)
    return series_models(series_statistics(category_averages(t.results), y, term))


def prediction_interval_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, term = _target(t)
    return prediction_flags(series_statistics(category_averages(t.results), y, term))


def slope_percentile_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    y, term = _target(t)
    stats = series_statistics(category_averages(t.results), y, term)
    return slope_flags(stats, (y - 2016) * 4 + term)


def approx_slope_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Slope percentiles from the quantile sketch: bounded memory per category.

    The sketch cannot weight rows, but repeating every value the same number
    of times leaves the distribution's ranks unchanged, so the sketch's answer
    is within its rank error of the repeated list's percentile.
    """
    t = Tables(spark, root)
    y, term = _target(t)
    stats = series_statistics(category_averages(t.results), y, term)
    return slope_flags(stats, (y - 2016) * 4 + term, accuracy=10000)


def academic_trend_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Trend flags for the latest term, two-decimal rounding as in the reports."""
    t = Tables(spark, root)
    y, term = _target(t)
    return trend_flags(t.results, t.student_years, y, term, as_of_year=params.latest_year(t.student_years))


# ---------------------------------------------------------------- DuckDB checks

VALID_RESULTS_SQL = """
SELECT result_seq, student_id, file_year, term, class_code, result_type, result FROM results
WHERE result IS NOT NULL AND trim(result) <> '' AND result <> 'N/A'
  AND NOT starts_with(result_type, '$Text') AND result_type <> 'Comment'
  AND term BETWEEN 1 AND 4 AND class_year_level IS NOT NULL
"""

RESULTS_THROUGH_PERIOD_SQL = f"""
SELECT result_seq, student_id, file_year, term FROM results
WHERE term BETWEEN 1 AND 4 AND file_year * 10 + term BETWEEN 20161 AND {params.LATEST_TERM_KEY_SQL}
"""

# Averages computed in integer tenths so that half-up rounding is exact.
CATEGORY_AVERAGE_SQL = f"""
WITH scored AS (
  SELECT v.student_id, v.file_year, v.term, s.score,
         CASE WHEN v.result_type = '$Attribute' THEN 'Attribute'
              WHEN v.result_type = '$MYPCriteria' THEN 'MypCriteria' ELSE 'Grade' END AS category
  FROM ({VALID_RESULTS_SQL}) v JOIN {scales.scales_values_sql()} s USING (result_type, result)
), both_rows AS (
  SELECT student_id, file_year, term, category, score FROM scored
  UNION ALL SELECT student_id, file_year, term, 'Overall', score FROM scored
), sums AS (
  SELECT student_id, file_year, term, category,
         sum(CAST(round(score * 10) AS BIGINT)) AS s, count(*) AS n
  FROM both_rows GROUP BY ALL
)
SELECT student_id, file_year, term, category,
       CAST((20 * s + n) // (2 * n) AS DOUBLE) / 100 AS avg_score FROM sums
"""

_SERIES_SQL = f"""
WITH target AS (SELECT {params.LATEST_TERM_KEY_SQL} // 10 AS ty, {params.LATEST_TERM_KEY_SQL} % 10 AS tt),
avgs AS ({CATEGORY_AVERAGE_SQL}),
pts AS (
  SELECT a.*, (a.file_year - 2016) * 4 + a.term AS x, (t.ty - 2016) * 4 + t.tt AS last_x
  FROM avgs a, target t
  WHERE (a.file_year - 2016) * 4 + a.term BETWEEN 1 AND (t.ty - 2016) * 4 + t.tt
),
kept AS (
  SELECT student_id, category FROM pts GROUP BY ALL
  HAVING count(avg_score) >= 7 AND max(CASE WHEN x = last_x THEN avg_score END) IS NOT NULL
)
"""

GRADING_SCALE_NORMALIZE_SQL = f"""
SELECT r.result_seq, r.result_type, r.result, s.score,
       CASE WHEN r.result_type = '$Attribute' THEN 'Attribute'
            WHEN r.result_type = '$MYPCriteria' THEN 'MypCriteria'
            WHEN s.score IS NOT NULL THEN 'Grade' END AS category
FROM results r LEFT JOIN {scales.scales_values_sql()} s USING (result_type, result)
"""

DENSE_TERM_SERIES_SQL = _SERIES_SQL + """
, spine AS (SELECT unnest(range(1, (SELECT (ty - 2016) * 4 + tt FROM target) + 1)) AS x)
SELECT k.student_id, k.category, CAST(2016 + (s.x - 1) // 4 AS INT) AS file_year,
       CAST((s.x - 1) % 4 + 1 AS INT) AS term, CAST(s.x AS INT) AS x, p.avg_score
FROM kept k CROSS JOIN spine s
LEFT JOIN pts p ON p.student_id = k.student_id AND p.category = k.category AND p.x = s.x
"""

_MODEL_SQL = _SERIES_SQL + """
, train AS (
  SELECT p.student_id, p.category, CAST(p.x AS DOUBLE) AS x, p.avg_score AS y, p.last_x
  FROM pts p JOIN kept USING (student_id, category)
  WHERE p.x < p.last_x AND p.avg_score IS NOT NULL
),
m AS (
  SELECT student_id, category, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
         sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy, sum(x * x) AS sum_xx,
         sum(y * y) AS sum_yy
  FROM train GROUP BY ALL
),
fit AS (
  SELECT *, n * sum_xx - sum_x * sum_x AS d, n * sum_yy - sum_y * sum_y AS dy FROM m
),
model AS (
  SELECT student_id, category, n, mean_x, mean_y, sum_x, sum_y, sum_xy, sum_xx, sum_yy,
         CASE WHEN abs(d) > 1e-9 THEN (sum_y * sum_xx - sum_x * sum_xy) / d END AS alpha,
         CASE WHEN abs(d) > 1e-9 THEN (n * sum_xy - sum_x * sum_y) / d END AS beta,
         CASE WHEN d * dy > 1e-9 THEN (n * sum_xy - sum_x * sum_y) / sqrt(d * dy) END AS rho
  FROM fit
)
"""

LINEAR_MODEL_PER_KEY_SQL = _MODEL_SQL + "SELECT * FROM model"

PREDICTION_INTERVAL_FLAGS_SQL = _MODEL_SQL + """
, resid AS (
  SELECT t.student_id, t.category, sum(power(t.y - m.alpha - m.beta * t.x, 2)) AS sse,
         sum(power(t.x - m.mean_x, 2)) AS spread
  FROM train t JOIN model m USING (student_id, category) GROUP BY ALL
),
tp AS (
  SELECT p.student_id, p.category, p.x, p.avg_score AS actual FROM pts p
  JOIN kept USING (student_id, category) WHERE p.x = p.last_x
),
scored AS (
  SELECT tp.student_id, tp.category, CAST(tp.x AS INT) AS x, tp.actual,
         m.alpha + m.beta * tp.x AS predicted,
         CASE WHEN m.n > 2 THEN sqrt(r.sse / (m.n - 2)) END AS se_estimate,
         m.n, m.mean_x, r.spread
  FROM tp JOIN model m USING (student_id, category) JOIN resid r USING (student_id, category)
),
se AS (
  SELECT *, CASE WHEN spread > 1e-12 THEN se_estimate * sqrt(1 + 1.0 / n + power(x - mean_x, 2) / spread) END
         AS se_prediction FROM scored
)
SELECT student_id, category, x, actual, predicted, se_estimate, se_prediction,
       predicted - 2.58 * se_prediction AS lower, predicted + 2.58 * se_prediction AS upper,
       CASE WHEN actual < predicted - 2.58 * se_prediction THEN 'LOW'
            WHEN actual > predicted + 2.58 * se_prediction THEN 'HIGH' END AS margin_flag
FROM se
"""

SLOPE_PERCENTILE_FLAGS_SQL = _MODEL_SQL + """
, spine AS (SELECT unnest(range(1, (SELECT (ty - 2016) * 4 + tt FROM target) + 1)) AS x),
rep AS (SELECT m.category, m.beta FROM model m CROSS JOIN spine WHERE m.beta IS NOT NULL),
pct AS (
  SELECT category, quantile_cont(beta, 0.05) AS p05, quantile_cont(beta, 0.95) AS p95
  FROM rep GROUP BY category
)
SELECT m.student_id, m.category, m.beta, p.p05, p.p95,
       CASE WHEN m.beta <= p.p05 THEN 'LOW' WHEN m.beta >= p.p95 THEN 'HIGH' END AS trend_flag
FROM model m JOIN pct p USING (category) WHERE m.beta IS NOT NULL
"""


def score_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of scores per result type, year and term, from a
    bounded-memory quantile sketch (rank error about 1/accuracy)."""
    scored = normalize_scores(results).filter(F.col("score").isNotNull())
    q = F.percentile_approx(F.col("score").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = scored.groupBy("result_type", "file_year", "term").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("result_type", "file_year", "term", "n", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_score_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return score_quantiles(Tables(spark, root).results)
