"""Entry points that run the reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platemark.reports import dashboards, estimates, published, violations, visits
from platemark.sources.store import get_output_store
from platemark.sources.tables import read_star, read_table


def cleanest_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants in each borough's top three ranks by lowest mean score."""
    return published.cleanest_per_borough(read_star(spark, data_dir))


def riskiest_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cuisines with the highest critical violation rate."""
    return published.riskiest_cuisines(read_star(spark, data_dir))


def critical_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count and mean score of critical violations."""
    return published.critical_trend(read_star(spark, data_dir))


def worst_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cuisines with the highest (worst) mean score."""
    return published.worst_cuisines(read_star(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspection records per month."""
    return published.monthly_volume(read_star(spark, data_dir))


def borough_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and number of inspected restaurants per borough."""
    return published.borough_scores(read_star(spark, data_dir))


def critical_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly critical violations year over year to control for seasonality."""
    return dashboards.critical_year_over_year(
        read_table(spark, data_dir, "fact_inspection")
    )


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute all dashboard drill-downs by borough, cuisine and year."""
    return dashboards.score_cube(read_star(spark, data_dir))


def rolling_borough_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 90-day metrics for each borough and date with records."""
    return dashboards.rolling_borough_scores(read_star(spark, data_dir))


def chain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's overall metrics and worst-scoring outlet."""
    return dashboards.chain_scorecard(read_star(spark, data_dir))


def inspection_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts from violation grain to visit grain."""
    return visits.inspection_visits(read_table(spark, data_dir, "fact_inspection"))


def current_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's current grade and the days since its last visit."""
    return visits.current_grades(read_star(spark, data_dir))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade transition probabilities per cuisine."""
    return visits.grade_transitions(read_star(spark, data_dir))


def reinspection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to reinspection and score change by year and grade."""
    return visits.reinspection_gaps(read_table(spark, data_dir, "fact_inspection"))


def critical_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive visits with a critical violation."""
    return visits.critical_streaks(read_table(spark, data_dir, "fact_inspection"))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations that were cited again at the restaurant's next visit."""
    return violations.repeat_violations(read_table(spark, data_dir, "fact_inspection"))


def top_violations_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently cited violations per cuisine."""
    return violations.top_violations_per_cuisine(read_star(spark, data_dir))


def violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of violations that co-occur in visits, with their lift."""
    return violations.violation_pairs(read_table(spark, data_dir, "fact_inspection"))


def approx_restaurants_inspected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches to ``output_dir`` and use them to estimate restaurants per period."""
    store = get_output_store(spark, "sketches", output_dir)
    sketches = estimates.restaurant_sketches(read_star(spark, data_dir))
    return estimates.estimate_restaurants_per_period(
        store.replace("restaurant_sketches", sketches)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile scores per cuisine."""
    return estimates.estimate_score_quantiles(read_star(spark, data_dir))


def approx_frequent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which violations make up at least 1% of the citations in pending batches."""
    return estimates.estimate_frequent_violations(
        read_table(spark, data_dir, "raw_inspections")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% fact sample for manual review, stratified by borough and cuisine."""
    return estimates.audit_sample(read_star(spark, data_dir))
