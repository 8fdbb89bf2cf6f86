"""Time series of current cases: epidemic curves, incidence, outbreaks and reporting delays.

Cases are aggregated by day, week or delay before any window function runs. A window partition
therefore has at most one row per calendar day, regardless of the number of cases in its
department or municipality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.dates import (
    truncate_to_day,
    days_between,
    truncate_to_month,
    truncate_to_week,
)
from caselake.functions.numbers import sum_if
from caselake.operators.cases import current_cases
from caselake.records import (
    DEPARTMENT,
    DEATH_DATE,
    NOTIFICATION_DATE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    PUBLICATION_DATE,
    RECOVERY_DATE,
)
from caselake.storage import materialize

# Assumed distribution of days between successive cases in a transmission chain (mean of about 5).
SERIAL_INTERVAL = (
    0.04,
    0.11,
    0.16,
    0.17,
    0.15,
    0.12,
    0.09,
    0.06,
    0.04,
    0.03,
    0.02,
    0.01,
)


def daily_curve(trusted: DataFrame) -> DataFrame:
    """Count daily cases and deaths per department, with cumulative and 7-day mean case counts."""
    cases = current_cases(trusted, DEPARTMENT, NOTIFICATION_DATE, DEATH_DATE)
    daily_counts = _count_events(
        cases,
        {
            "cases": truncate_to_day(NOTIFICATION_DATE),
            "deaths": truncate_to_day(DEATH_DATE),
        },
    )
    day_window = Window.partitionBy(DEPARTMENT).orderBy("day_number")
    return (
        daily_counts.withColumn("day_number", F.unix_date("day"))
        .withColumns(
            {
                "cumulative_cases": F.sum("cases").over(day_window),
                "mean_7d": F.sum("cases").over(day_window.rangeBetween(-6, 0)) / 7,
            }
        )
        .drop("day_number")
    )


def estimate_reproduction_number(
    trusted: DataFrame,
    serial_interval: Sequence[float] = SERIAL_INTERVAL,
    min_cases: int = 12,
) -> DataFrame:
    """Estimate the effective reproduction number per department and notification week.

    Uses the renewal equation (Cori et al., 2013): the week's cases divided by its `exposure`, the
    sum of earlier cases weighted by the probability that their secondary cases fall in that week.
    `serial_interval` gives that probability for lags of 1, 2, 3... days. Both cases and exposure
    are truncated at the last day of the data, so a partial week is comparable to a full one.

    The estimate is null for weeks with fewer than `min_cases` cases or without a full serial
    interval of history, i.e. too soon after a case with no earlier case within that interval.
    """
    max_lag_days = len(serial_interval)
    daily_counts = materialize(
        current_cases(
            trusted, DEPARTMENT, truncate_to_day(NOTIFICATION_DATE).alias("day")
        )
        .filter(F.col("day").isNotNull())
        .groupBy(DEPARTMENT, "day")
        .agg(F.count("*").alias("notified"))
    )
    day_window = Window.partitionBy(DEPARTMENT).orderBy("day")
    has_recent_case = F.datediff("day", F.lag("day").over(day_window)) <= max_lag_days
    lag_weights = F.array(*map(F.lit, (0.0, *serial_interval)))
    exposure_day = F.date_add("day", "days_later")
    is_notification_day = F.col("days_later") == 0
    has_history = F.datediff("week", "history_from") >= max_lag_days
    reproduction_number = F.when(
        (F.col("cases") >= min_cases) & has_history, F.try_divide("cases", "exposure")
    )
    return (
        daily_counts.withColumn(
            "fresh_start", F.when(has_recent_case, None).otherwise(F.col("day"))
        )
        .withColumn("history_from", F.max("fresh_start").over(day_window))
        .select("*", F.posexplode(lag_weights).alias("days_later", "chance"))
        .filter(exposure_day <= daily_counts.agg(F.max("day")).scalar())
        .groupBy(DEPARTMENT, truncate_to_week(exposure_day).alias("week"))
        .agg(
            sum_if(is_notification_day, "notified").alias("cases"),
            F.sum(F.col("notified") * F.col("chance")).alias("exposure"),
            F.max(F.when(is_notification_day, F.col("history_from"))).alias(
                "history_from"
            ),
        )
        .filter(F.col("cases") > 0)
        .select(
            DEPARTMENT,
            "week",
            "cases",
            "exposure",
            reproduction_number.alias("reproduction"),
        )
    )


def active_cases(trusted: DataFrame) -> DataFrame:
    """Count active cases per department on each day a case starts or ends, and flag the peak.

    A case is active from its notification date (inclusive) to its recovery or death (exclusive).
    """
    start, end = F.col("start"), F.col("end")
    intervals = current_cases(
        trusted,
        DEPARTMENT,
        truncate_to_day(NOTIFICATION_DATE).alias("start"),
        truncate_to_day(F.least(RECOVERY_DATE, DEATH_DATE)).alias("end"),
    ).filter(F.coalesce(end, start) >= start)
    department_window = Window.partitionBy(DEPARTMENT)
    active_count = F.sum(F.col("started") - F.col("ended")).over(
        department_window.orderBy("day")
    )
    peak_window = department_window.orderBy(F.desc("active"), "day")
    return (
        _count_events(intervals, {"started": start, "ended": end})
        .withColumn("active", active_count)
        .withColumn("is_peak", F.row_number().over(peak_window) == 1)
    )


def weekly_incidence(trusted: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute each municipality's weekly cases, incidence per 100,000 and week-over-week ratio."""
    previous_week_window = (
        Window.partitionBy(MUNICIPALITY_CODE)
        .orderBy("week_number")
        .rangeBetween(-1, -1)
    )
    cases = F.col("cases")
    population = F.col("population")
    return (
        _weekly_counts(trusted)
        .withColumn("growth", cases / F.sum(cases).over(previous_week_window))
        .join(municipalities, MUNICIPALITY_CODE, "left")
        .select(
            MUNICIPALITY_CODE,
            "week",
            F.col(MUNICIPALITY_NAME).alias("official_name"),
            cases,
            F.when(population > 0, cases * 100_000 / population).alias("per_100k"),
            "growth",
        )
    )


def detect_outbreak_episodes(
    trusted: DataFrame, min_cases: int = 5, factor: int = 2, baseline_weeks: int = 8
) -> DataFrame:
    """Group consecutive outbreak weeks into episodes per municipality.

    An outbreak week has at least `min_cases` cases and more than `factor` times the mean of the
    preceding `baseline_weeks` calendar weeks.
    """
    week_window = Window.partitionBy(MUNICIPALITY_CODE).orderBy("week_number")
    cases = F.col("cases")
    baseline_total = F.coalesce(
        F.sum(cases).over(week_window.rangeBetween(-baseline_weeks, -1)), F.lit(0)
    )
    outbreak_weeks = (
        _weekly_counts(trusted)
        .filter(F.col(MUNICIPALITY_CODE).isNotNull())
        .withColumn(
            "high",
            (cases >= min_cases) & (cases * baseline_weeks > factor * baseline_total),
        )
        .filter("high")
    )
    # Gaps and islands: week number minus row number is constant across consecutive weeks.
    return (
        outbreak_weeks.withColumn(
            "episode", F.col("week_number") - F.row_number().over(week_window)
        )
        .groupBy(MUNICIPALITY_CODE, "episode")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.min_by("week", F.struct(-cases, "week")).alias("peak_week"),
            F.sum(cases).alias("cases"),
            F.max(cases).alias("peak_cases"),
        )
        .drop("episode")
    )


def delay_percentiles(trusted: DataFrame) -> DataFrame:
    """Compute exact percentiles of notification-to-publication days per department and month."""
    delay, cases = F.col("delay"), F.col("cases")
    histogram = (
        current_cases(
            trusted,
            DEPARTMENT,
            truncate_to_month(PUBLICATION_DATE).alias("month"),
            _reporting_delay(),
        )
        .filter(delay >= 0)
        .groupBy(DEPARTMENT, "month", delay)
        .agg(F.count("*").alias("cases"))
    )
    month_window = Window.partitionBy(DEPARTMENT, "month")

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, delay)).alias(f"p{percent}_days")

    return (
        histogram.withColumns(
            {
                "so_far": F.sum(cases).over(month_window.orderBy(delay)),
                "total": F.sum(cases).over(month_window),
            }
        )
        .groupBy(DEPARTMENT, "month")
        .agg(
            F.sum(cases).alias("cases"),
            (F.sum(delay * cases) / F.sum(cases)).alias("mean_days"),
            *map(percentile, (50, 90, 99)),
            F.max(delay).alias("max_days"),
        )
    )


def nowcast(trusted: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Adjust recent daily counts for reporting delay by dividing by their expected completeness.

    The as-of date is the latest publication date. Completeness is estimated from each department's
    mature cases: those notified at least `horizon_days` earlier, considered fully reported.
    """
    counts = materialize(
        current_cases(
            trusted,
            DEPARTMENT,
            truncate_to_day(NOTIFICATION_DATE).alias("day"),
            _reporting_delay(),
        )
        .filter(F.col("delay").between(0, horizon_days))
        .groupBy(DEPARTMENT, "day", "delay")
        .agg(F.count("*").alias("cases"))
    )
    as_of_date = counts.agg(F.max(F.date_add("day", "delay"))).scalar()
    is_mature = F.col("age") >= horizon_days
    # Key mature cases by reporting delay and recent cases by days since notification, so a single
    # cumulative sum over that lag gives the expected completeness of each recent day.
    lag_days = F.when(is_mature, F.col("delay")).otherwise(F.col("age")).alias("waited")
    counts_by_lag = (
        counts.withColumn("age", F.datediff(as_of_date, "day"))
        .groupBy(DEPARTMENT, lag_days)
        .agg(
            sum_if(is_mature, "cases").alias("mature"),
            F.max(F.when(~is_mature, F.col("day"))).alias("day"),
            sum_if(~is_mature, "cases").alias("reported"),
        )
    )
    department_window = Window.partitionBy(DEPARTMENT)
    completeness = F.try_divide(
        F.sum("mature").over(department_window.orderBy("waited")),
        F.sum("mature").over(department_window),
    )
    return (
        counts_by_lag.select(
            DEPARTMENT, "day", "reported", completeness.alias("completeness")
        )
        .filter(F.col("reported") > 0)
        .withColumn("expected_cases", F.try_divide("reported", "completeness"))
    )


def _reporting_delay() -> Column:
    return days_between(NOTIFICATION_DATE, PUBLICATION_DATE).alias("delay")


def _count_events(cases: DataFrame, event_days: dict[str, Column]) -> DataFrame:
    """Count events per department and day, one column per event type, omitting days with none."""
    return (
        cases.select(
            DEPARTMENT, *(day.alias(event) for event, day in event_days.items())
        )
        .unpivot(DEPARTMENT, None, "event", "day")
        .filter(F.col("day").isNotNull())
        .groupBy(DEPARTMENT, "day")
        .agg(
            *(F.count_if(F.col("event") == event).alias(event) for event in event_days)
        )
    )


def _weekly_counts(trusted: DataFrame) -> DataFrame:
    return (
        current_cases(
            trusted,
            MUNICIPALITY_CODE,
            truncate_to_week(NOTIFICATION_DATE).alias("week"),
        )
        .filter(F.col("week").isNotNull())
        .groupBy(MUNICIPALITY_CODE, "week")
        .agg(F.count("*").alias("cases"))
        .withColumn("week_number", F.floor(F.unix_date("week") / 7))
    )
