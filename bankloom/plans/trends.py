"""Each reporter's raw complaint lines over time.

A reporter is an institution, known by its id, or a group, known by its name. Lines without one, or
without a well-formed quarter, are left out. Windows run only after lines have been reduced to one
row per reporter and quarter, so the busiest reporter's window is no larger than any other's.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankloom.functions import reports
from bankloom.functions.reports import split_period
from bankloom.operators.aggregates import count_by_key, last_per_key

REPORTER_COLUMNS = ("tipo", "reporter_key")


def filter_lines_with_reporter_and_period(complaints: DataFrame) -> DataFrame:
    """Keep the lines that have both, and add `reporter_key` and `period`."""
    return complaints.filter(
        reports.has_valid_period() & reports.has_entity_key()
    ).withColumns(
        {
            "reporter_key": reports.reporter_key(),
            "period": reports.parse_report_period(),
        }
    )


def compute_quarterly_totals(complaints: DataFrame) -> DataFrame:
    """Return the `total` of complaints per reporter and `period`; null if none is readable."""
    lines = filter_lines_with_reporter_and_period(complaints)
    return lines.groupBy(*REPORTER_COLUMNS, "period").agg(
        F.sum(reports.complaint_count()).alias("total")
    )


def get_latest_reports(complaints: DataFrame) -> DataFrame:
    """Keep the line received last per reporter and quarter, and count those that it supersedes."""
    key = [*REPORTER_COLUMNS, "period"]
    order = ["received_at", "line_id"]
    figures = ["indice", "qtd_total"]
    lines = filter_lines_with_reporter_and_period(complaints).select(
        *key, *order, *figures
    )
    superseded = (F.col("lines") - 1).alias("superseded")
    latest = last_per_key(lines, key, order, count_as="lines")
    return latest.select(
        *REPORTER_COLUMNS, *split_period(), "line_id", *figures, superseded
    )


def compute_quarterly_trend(complaints: DataFrame) -> DataFrame:
    """Set each quarter's total against the calendar quarter before, and sum the trailing year."""
    previous = F.sum("total").over(_reporter_period_window().rangeBetween(-1, -1))
    trailing = F.sum("total").over(_reporter_period_window().rangeBetween(-3, 0))
    return compute_quarterly_totals(complaints).select(
        *REPORTER_COLUMNS,
        *split_period(),
        "total",
        previous.alias("previous_total"),
        (F.col("total") - previous).alias("difference"),
        trailing.alias("trailing_total"),
    )


def find_reporting_gaps(complaints: DataFrame) -> DataFrame:
    """Find where a reporter skipped quarters between two reports.

    Only quarters that someone reported count as `missed`.
    """
    reported = (
        filter_lines_with_reporter_and_period(complaints)
        .select(*REPORTER_COLUMNS, "period")
        .distinct()
    )
    # Counting reporters keeps `reported` whole in this branch, so both share one scan and shuffle.
    periods = count_by_key(reported, ["period"], "reporters").filter(
        F.col("reporters") > 0
    )
    # Years have four digits, so there are at most 40,000 periods.
    in_order = periods.agg(F.sort_array(F.collect_list("period")).alias("periods"))
    published = F.broadcast(
        in_order.select(F.posexplode("periods").alias("issue", "period"))
    )
    return (
        reported.join(published, "period", "left")
        .withColumn("next_period", F.lead("period").over(_reporter_period_window()))
        .withColumn(
            "missed",
            F.lead("issue").over(_reporter_period_window()) - F.col("issue") - 1,
        )
        .filter(F.col("missed") > 0)
        .select(
            *REPORTER_COLUMNS,
            *split_period("period", "last_"),
            *split_period("next_period", "next_"),
            "missed",
        )
    )


def pivot_quarterly_totals(complaints: DataFrame) -> DataFrame:
    """Return one row per reporter and year, with a total per quarter and for the year."""
    lines = filter_lines_with_reporter_and_period(complaints).select(
        *REPORTER_COLUMNS, *split_period(), reports.complaint_count().alias("total")
    )
    quarters = [
        F.sum(F.when(F.col("qtr") == quarter, F.col("total"))).alias(f"q{quarter}")
        for quarter in (1, 2, 3, 4)
    ]
    return lines.groupBy(*REPORTER_COLUMNS, "yr").agg(
        *quarters, F.sum("total").alias("year_total")
    )


def _reporter_period_window() -> WindowSpec:
    return Window.partitionBy(*REPORTER_COLUMNS).orderBy("period")
