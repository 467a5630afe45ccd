"""Congestion tolls: entering a segment costs one cent per mph of recent average speed below 40."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CONGESTION_SPEED_THRESHOLD, SEGMENT_KEYS
from lanewise.functions.aggregates import report_count
from lanewise.functions.arithmetic import truncating_div
from lanewise.functions.clock import FIVE_MINUTES, MINUTE, day_start, period_start
from lanewise.functions.predicates import is_valid_speed, all_not_null
from lanewise.operators.joins import join_lookup
from lanewise.operators.sequences import has_changed, one_per_second, with_history
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

# Lookback window, in seconds, used to compute each minute's toll.
PRICING_PERIOD_S = FIVE_MINUTES


def is_tollable() -> Column:
    """Check that a report has the valid speed and non-null keys needed for pricing and billing."""
    return is_valid_speed() & all_not_null("vid", *SEGMENT_KEYS)


def minute_start() -> Column:
    """Return the start of the report's minute as a column named ``minute``."""
    return period_start(MINUTE).alias("minute")


def aggregate_minute_traffic(reports: DataFrame) -> DataFrame:
    """Count reports and sum their speeds per segment and ``minute``."""
    return reports.groupBy(*SEGMENT_KEYS, minute_start()).agg(
        report_count(), F.sum("spd").alias("speed_sum")
    )


def toll_prices(traffic: DataFrame) -> DataFrame:
    """Compute positive tolls per segment and minute from :func:`aggregate_minute_traffic`."""
    lookback = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy("minute")
        .rangeBetween(-PRICING_PERIOD_S, -1)
    )
    avg_speed = truncating_div(
        F.sum("speed_sum").over(lookback), F.sum("n_reports").over(lookback)
    )
    prices = traffic.select(
        *SEGMENT_KEYS, "minute", (CONGESTION_SPEED_THRESHOLD - avg_speed).alias("toll")
    )
    return prices.filter(F.col("toll") > 0)


def congestion_toll_bills(reports: DataFrame) -> DataFrame:
    """Compute each vehicle's daily tolls for the segments it entered, with a running balance."""
    deduped = materialize(
        one_per_second(reports.filter(is_tollable()), "spd", *SEGMENT_KEYS),
        "toll-reports",
    )
    prices = materialize(toll_prices(aggregate_minute_traffic(deduped)), "toll-prices")
    crossings = with_history(deduped, ["vid"], previous=SEGMENT_KEYS).filter(
        has_changed(*SEGMENT_KEYS)
    )
    balance_window = Window.partitionBy("vid").orderBy("day_start")
    return (
        join_lookup(
            crossings.select("*", minute_start()),
            prices,
            [*SEGMENT_KEYS, "minute"],
            "left",
        )
        .groupBy("vid", day_start())
        .agg(
            F.count("*").alias("n_crossings"),
            F.count("toll").alias("n_tolled"),
            F.zeroifnull(F.sum("toll")).alias("toll_cents"),
        )
        .withColumn("balance_cents", F.sum("toll_cents").over(balance_window))
    )


def congestion_toll_bills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily toll bills and running balances."""
    return congestion_toll_bills(read_reports(spark, data_dir))
