"""Streaming congestion tolling: quotes, waivers, charges and balances.

* A vehicle that enters a segment is immediately quoted one cent for every mph that the segment's
  average speed was below 40 in the five minutes before the current minute.
* The quote is waived if there is an accident in that segment or up to four ahead: two vehicles
  stopped at the same location, each in four distinct seconds of those five minutes.
* The quote is charged when the vehicle leaves, for another segment or by the exit ramp.
* A quote is never revised, so it is based on exactly the reports that arrived before it, including
  late and duplicate ones. Batch boundaries do not affect it.
* A report does not update its vehicle's location if the vehicle has already reported the same or a
  later event time. It still counts as traffic, and is logged. Event time is tracked per vehicle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CONGESTION_SPEED_THRESHOLD, EXIT_LANE, SEGMENT_KEYS
from lanewise.functions.aggregates import report_count
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import MINUTE, periods_covering
from lanewise.functions.predicates import on_travel_lane, all_not_null
from lanewise.functions.road import direction_sign
from lanewise.operators.joins import join_lookup, hint_shuffle_join
from lanewise.operators.ranking import top_per_group
from lanewise.operators.sequences import has_changed, with_in_order_flag, with_history
from lanewise.plans.safety import STOP_REPORTS
from lanewise.plans.tolls import PRICING_PERIOD_S, minute_start, is_tollable
from lanewise.sinks.batches import AppendLog, ChangeLog
from lanewise.sources.tables import SCHEMAS, column_names, read_reports
from lanewise.storage import materialize
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.memory import VehicleStateStore
from lanewise.streaming.replay import replay

WAIVER_REACH = 4

# Maximum number of congested (segment, minute) rows to broadcast. Above it, use a shuffle join.
_MAX_SLOW_MINUTES = 500_000

_SEGMENT_MINUTE_KEY = [*SEGMENT_KEYS, "minute"]
_LOCATION_COLUMNS = [*SEGMENT_KEYS, "is_exit"]
_AMOUNT_COLUMNS = ["quote_cents", "balance_cents"]
_LOCATION_SCHEMA = "time_s int, xway int, dir int, seg int, is_exit boolean"
_ACCOUNT_SCHEMA = (
    f"seq bigint, {_LOCATION_SCHEMA}, quote_cents bigint, balance_cents bigint"
)
_LEDGER_SCHEMA = (
    f"vid bigint, {_LOCATION_SCHEMA}, quote_cents bigint, waived_cents bigint, charge_cents bigint, "
    "balance_cents bigint"
)
_TRAFFIC_SCHEMA = (
    "xway int, dir int, seg int, minute bigint, n_reports bigint, speed_sum bigint"
)


def _explode_priced_minutes(time: str) -> Column:
    start = as_long(time)
    return F.explode(periods_covering(MINUTE, start + MINUTE, start + PRICING_PERIOD_S))


def _is_stopped() -> Column:
    return (F.col("spd") == 0) & on_travel_lane() & all_not_null("pos")


def find_accident_waivers(stopped_reports: DataFrame) -> DataFrame:
    """Return each segment and ``minute`` with a waiver, and its triggering seq as ``known_at``."""
    location_key = [*SEGMENT_KEYS, "lane", "pos"]
    deduped = stopped_reports.groupBy(*location_key, "vid", "time_s").agg(
        F.min("seq").alias("seq")
    )
    stopped_vehicles = (
        deduped.withColumn("minute", _explode_priced_minutes("time_s"))
        .groupBy(*location_key, "minute", "vid")
        .agg(F.get(F.sort_array(F.collect_list("seq")), STOP_REPORTS - 1).alias("seq"))
        .filter(all_not_null("seq"))
    )
    return (
        top_per_group(stopped_vehicles, [*location_key, "minute"], ["seq"], 2)
        .filter(F.col("place") == 2)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(WAIVER_REACH))))
        .withColumn("seg", F.try_subtract("seg", F.col("ahead") * direction_sign()))
        .groupBy(*SEGMENT_KEYS, "minute")
        .agg(F.min("seq").alias("known_at"))
    )


def _first_quote_arrival(*place: str) -> Column:
    """Return, per ``minute``, the earliest ``seq`` in the later minutes whose tolls it affects."""
    priced_window = (
        Window.partitionBy(*place).orderBy("minute").rangeBetween(1, PRICING_PERIOD_S)
    )
    return F.min(F.min("seq")).over(priced_window).alias("asked_at")


def get_traffic_and_late_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the traffic totals per segment and minute, and the late reports included in them.

    A report is late if it arrived after a report from a minute whose toll it affects, so a quote
    may have been issued without it.
    """
    speeds = reports.select(*SEGMENT_KEYS, minute_start(), "seq", "spd")
    speed_sum = F.sum("spd").alias("speed_sum")
    first_seq = F.min("seq").alias("seq")
    totals = speeds.groupBy(*_SEGMENT_MINUTE_KEY).agg(
        report_count(), speed_sum, first_seq, _first_quote_arrival(*SEGMENT_KEYS)
    )
    totals = materialize(totals, "minutes")

    # Nearly all reports are on time for every segment, so filter them out before the shuffle join.
    is_late = F.col("seq") > F.col("asked_at")
    cutoffs = totals.groupBy("minute").agg(F.min("asked_at").alias("asked_at"))
    candidates = join_lookup(
        speeds, materialize(cutoffs, "deadlines"), ["minute"]
    ).filter(is_late)
    joined = candidates.drop("asked_at").join(
        hint_shuffle_join(totals.select(*_SEGMENT_MINUTE_KEY, "asked_at")),
        _SEGMENT_MINUTE_KEY,
    )
    late_reports = materialize(joined.filter(is_late).drop("asked_at"), "stragglers")
    return totals.drop("seq", "asked_at"), late_reports


def slow_minutes(traffic: DataFrame, late_reports: DataFrame) -> DataFrame:
    """Return each segment and ``minute`` that may have a toll, with its pricing window's totals.

    A toll is possible only if the average speed is below the congestion threshold once late
    reports above that threshold are excluded.
    """
    excess_speeds = late_reports.select(
        *_SEGMENT_MINUTE_KEY, (F.col("spd") - CONGESTION_SPEED_THRESHOLD).alias("lift")
    )
    combined = traffic.unionByName(
        excess_speeds.filter(F.col("lift") > 0), allowMissingColumns=True
    )
    lookback = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy("minute")
        .rangeBetween(-PRICING_PERIOD_S, -1)
    )
    totals = (
        F.sum(F.sum(c)).over(lookback).alias(c)
        for c in ("n_reports", "speed_sum", "lift")
    )
    return (
        combined.groupBy(*_SEGMENT_MINUTE_KEY)
        .agg(*totals)
        .filter(
            F.col("speed_sum") - F.zeroifnull("lift")
            < CONGESTION_SPEED_THRESHOLD * F.col("n_reports")
        )
        .drop("lift")
    )


def quote_tolls(
    transitions: DataFrame,
    traffic: DataFrame,
    late_reports: DataFrame,
    waivers: DataFrame,
) -> DataFrame:
    """Compute each segment entry's toll, split into ``quote_cents`` and ``waived_cents``.

    A quote uses all of ``traffic`` except the ``late_reports`` that arrive after it. Only entries
    in congested minutes need to be ordered against those reports; all others are toll-free.
    """
    transitions = transitions.withColumns(
        {"quote_cents": as_long(0), "waived_cents": as_long(0)}
    )
    congested = materialize(slow_minutes(traffic, late_reports), "slow-minutes")
    enriched = join_lookup(
        transitions.select("*", minute_start()),
        congested,
        _SEGMENT_MINUTE_KEY,
        "left",
        _MAX_SLOW_MINUTES,
    )
    may_have_toll = ~F.col("is_exit") & all_not_null("n_reports")
    late_by_minute = late_reports.withColumn(
        "minute", _explode_priced_minutes("minute")
    )
    late_by_minute = join_lookup(
        late_by_minute,
        congested.select(*_SEGMENT_MINUTE_KEY),
        _SEGMENT_MINUTE_KEY,
        "inner",
        _MAX_SLOW_MINUTES,
    )

    descending_window = Window.partitionBy(*_SEGMENT_MINUTE_KEY).orderBy(
        F.desc("seq"), "spd"
    )
    later_arrivals = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    count_at_quote = F.col("n_reports") - F.count("spd").over(later_arrivals)
    speed_sum_at_quote = F.col("speed_sum") - F.zeroifnull(
        F.sum("spd").over(later_arrivals)
    )
    avg_speed = F.when(F.col("n_reports") > 0, truncating_div("speed_sum", "n_reports"))
    waived_cents = F.when(F.col("known_at") < F.col("seq"), F.col("toll")).otherwise(0)
    quotes = (
        enriched.filter(may_have_toll)
        .unionByName(late_by_minute, allowMissingColumns=True)
        .withColumns({"n_reports": count_at_quote, "speed_sum": speed_sum_at_quote})
        .filter(all_not_null("vid"))
        .withColumn(
            "toll", F.greatest(CONGESTION_SPEED_THRESHOLD - avg_speed, F.lit(0))
        )
        .join(hint_shuffle_join(waivers), _SEGMENT_MINUTE_KEY, "left")
        .withColumns(
            {"quote_cents": F.col("toll") - waived_cents, "waived_cents": waived_cents}
        )
        .select(*transitions.columns)
    )
    return materialize(quotes, "quotes").union(
        enriched.filter(~may_have_toll).select(*transitions.columns)
    )


def _is_transition() -> Column:
    """Check whether a row is a new report (not account state) that enters a segment or exits."""
    takes_exit = F.col("is_exit") & ~F.col("previous_is_exit")
    enters_segment = ~F.col("is_exit") & has_changed(*_LOCATION_COLUMNS)
    return F.col("is_new") & (enters_segment | takes_exit)


def drop_unchanged_locations(rows: DataFrame) -> DataFrame:
    """Flag report and account rows, and drop the in-order ones that are not transitions.

    The first row of each span and each vehicle's latest row are always kept.
    """
    return (
        with_in_order_flag(rows, previous=_LOCATION_COLUMNS)
        .withColumns(
            {"is_move": _is_transition(), "opens_span": F.isnull("previous_is_exit")}
        )
        .filter("NOT advances OR is_move OR opens_span OR is_latest")
        .drop(*(f"previous_{c}" for c in _LOCATION_COLUMNS))
    )


def moves(in_order: DataFrame) -> DataFrame:
    """Return the in-order rows that enter a segment or take an exit.

    The first row of each span still has to be compared with the last row of the previous span.
    """
    fields = ["seq", *column_names(_LOCATION_SCHEMA), "is_new"]
    span_window = Window.partitionBy("vid").orderBy("span")
    span_starts = in_order.groupBy("vid", "span").agg(
        *(F.min(F.when(F.col("opens_span"), F.col(c))).alias(c) for c in fields),
        *(
            F.lag(F.max_by(c, "time_s")).over(span_window).alias(f"previous_{c}")
            for c in _LOCATION_COLUMNS
        ),
    )
    boundary_transitions = materialize(
        span_starts.filter(_is_transition()).select("vid", *fields), "moves"
    )
    return (
        in_order.filter("is_move AND NOT opens_span")
        .select("vid", *fields)
        .union(boundary_transitions)
    )


def post_charges(priced_transitions: DataFrame) -> DataFrame:
    """Charge the vehicle's previous quote at each transition and compute the running balance."""
    # Only account rows carry an opening balance; the column is null in all other rows.
    opening_balance = F.zeroifnull("balance_cents")
    amounts_owed = priced_transitions.withColumn(
        "owed", opening_balance + F.col("quote_cents")
    )
    entries = with_history(
        amounts_owed, ["vid"], previous=["quote_cents"], summed=["owed"]
    )
    return entries.filter("is_new").select(
        *priced_transitions.drop("balance_cents").columns,
        F.zeroifnull("previous_quote_cents").alias("charge_cents"),
        F.col("earlier_owed").alias("balance_cents"),
    )


def _get_closing_balances(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each vehicle's pending quote and balance after its last transition."""
    latest = (F.max_by(name, "time_s").alias(name) for name in _AMOUNT_COLUMNS)
    return (
        accounts.unionByName(entries, allowMissingColumns=True)
        .groupBy("vid")
        .agg(*latest)
    )


def _aggregate_minute_totals(traffic: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_reports", "speed_sum"))
    return (
        traffic.groupBy(*SEGMENT_KEYS, "minute")
        .agg(*totals)
        .sortWithinPartitions("minute")
    )


class TollAccounts(MicroBatchJob):
    """Appends a row to the ``ledger`` whenever a vehicle enters a segment or takes an exit.

    ``ignored`` logs the reports that were no newer than their vehicle's latest report.
    """

    def __init__(self, feed: Feed, output: str | None = None):
        spark, folder = feed.spark, feed.folder
        self.ledger = AppendLog(spark, output or folder("ledger"), _LEDGER_SCHEMA)
        self.ignored = AppendLog(
            spark, folder("ignored"), "seq bigint, vid bigint, time_s int"
        )
        self._accounts = VehicleStateStore(feed, "accounts", _ACCOUNT_SCHEMA)
        self._traffic = ChangeLog(
            spark, folder("traffic"), _TRAFFIC_SCHEMA, _aggregate_minute_totals
        )
        self._standing = ChangeLog(
            spark,
            folder("standing"),
            SCHEMAS["position_reports"],
            lambda reports: reports.sortWithinPartitions("time_s"),
        )
        super().__init__(feed, self.ledger.path)

    def source(self, files: MicroBatchFiles) -> DataFrame:
        return files.reports().filter(is_tollable())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_exit = F.col("lane").eqNullSafe(EXIT_LANE).alias("is_exit")
        reports = batch.select(
            "vid", "seq", "time_s", *SEGMENT_KEYS, is_exit, F.lit(True).alias("is_new")
        )
        accounts = self._accounts.recall(batch_id, batch).withColumn(
            "is_new", F.lit(False)
        )
        flagged = materialize(
            drop_unchanged_locations(
                reports.unionByName(accounts.drop(*_AMOUNT_COLUMNS))
            ),
            "steps",
        )
        in_order = flagged.filter("advances")

        minute_totals, late_reports = get_traffic_and_late_reports(batch)
        self._traffic.append(minute_totals.sortWithinPartitions("minute"), batch_id)
        self._standing.append(batch.filter(_is_stopped()), batch_id)
        traffic, waivers = self._road_conditions(minute_totals, batch_id)
        quotes = quote_tolls(moves(in_order), traffic, late_reports, waivers)

        self.ledger.append(
            post_charges(quotes.unionByName(accounts, allowMissingColumns=True)),
            batch_id,
        )
        self.ignored.append(flagged.filter("is_new AND NOT advances"), batch_id)
        balances = hint_shuffle_join(
            _get_closing_balances(accounts, self.ledger.added_by(batch_id))
        )
        latest_locations = in_order.filter("is_latest")
        self._accounts.remember(
            latest_locations.join(balances, "vid", "left").fillna(0), batch_id
        )

    def result(self) -> DataFrame:
        """Summarize each vehicle's account; ``pending_cents`` is quoted but not yet charged."""
        by_vehicle = self.ledger.read().groupBy("vid")
        accounts = by_vehicle.agg(
            F.count_if(~F.col("is_exit")).alias("n_quotes"),
            F.count_if(F.col("charge_cents") > 0).alias("n_charges"),
            F.sum("waived_cents").alias("waived_cents"),
            F.max_by("quote_cents", "time_s").alias("pending_cents"),
            F.max_by("balance_cents", "time_s").alias("balance_cents"),
        )
        ignored_counts = (
            self.ignored.read().groupBy("vid").agg(F.count("*").alias("n_ignored"))
        )
        return accounts.join(ignored_counts, "vid", "left").fillna({"n_ignored": 0})

    def _road_conditions(
        self, totals: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the traffic and waivers needed to price a batch, from it and earlier batches."""
        period = totals.agg(F.min("minute") - PRICING_PERIOD_S, F.max("minute")).first()
        traffic = self._traffic.before(batch_id + 1).filter(
            F.col("minute").between(*period)
        )
        stopped_reports = self._standing.before(batch_id + 1).filter(
            F.col("time_s").between(*period)
        )
        return traffic, find_accident_waivers(stopped_reports)


def stream_toll_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return every vehicle's final toll account."""
    return replay(read_reports(spark, data_dir), TollAccounts).result()
