"""Lag, out-of-order detection and sessionization over each vehicle's reports.

The data is skewed: a shared tag can account for a third of the feed, so no vehicle's history is
sorted in a single partition. Reports are first deduplicated to one per second by an aggregate and
then sorted within time buckets (spans), usually of an hour. Each window partition therefore holds
at most a few thousand rows regardless of traffic. State is propagated across spans using only one
or two summary rows per span.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.aggregates import first_by_arrival, report_count
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import HOUR, period_start, periods_covering
from lanewise.operators.joins import join_lookup, hint_shuffle_join
from lanewise.operators.lateness import first_later_arrival
from lanewise.storage import materialize

LinkPredicate = Callable[[Column, Column], Column]
AggregateFn = Callable[[str], Column]


def one_per_second(reports: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate on ``vid`` and ``time_s``, keeping ``fields`` from the first report to arrive."""
    return reports.groupBy("vid", "time_s").agg(
        *(first_by_arrival(f).alias(f) for f in fields)
    )


def span_time_window(*key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ``span``, ordered by event time."""
    return Window.partitionBy(*key, "span").orderBy("time_s")


def span_arrival_window() -> WindowSpec:
    """Return a window per vehicle and ``span`` in arrival order (time order for in-order rows)."""
    return Window.partitionBy("vid", "span").orderBy("seq", "time_s")


def in_own_span() -> Column:
    """Return a predicate that excludes lookback rows copied from an earlier span."""
    return F.col("time_s") >= F.col("span")


def _with_span(rows: DataFrame, lookback_s: int = 0, span_s: int = HOUR) -> DataFrame:
    """Add ``span`` if it is missing, copying a span's last ``lookback_s`` seconds into the next."""
    if "span" in rows.columns:
        return rows
    if lookback_s == 0:
        return rows.withColumn("span", period_start(span_s))
    spans = periods_covering(span_s, "time_s", as_long("time_s") + lookback_s)
    return rows.withColumn("span", F.explode(spans))


def steps(rows: DataFrame, key: Sequence[str], max_gap_s: int) -> DataFrame:
    """Return rows within ``max_gap_s`` of their key's preceding row, adding it as ``previous``.

    There must be at most one row per key and ``time_s``.
    """
    window = span_time_window(*key)
    # Lag each column separately. A struct inside the lag would be built first, then shuffled and
    # sorted alongside its source columns.
    previous = F.struct(
        *(F.lag(c).over(window).alias(c) for c in rows.drop(*key).columns)
    )
    # Spans of at least 10 * max_gap_s limit the lookback copies to a tenth of the rows.
    return (
        _with_span(rows, max_gap_s, span_s=max(HOUR, 10 * max_gap_s))
        .withColumn("previous", previous)
        .filter(
            in_own_span() & (as_long("time_s") - F.col("previous.time_s") <= max_gap_s)
        )
        .drop("span")
    )


def _summarize_span_arrivals(reports: DataFrame) -> DataFrame:
    """Aggregate by ``vid`` and ``span``; ``overtaken_by`` is the minimum ``seq`` of later spans."""
    spans = _with_span(reports).groupBy("vid", "span")
    totals = spans.agg(
        F.min("seq").alias("seq"), F.max("time_s").alias("end_time"), report_count()
    )
    summaries = totals.withColumn("overtaken_by", first_later_arrival("span", ["vid"]))
    return materialize(summaries.drop("seq"), "spans")


def _deduplicate_oversized_spans(
    reports: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the reports deduplicated to at most 3,600 per span, and the removed duplicates.

    Only hot keys that exceed this limit are aggregated. For other vehicles, aggregating would
    remove very few rows while forcing each task to hold every row that it reads.
    """
    hot_keys = spans.filter(F.col("n_reports") > HOUR).select(
        "vid", F.lit(True).alias("floods")
    )
    if hot_keys.isEmpty():
        return reports, reports.limit(0)
    flagged = join_lookup(reports, hot_keys.distinct(), ["vid"], "left")
    hot_key_reports = materialize(flagged.filter("floods").drop("floods"), "floods")
    deduplicated = one_per_second(
        hot_key_reports, *reports.drop("vid", "time_s").columns
    )
    deduplicated = materialize(deduplicated, "flood-seconds")
    return (
        flagged.filter(F.isnull("floods")).drop("floods").unionByName(deduplicated),
        hot_key_reports.join(hint_shuffle_join(deduplicated), "seq", "anti"),
    )


def with_in_order_flag(
    reports: DataFrame, lookback_s: int = 0, previous: Sequence[str] = ()
) -> DataFrame:
    """Add ``advances``, true if a report is in order: newer than its vehicle's earlier arrivals.

    In-order reports also get ``span``, ``is_latest`` (true for the vehicle's latest report) and,
    for each column in ``previous``, ``previous_<c>`` from the preceding in-order report in that
    span. Each non-empty span includes copies of reports from the preceding ``lookback_s`` seconds.
    """
    spans = _summarize_span_arrivals(reports)
    deduplicated, duplicates = _deduplicate_oversized_spans(reports, spans)

    preceding_rows = span_arrival_window().rowsBetween(Window.unboundedPreceding, -1)
    time = F.col("time_s")
    tiebreaker = F.bitwise_not("seq")
    sort_key = F.struct(time.alias("time"), tiebreaker.alias("earliness"), *previous)
    is_on_time = F.expr("(seq > overtaken_by) IS NOT TRUE")
    in_order = is_on_time & F.expr("(time_s <= newest.time) IS NOT TRUE")
    is_duplicate = time.eqNullSafe(F.col("newest.time")) & (
        tiebreaker == F.col("newest.earliness")
    )
    # A hash join preserves the sort order, so a downstream window with the same spec needs no sort.
    return (
        _with_span(deduplicated, lookback_s)
        .withColumn("newest", F.max(sort_key).over(preceding_rows))
        .join(spans.drop("n_reports").hint("shuffle_hash"), ["vid", "span"])
        .filter(~(is_on_time & is_duplicate))
        .select(
            *_with_span(reports).columns,
            in_order.alias("advances"),
            (in_order & F.isnull("overtaken_by") & (time == F.col("end_time"))).alias(
                "is_latest"
            ),
            *(F.col("newest")[c].alias(f"previous_{c}") for c in previous),
        )
        .unionByName(
            duplicates.withColumn("advances", F.lit(False)), allowMissingColumns=True
        )
    )


def filter_in_order(reports: DataFrame, lookback_s: int = 0) -> DataFrame:
    """Keep the reports that are newer than all earlier arrivals from the same vehicle.

    ``is_latest`` marks each vehicle's latest report. The rows also get ``span``, and each non-empty
    span includes copies of reports from the preceding ``lookback_s`` seconds.
    """
    return with_in_order_flag(reports, lookback_s).filter("advances").drop("advances")


def with_history(
    rows: DataFrame,
    key: Sequence[str],
    previous: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Add lagged values and running sums per key, with unbounded lookback.

    There must be at most one row per key and ``time_s``. Adds ``previous_<c>``, the preceding row's
    value, for each column in ``previous``, and ``earlier_<c>``, the sum over all preceding rows,
    for each column in ``summed``. ``is_latest`` marks each key's last row.
    """
    rows = _with_span(rows)
    span_window = Window.partitionBy(*key).orderBy("span")
    preceding_spans = span_window.rowsBetween(Window.unboundedPreceding, -1)
    summary = F.struct(
        *(
            F.lag(F.max_by(c, "time_s")).over(span_window).alias(f"previous_{c}")
            for c in previous
        ),
        *(F.sum(F.sum(c)).over(preceding_spans).alias(f"earlier_{c}") for c in summed),
        F.lead("span").over(span_window).isNull().alias("is_latest"),
    )
    span_summaries = rows.groupBy(*key, "span").agg(summary.alias("carried"))

    row_window = span_time_window(*key)
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    in_span = F.struct(
        F.lag("time_s").over(row_window).isNull().alias("is_first"),
        F.lead("time_s").over(row_window).isNull().alias("is_latest"),
        *(F.lag(c).over(row_window).alias(f"previous_{c}") for c in previous),
        *(F.sum(c).over(preceding_rows).alias(f"earlier_{c}") for c in summed),
    )
    row_state = F.col("in_span")
    span_state = F.col("carried")
    new_cols = {"is_latest": span_state["is_latest"] & row_state["is_latest"]}
    for name in (f"previous_{c}" for c in previous):
        new_cols[name] = F.when(row_state["is_first"], span_state[name]).otherwise(
            row_state[name]
        )
    for name in (f"earlier_{c}" for c in summed):
        new_cols[name] = F.zeroifnull(span_state[name]) + F.zeroifnull(row_state[name])
    # Join after applying the window so that the rows are sorted only once.
    joined = rows.withColumn("in_span", in_span).join(span_summaries, [*key, "span"])
    return joined.withColumns(new_cols).drop("in_span", "carried")


def has_changed(*columns: str) -> Column:
    """Return whether any column differs from its ``previous_<c>``, using a null-safe comparison."""
    return F.expr(" OR ".join(f"{c} IS DISTINCT FROM previous_{c}" for c in columns))


def sessionize(
    rows: DataFrame,
    key: Sequence[str],
    *,
    max_gap_s: int,
    linked: LinkPredicate | None = None,
    ends: Sequence[str] = (),
    totals: Mapping[str, AggregateFn] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Group each key's rows into maximal sessions and return the sessions that match ``keep``.

    There must be at most one row per key and ``time_s``. A row continues the preceding row's
    session if it follows within ``max_gap_s`` and ``linked(previous, current)`` holds; both
    arguments are structs of the ``ends`` columns.

    A session has the key, ``start_<c>`` and ``end_<c>`` for ``time`` and each of ``ends``, and each
    column of ``totals`` aggregated by its function, such as a sum or a maximum. ``n_reports`` is
    the row count, or the sum of ``n_reports`` if the input already has that column.
    """
    cols, names = ["time_s", *ends], ["time", *ends]
    start_cols = [f"start_{name}" for name in names]
    end_cols = [f"end_{name}" for name in names]
    totals = {"n_reports": F.sum, **(totals or {})}
    keep = F.lit(True) if keep is None else keep
    session_aggs = [
        *(F.min_by(column, "start_time").alias(column) for column in start_cols),
        *(F.max_by(column, "start_time").alias(column) for column in end_cols),
        *(agg_fn(column).alias(column) for column, agg_fn in totals.items()),
    ]

    def build_session_id(
        window: WindowSpec,
        lag_cols: list[str],
        current_cols: list[str],
        can_link: Column,
    ) -> Column:
        """Return a running count of session starts, comparing ``current_cols`` to ``lag_cols``."""
        previous = F.struct(
            *(F.lag(c).over(window).alias(n) for c, n in zip(lag_cols, names))
        )
        current = F.struct(*(F.col(c).alias(n) for c, n in zip(current_cols, names)))
        is_same_session = can_link & (
            as_long(current["time"]) - previous["time"] <= max_gap_s
        )
        if linked is not None:
            is_same_session &= linked(previous, current)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(F.when(is_same_session, 0).otherwise(1)).over(running_window)

    # Treat each row as a single-row session, then merge adjacent sessions within each span.
    span_window = span_time_window(*key)
    initial_cols = {
        name: F.col(column) for name, column in zip(start_cols + end_cols, cols + cols)
    }
    if "n_reports" not in rows.columns:
        initial_cols["n_reports"] = F.lit(1)
    partial_sessions = (
        _with_span(rows)
        .select(
            "*",
            build_session_id(span_window, cols, cols, F.lit(True)).alias("piece"),
            F.lead("time_s").over(span_window).isNull().alias("closes_span"),
        )
        .withColumns(initial_cols)
        .groupBy(*key, "span", "piece")
        .agg(*session_aggs, F.max("closes_span").alias("closes_span"))
    )

    # Only a span's first and last partial sessions can belong to a longer session. They share one
    # window partition per key, while every other session gets its own partition.
    is_first_in_span = F.col("piece") == 1
    at_span_boundary = is_first_in_span | F.col("closes_span")
    merge_window = Window.partitionBy(*key, "timeline").orderBy("start_time")
    return (
        partial_sessions.filter(at_span_boundary | keep)
        .withColumn("timeline", F.when(~at_span_boundary, F.col("start_time")))
        .withColumn(
            "run",
            build_session_id(merge_window, end_cols, start_cols, is_first_in_span),
        )
        .groupBy(*key, "timeline", "run")
        .agg(*session_aggs)
        .filter(keep)
        .drop("timeline", "run")
    )
