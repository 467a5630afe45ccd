"""Run highway telemetry jobs from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.catalog import discover_queries
from lanewise.domain import SpeedZone
from lanewise.plans.incremental import SegmentHoursTable
from lanewise.plans.ingestion import (
    export_reports,
    read_feed_lines,
    run_ingest,
    strict_file_check,
)
from lanewise.plans.reports import (
    ExitLaneVolume,
    SegmentSpeed,
    SpeedingReport,
    WindowReport,
)
from lanewise.plans.speeding import publish_zone_reports
from lanewise.plans.text_reports import run_report
from lanewise.session import get_session
from lanewise.sources.tables import read_table_at
from lanewise.storage import discard_intermediates, require_absent
from lanewise.streaming import first_arrivals, live_tables, vehicle_runs
from lanewise.streaming.ingestion import LiveIngest
from lanewise.streaming.job import Feed, LiveJob
from lanewise.streaming.late_reports import LateReportAccounting
from lanewise.streaming.reports import ClosedHours, LiveReport
from lanewise.streaming.tolls import TollAccounts

_STREAMING_JOBS = {
    "closed-hours": ClosedHours,
    "drop-resent-reports": first_arrivals.DropResentReports,
    "entry-exit-match": live_tables.EntryExitMatch,
    "expressway-visits": live_tables.ExpresswayVisits,
    "last-positions": live_tables.LastPositions,
    "late-report-accounting": LateReportAccounting,
    "rolling-segment-speed": live_tables.RollingSegmentSpeed,
    "speeding-episodes": vehicle_runs.SpeedingEpisodes,
    "stopped-vehicle-alerts": vehicle_runs.StoppedVehicleAlerts,
    "toll-accounts": TollAccounts,
}


def _build_feed(args: Namespace) -> Feed:
    return Feed(get_session(), args.input, args.checkpoint, args.max_files_per_batch)


def _run_streaming_job(job: LiveJob, until: str) -> None:
    if until == "caught-up":
        job.catch_up()
    elif until == "finished":
        job.finish()
    else:
        job.start().awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output)


def _report(
    args: Namespace, report: WindowReport, outputs: dict[str, str | None]
) -> None:
    if args.checkpoint is not None:
        job = LiveReport(
            _build_feed(args), report, outputs, args.quarantine, args.strict
        )
        _run_streaming_job(job, args.until)
        print(f"{job.n_late()} lines dropped as late")
        return
    results = run_report(
        get_session(), report, args.input, outputs, args.quarantine, args.strict
    )
    if not any(outputs.values()):
        for result_df in results.values():
            result_df.show(truncate=60)


def _cmd_exit_lane_volume(args: Namespace) -> None:
    """Count exit-lane reports per hour."""
    _report(args, ExitLaneVolume(), {"volume": args.output})


def _cmd_speeding_report(args: Namespace) -> None:
    """Count and list eastbound speeding in a zone per window."""
    zone = SpeedZone(args.speed_limit, args.start_segment, args.end_segment)
    _report(
        args, SpeedingReport(window_s=args.window, zone=zone), {"speeding": args.output}
    )


def _cmd_segment_speed(args: Namespace) -> None:
    """Compute hourly average speed per vehicle on a segment, and each hour's fastest vehicle."""
    outputs = {"average": args.averages_output, "fastest": args.fastest_output}
    _report(args, SegmentSpeed(segment=args.segment), outputs)


def _cmd_ingest(args: Namespace) -> None:
    """Load text files into a typed table."""
    options = {"quarantine": args.quarantine, "strict": args.strict}
    if args.checkpoint is None:
        run_ingest(
            get_session(), args.input, args.output, follows=args.follows, **options
        )
    elif args.follows is not None:
        raise ValueError(
            "--follows is for single deliveries; a live job counts on by itself"
        )
    else:
        _run_streaming_job(
            LiveIngest(_build_feed(args), args.output, **options), args.until
        )


def _cmd_check_files(args: Namespace) -> None:
    """Report which text files would fail strict validation, and where."""
    _write_or_show(
        strict_file_check(read_feed_lines(get_session(), args.input)), args.output
    )


def _cmd_export(args: Namespace) -> None:
    """Export a typed table as feed lines, partitioned by hour."""
    counts = export_reports(read_table_at(get_session(), args.input), args.output)
    print(
        f"{counts.n_exported} reports exported, {counts.n_left_out} left out for nulls"
    )


def _cmd_zone_reports(args: Namespace) -> None:
    """Write a speeding report for each configured zone from a typed table."""
    reports = read_table_at(get_session(), args.input)
    zones = read_table_at(get_session(), args.zones, "speed_zones")
    publish_zone_reports(reports, zones, args.output, args.unusable_output)


def _cmd_load_delivery(args: Namespace) -> None:
    """Merge a delivery of typed reports into the table of hourly segment aggregates."""
    spark = get_session()
    is_new = SegmentHoursTable(spark, args.output).load(
        read_table_at(spark, args.input)
    )
    print("delivery merged" if is_new else "nothing new in this delivery")


def _cmd_live(args: Namespace) -> None:
    """Run a streaming job on a directory of incoming typed reports."""
    _run_streaming_job(
        _STREAMING_JOBS[args.job](_build_feed(args), args.output), args.until
    )


def _cmd_incident_warnings(args: Namespace) -> None:
    """Stream typed reports from a directory and warn vehicles approaching an incident."""
    incidents = read_table_at(get_session(), args.incidents, "incident_log")
    _run_streaming_job(
        first_arrivals.IncidentWarnings(_build_feed(args), incidents, args.output),
        args.until,
    )


def _query(args: Namespace) -> None:
    """Run one of the listed queries on a data directory."""
    require_absent(get_session(), args.output)
    _write_or_show(
        discover_queries()[args.name](get_session(), args.input), args.output
    )


def _cmd_list(_: Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")


def _add_streaming_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--checkpoint", required=required, help="run live, keeping progress here"
    )
    parser.add_argument("--max-files-per-batch", type=int)
    parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "finished"],
        default="stopped",
        help="keep watching, pause after the files at hand, or take them as the end of the input",
    )


def _add_text_options(parser: ArgumentParser) -> None:
    parser.add_argument("--quarantine", help="Parquet table for rejected lines")
    parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected line"
    )
    _add_streaming_options(parser, required=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="lanewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, handler, required=("--input",), optional=(), int_flags=()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flags in [*required, *optional]:
            subparser.add_argument(
                *flags.split("|"), required=flags in required, metavar="PATH"
            )
        for flags in int_flags:
            subparser.add_argument(
                *flags.split("|"), required=True, type=int, metavar="N"
            )
        return subparser

    output_flags = ["--output"]
    io_flags = ["--input", "--output"]
    speed_flags = ["--averages-output|--output1", "--fastest-output|--output2"]
    zone_flags = [
        "--window|--time",
        "--speed-limit|--speed",
        "--start-segment|--startSegment",
        "--end-segment|--endSegment",
    ]
    for text_parser in (
        add_command("exit-lane-volume", _cmd_exit_lane_volume, optional=output_flags),
        add_command(
            "speeding-report",
            _cmd_speeding_report,
            optional=output_flags,
            int_flags=zone_flags,
        ),
        add_command(
            "segment-speed",
            _cmd_segment_speed,
            optional=speed_flags,
            int_flags=["--segment"],
        ),
        add_command("ingest", _cmd_ingest, io_flags, ["--follows"]),
    ):
        _add_text_options(text_parser)
    add_command("check-files", _cmd_check_files, optional=output_flags)
    add_command("export", _cmd_export, io_flags)
    add_command(
        "zone-reports", _cmd_zone_reports, [*io_flags, "--zones"], ["--unusable-output"]
    )
    add_command("load-delivery", _cmd_load_delivery, io_flags)

    live_parser = add_command("live", _cmd_live, optional=output_flags)
    live_parser.add_argument("job", choices=_STREAMING_JOBS)
    warnings_parser = add_command(
        "incident-warnings",
        _cmd_incident_warnings,
        ["--input", "--incidents"],
        output_flags,
    )
    for streaming_parser in (live_parser, warnings_parser):
        _add_streaming_options(streaming_parser, required=True)

    query_parser = add_command("query", _query, optional=output_flags)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    add_command("list", _cmd_list, required=())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error message on invalid input or options."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"lanewise: {error}") from error
    if spark := SparkSession.getActiveSession():
        discard_intermediates(spark)
