"""Command-line interface. Job names and parameters are validated before Spark starts."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from cuadre.jobs import JOBS, STREAMS
from cuadre.parameters import (
    ParameterError,
    read_date,
    parse_job_arguments,
    require,
    get_job_parameters,
)
from cuadre.plans.report_run import REPORTS, get_reports_by_name, run_reports
from cuadre.session import build_session
from cuadre.sources.inputs import DataFolder, Inputs, SchemaError
from cuadre.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ParameterError, SchemaError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _list(options: argparse.Namespace) -> None:
    for heading, jobs in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(f"{heading}:")
        for name, job in jobs.items():
            defaults = [f"{p.name}={p.default}" for p in get_job_parameters(job)]
            print(" ", name, *defaults)
            print("     ", inspect.getdoc(job).splitlines()[0])


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    kwargs_by_job = parse_job_arguments(
        [job], dict(options.set), _run_date(options), options.output
    )
    data_dir = _data_folder(options)
    spark = build_session(options.job)
    Inputs(spark, data_dir).verify()
    result_df = job(spark, data_dir, **kwargs_by_job[job])
    if options.save_as:
        result_df = (
            Warehouse(spark, options.output).table(options.save_as).publish(result_df)
        )
    result_df.show(options.show, truncate=False)


def _run_reports(options: argparse.Namespace) -> None:
    names = options.names or list(REPORTS)
    parameters = dict(options.set)
    parse_job_arguments(
        get_reports_by_name(names), parameters, _run_date(options), options.output
    )
    data_dir = _data_folder(options)
    log_df = run_reports(
        build_session("reports"),
        data_dir,
        names,
        parameters,
        run_date=_run_date(options),
        output_dir=options.output,
    )
    log_df.orderBy("report").show(len(names), truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    stream_cls = STREAMS[options.stream]
    kwargs_by_job = parse_job_arguments(
        [stream_cls], {}, _run_date(options), options.output
    )
    # A stream can run past its start date, so only pass the run date if it was set explicitly.
    stream_kwargs = kwargs_by_job[stream_cls] if options.run_date else {}
    data_dir = _data_folder(options)
    spark = build_session(options.stream)
    inputs = Inputs(spark, data_dir)
    inputs.verify()
    job = stream_cls(inputs, Warehouse(spark, options.output), **stream_kwargs)
    job.start(options.inbox, every=options.every).awaitTermination()
    job.result().show(options.show, truncate=False)


def _view(options: argparse.Namespace) -> None:
    as_of_date = read_date(options.on) if options.on else None
    spark = build_session(options.view)
    views = Warehouse(spark, options.output).views
    names = views.restore()
    require(
        options.view in names, f"unknown view {options.view!r}; choose from {names}"
    )
    if options.drop:
        views.drop(options.view)
    else:
        views.read(options.view, as_of_date).show(options.show, truncate=False)


def _run_date(options: argparse.Namespace) -> date | str:
    return options.run_date or date.today()


def _data_folder(options: argparse.Namespace) -> DataFolder:
    path_overrides = {name: f"{options.output}/{table}" for name, table in options.bind}
    return DataFolder(options.data, **path_overrides)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder of the input tables")
    io_parser.add_argument(
        "--output", required=True, help="folder in which tables are stored"
    )
    io_parser.add_argument("--run-date", help="like 2025-07-15; default today")
    io_parser.add_argument(
        "--bind",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="INPUT=TABLE",
        help="read a table stored in the output folder in place of an input; may be repeated",
    )

    params_parser = argparse.ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter; may be repeated",
    )

    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="cuadre", description="Back-office jobs for Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    list_parser = subparsers.add_parser(
        "list", help="describe the jobs and their parameters"
    )
    list_parser.set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser, params_parser, display_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="also store the returned rows by this name"
    )
    run_parser.set_defaults(command=_run)

    reports_parser = subparsers.add_parser(
        "reports", parents=[io_parser, params_parser], help="store many reports"
    )
    reports_parser.add_argument(
        "names", nargs="*", metavar="REPORT", help="default: all regular reports"
    )
    reports_parser.set_defaults(command=_run_reports)

    stream_parser = subparsers.add_parser(
        "stream", parents=[io_parser, display_parser], help="run one stream"
    )
    stream_parser.add_argument("stream", choices=STREAMS, metavar="STREAM")
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.set_defaults(command=_run_stream)

    view_parser = subparsers.add_parser(
        "view", parents=[display_parser], help="read a view that a job has published"
    )
    view_parser.add_argument("view", metavar="VIEW")
    view_parser.add_argument(
        "--output", required=True, help="folder in which the view was published"
    )
    view_parser.add_argument(
        "--on", metavar="DAY", help="read it as of this day; default today"
    )
    view_parser.add_argument(
        "--drop", action="store_true", help="withdraw the view and free its aliases"
    )
    view_parser.set_defaults(command=_view)
    return parser
