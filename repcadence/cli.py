"""The command line: ``python -m repcadence <command> --help``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from repcadence import commands
from repcadence.catalogue import AUDITS, QUERIES, REPORTS
from repcadence.functions.periods import DateRange
from repcadence.learning.scoring import PREDICTORS
from repcadence.measures.library import NAMED_MEASURES


def _output_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--output", help="write the result to this new Parquet folder")
    options.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
    return options


def _warehouse_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    options.add_argument(
        "--catalog", metavar="PREFIX", help="also register tables for SQL users"
    )
    options.add_argument(
        "--settings", dest="settings_file", type=Path, help="a JSON settings file"
    )
    origin = options.add_mutually_exclusive_group()
    origin.add_argument(
        "--sources", help="Parquet source tables; by default the warehouse's own"
    )
    origin.add_argument("--csv", help="CSV source tables")
    return options


def _feed_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--quote-changes", metavar="PATH", help="a Parquet change log")
    options.add_argument(
        "--order-lines", metavar="PATH", help="Parquet lines of order files"
    )
    return options


def _condition(text: str) -> tuple[str, str]:
    attribute, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected ATTRIBUTE=VALUE, not {text!r}")
    return attribute, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="repcadence", description="Sales analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output = _output_options()
    warehouse = _warehouse_options()
    feeds = _feed_options()

    def add(run: Callable[..., object], *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = subparsers.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.set_defaults(run=run)
        return command

    add(commands.queries)

    query = add(commands.query, output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder")

    build = add(commands.build, warehouse, output)
    build.add_argument("folder")

    add(commands.create, warehouse, output)

    load = add(commands.load, warehouse, output)
    load.add_argument("--enforce", action="store_true", help="quarantine bad rows")
    load.add_argument(
        "--entry-times", action="store_true", help="keep booked lines' entered_at"
    )

    audit = add(commands.audit, warehouse, output)
    audit.add_argument("name", choices=AUDITS)

    refresh = add(commands.refresh, warehouse)
    refresh.add_argument(
        "--run-id", help="repeat a stopped run's id to skip its finished stages"
    )
    refresh.add_argument(
        "--entered-before", type=datetime.fromisoformat, help="see fold-bookings"
    )
    refresh.add_argument(
        "--weekly", action="store_true", help="also rebuild the weekly fact"
    )

    add(commands.reconcile, warehouse, output)
    add(commands.retier, warehouse)
    add(commands.update_roster, warehouse, output)

    fold = add(commands.fold_bookings, warehouse, output)
    fold.add_argument(
        "--entered-before", type=datetime.fromisoformat, help="leave later lines"
    )

    roll_forward = add(commands.roll_forward, warehouse, output)
    roll_forward.add_argument("end", type=date.fromisoformat, help="the new last day")

    add(commands.correct, warehouse, feeds)

    close = add(commands.close_month, warehouse, feeds, output)
    close.add_argument("end", type=date.fromisoformat, help="the new last day")
    close.add_argument("--new-quotes", metavar="PATH", help="Parquet quotes to take in")
    close.add_argument(
        "--new-lines", metavar="PATH", help="Parquet booked lines to take in"
    )

    report = add(commands.report, warehouse, output)
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--login", help="keep only the branches granted to this login")

    publish = add(commands.publish, warehouse)
    publish.add_argument("--login", help="renew only this login's reports")

    star = add(commands.publish_star, warehouse, output)
    star.add_argument("destination", help="the root folder of the published star")
    star.add_argument(
        "--holidays", metavar="PATH", help="Parquet holidays for its calendar"
    )

    measure = add(commands.measure, warehouse, output)
    measure.add_argument("names", nargs="+", choices=NAMED_MEASURES)
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument(
        "--where", nargs="+", default=[], type=_condition, metavar="NAME=VALUE"
    )
    measure.add_argument("--dates", type=DateRange.parse, metavar="START..END")
    measure.add_argument("--login", help="keep only the branches granted to this login")

    train = add(commands.train, warehouse, output)
    train.add_argument("model", choices=commands.MODELS)
    train.add_argument(
        "--held-out-from", type=date.fromisoformat, help="default: last 3 months"
    )

    score = add(commands.score, warehouse, output)
    score.add_argument("model", choices=PREDICTORS)
    score.add_argument("dates", type=DateRange.parse, metavar="START..END")

    stream = add(commands.stream, warehouse)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("landing")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )

    add(commands.status, warehouse)
    add(commands.superseded, warehouse)

    compact = add(commands.compact, warehouse)
    compact.add_argument("table", metavar="NAMESPACE.NAME")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("repcadence").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments, commands.Options())
    result = options.run(options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
