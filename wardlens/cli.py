"""Hospital capacity and demand analytics on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from wardlens.models.profiles import PROFILE_KMEANS_CONFIG
from wardlens.operators.labels import UnknownName
from wardlens.operators.requests import Request, run_request
from wardlens.plans import (
    admissions,
    checks,
    deployment,
    exploration,
    extraction,
    facilities,
    modelling,
    publishing,
    refresh,
    reports,
    serving,
    star_schema,
)
from wardlens.rules import STATE_CODE
from wardlens.runtime import create_local_relation
from wardlens.session import build_session
from wardlens.sources.tables import SCHEMAS, read_table
from wardlens.streaming import jobs as streams
from wardlens.warehouse import Warehouse

QUERY_MODULES = (
    refresh,
    extraction,
    facilities,
    star_schema,
    admissions,
    reports,
    modelling,
    exploration,
    serving,
    publishing,
    deployment,
    checks,
    streams,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `QUERY_MODULES` that require only `spark` and `data_dir`."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    return options.command(options)


def _list(options: argparse.Namespace) -> int:
    queries = available_queries().items()
    print(
        "\n".join(
            f"{name:32}{query.__doc__.splitlines()[0]}" for name, query in queries
        )
    )
    return 0


def _run(options: argparse.Namespace) -> int:
    query = available_queries()[options.name]
    if options.output and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no tables; use --save to keep its result"
        )
    query_kwargs = {"output_dir": options.output} if options.output else {}
    result_df = query(build_session(options.master), options.data, **query_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)
    return _exit_code(result_df)


def _tabulate(options: argparse.Namespace) -> int:
    filters = {name: values for name, *values in options.only}
    request = Request(
        options.rows,
        options.columns,
        options.measure,
        options.months or options.last,
        filters,
    )
    try:
        result_df = run_request(
            read_table(build_session(options.master), options.data, "sih_aih"), request
        )
    except UnknownName as exc:
        raise SystemExit(str(exc)) from None
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.orderBy("linha", "coluna").show(options.lines, truncate=False)
    return 0


def _refresh(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    result_df = refresh.full_refresh(
        spark, options.data, options.output, options.reuse_extracted, options.state
    )
    print(f"{result_df.count()} municipalities written under {options.output}")
    return 0


def _refit(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    warehouse = Warehouse.reopen(spark, f"{options.output}/{refresh.WAREHOUSE_FOLDER}")
    clusters_df = refresh.refit_models(
        warehouse, options.output, options.groups, options.state
    )
    cluster_sizes_df = clusters_df.select(
        "cluster", "perfil_cluster", "tamanho_grupo", "silhueta"
    ).distinct()
    cluster_sizes_df.orderBy("cluster").show(options.groups, truncate=False)
    return 0


def _check(options: argparse.Namespace) -> int:
    if not options.delivery and (options.published or not options.data):
        raise SystemExit(
            "give --data, or --delivery with an optional --data or --published"
        )
    spark = build_session(options.master)
    if not options.delivery:
        report_df = checks.quality_report(spark, options.data, options.state)
    elif options.data:
        report_df = checks.delivery_check(
            spark, options.data, options.delivery, options.state
        )
    elif options.published:
        published_metrics = json.loads(options.published.read_text("utf-8"))
        published_df = create_local_relation(
            spark, published_metrics.items(), SCHEMAS["numeros_publicados"]
        )
        report_df = checks.check_delivery(
            spark, options.delivery, published_df, options.state
        )
    else:
        report_df = checks.check_delivery(spark, options.delivery, state=options.state)
    report_df.show(report_df.count(), truncate=False)
    return _exit_code(report_df)


def _exit_code(result_df: DataFrame) -> int:
    """Return 1 if the result is a quality report with a failed error-level check, otherwise 0."""
    return int("run_passed" in result_df.columns and not result_df.first().run_passed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "list the queries and jobs")

    run_parser = add_command("run", _run, "run one query or job")
    run_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder for the tables that a job writes")
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show when not saving"
    )

    tabulate_parser = add_command(
        "tabulate",
        _tabulate,
        "tabulate the admission records; names may be abbreviated",
    )
    tabulate_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    tabulate_parser.add_argument(
        "--rows", required=True, help="a dimension, such as municipio or faixa"
    )
    tabulate_parser.add_argument("--columns", help="a second dimension")
    tabulate_parser.add_argument(
        "--measure", default="internacoes", help="internacoes, valor or permanencia"
    )
    tabulate_parser.add_argument(
        "--months", nargs="+", metavar="YYYY-MM", help="the months to count"
    )
    tabulate_parser.add_argument(
        "--last", type=int, default=6, help="or else so many latest months"
    )
    tabulate_parser.add_argument(
        "--only",
        nargs="+",
        action="append",
        default=[],
        help="a dimension and the values to count",
    )
    tabulate_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    tabulate_parser.add_argument(
        "--lines", type=int, default=100, help="rows to show when not saving"
    )

    refresh_parser = add_command(
        "refresh", _refresh, "run everything from landed files to the dashboard"
    )
    refresh_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    refresh_parser.add_argument(
        "--output", required=True, help="folder for all tables of the run"
    )
    refresh_parser.add_argument(
        "--reuse-extracted", action="store_true", help="skip the extraction"
    )

    refit_parser = add_command(
        "refit", _refit, "fit the models of a refresh again and update its dashboard"
    )
    refit_parser.add_argument(
        "--output", required=True, help="folder that the refresh wrote"
    )
    refit_parser.add_argument(
        "--groups", type=int, default=PROFILE_KMEANS_CONFIG.k, help="number of profiles"
    )

    check_parser = add_command(
        "check",
        _check,
        "run the consistency checks; exit with 1 if an error check fails",
    )
    check_parser.add_argument(
        "--delivery", help="check what a refresh wrote to this folder"
    )
    source_group = check_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", help="folder of the input tables, or of a delivery's figures"
    )
    source_group.add_argument(
        "--published", type=Path, help="JSON object of the figures in print"
    )

    for command_parser in (refresh_parser, refit_parser, check_parser):
        command_parser.add_argument(
            "--state", default=STATE_CODE, help="code of the state under study"
        )
    return parser


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
