"""Clean a product catalogue and predict late orders and house value bands with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tallymill.plans.housing.examples import MAX_TRAINING_ROWS
from tallymill.plans.housing.job import predict_value_bands
from tallymill.plans.index import REPORTS
from tallymill.plans.landing.job import ingest_drops
from tallymill.plans.orders.job import predict_late_orders
from tallymill.plans.products.job import clean_product_files
from tallymill.session import create_job_session
from tallymill.sources.schemas import ORDER_FILES, TABLES
from tallymill.sources.sinks import write_parquet
from tallymill.sources.text_files import HeaderError, read_csv, read_pipe_delimited
from tallymill.streaming.index import STREAMS, StreamSetup
from tallymill.streaming.plumbing import FILES_PER_BATCH


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active SparkSession, creating one if needed."""
    options = vars(_build_parser().parse_args(argv))
    command, handler, show_result, conf = map(
        options.pop, ("command", "run", "shown", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        result = handler(
            create_job_session(f"tallymill {command}", dict(conf)), **options
        )
    except HeaderError as error:
        raise SystemExit(f"tallymill {command}: {error}") from error
    if show_result:
        result.show(truncate=False)


def infer_schema(spark: SparkSession, source: str, table: str | None) -> None:
    """Print the inferred schema of CSV files or of a table's pipe-delimited files."""
    if table is None:
        read_csv(spark, source).printSchema()
    else:
        read_pipe_delimited(
            spark, source, TABLES[table], infer_types=True
        ).printSchema()


def report(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a report on the raw Parquet tables and write its rows to `<output>/result`."""
    job = REPORTS[name]
    job_kwargs = (
        {"output": output} if "output" in inspect.signature(job).parameters else {}
    )
    write_parquet(job(spark, tables, **job_kwargs), f"{output}/result")


def follow(spark: SparkSession, name: str, **setup: object) -> None:
    """Run a streaming job on Parquet files in a landing directory, resuming from its checkpoint."""
    STREAMS[name](StreamSetup(spark, **setup)).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, show: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_job_summary(handler),
            description=inspect.getdoc(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, shown=show)
        return subparser

    _add_product_job_args(add_command("clean-products", clean_product_files))
    _add_export_job_args(
        add_command("predict-late-orders", predict_late_orders, show=True)
    )
    _add_housing_job_args(
        add_command("predict-value-bands", predict_value_bands, show=True)
    )
    _add_preview_args(add_command("infer-schema", infer_schema))
    _add_path_args(add_command("ingest", ingest_drops))
    _add_report_args(add_command("report", report))
    _add_stream_args(add_command("follow", follow))
    return parser


def _add_path_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the input file or folder")
    parser.add_argument("output", help="the folder for the results")


def _add_export_job_args(parser: argparse.ArgumentParser) -> None:
    _add_path_args(parser)
    parser.add_argument(
        "--files", type=int, help="files in the export; default: one per task"
    )


def _add_csv_job_args(parser: argparse.ArgumentParser) -> None:
    _add_export_job_args(parser)
    parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quotes"
    )


def _add_product_job_args(parser: argparse.ArgumentParser) -> None:
    _add_csv_job_args(parser)
    parser.add_argument(
        "--further-columns",
        action="store_true",
        help="carry the files' other columns along",
    )


def _add_housing_job_args(parser: argparse.ArgumentParser) -> None:
    _add_csv_job_args(parser)
    parser.add_argument(
        "--max-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        metavar="N",
        help="the most training rows to learn from; default: %(default)s",
    )


def _add_preview_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the input file or folder")
    parser.add_argument(
        "--table", choices=ORDER_FILES, help="the layout of pipe-delimited files"
    )


def _add_report_args(parser: argparse.ArgumentParser) -> None:
    _add_job_choice_arg(parser, REPORTS)
    parser.add_argument("tables", help="the folder of the raw Parquet tables")
    parser.add_argument("output", help="the folder for the results")


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    _add_job_choice_arg(parser, STREAMS)
    parser.add_argument("arrivals", help="the folder in which the files land")
    parser.add_argument("tables", help="the folder of the static raw Parquet tables")
    parser.add_argument("output", help="the folder for the results and the checkpoint")
    parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )


def _add_job_choice_arg(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of those listed below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {_get_job_summary(job)}" for name, job in jobs.items()
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
