"""Command-line interface for ``python -m tablegate``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablegate import __version__, queries
from tablegate.checks import STANDARD_CHECKS
from tablegate.checks.dataset import Dataset
from tablegate.plans import release
from tablegate.plans.deliveries import validate_strictly
from tablegate.plans.suite import Suite
from tablegate.reports.document import RunReport
from tablegate.reports.stored import CHANNEL_LISTS
from tablegate.rulebook import SEVERITIES, Rulebook
from tablegate.session import get_session
from tablegate.sources.store import OverwriteTable
from tablegate.sources.tables import ReadOptions
from tablegate.sources.workspace import OUTPUT_DIR_KEY

_REPORT_FORMATS = {
    "json": ["json"],
    "markdown": ["markdown"],
    "junit": ["junit"],
    "both": ["json", "markdown"],
    "all": release.REPORT_FORMATS,
}
_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, or 1 if it raises an exception."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(spark or get_session(), arguments)
    except Exception as error:
        _log.error(
            "%s", str(error).strip().partition("\n")[0], exc_info=arguments.verbose
        )
        return 1


def _gate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _validate(spark, arguments).exit_code(
        arguments.fail_on_warning, arguments.fail_on
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return 0 if _validate(spark, arguments).passed else 1


def _pin(spark: SparkSession, arguments: argparse.Namespace) -> int:
    rulebook = _load_rulebook(spark, arguments.rules)
    _, data = _load_release(spark, arguments, rulebook)
    print(release.write_pin(data, rulebook, arguments.to).digest)
    return 0


def _strict(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return validate_strictly(
        spark.read.parquet(arguments.input), arguments.output
    ).exit_code


def _job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    spark.conf.set(OUTPUT_DIR_KEY, arguments.output)
    try:
        result_table = OverwriteTable(
            spark, f"{arguments.output}/results/{arguments.job.__name__}"
        )
        result_table.replace(arguments.job(spark, arguments.data_dir))
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    print(result_table.path)
    return 0


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> RunReport:
    rulebook = _load_rulebook(spark, arguments.rules)
    if arguments.pin:
        rulebook = rulebook.with_settings(pin=release.read_pin(spark, arguments.pin))
    suite = Suite(rulebook).without(*arguments.skip)
    path, data = _load_release(spark, arguments, rulebook)
    report = release.validate(data, suite, path, arguments.top_values)
    output_dir = arguments.output or rulebook.settings.report_folder
    report_dir = release.write_reports(
        spark, report, output_dir, _REPORT_FORMATS[arguments.format]
    )
    if not arguments.quiet:
        _print_summary(report, report_dir, arguments.verbose)
    return report


def _load_rulebook(spark: SparkSession, path: str | None) -> Rulebook:
    if path is None:
        return Rulebook.of()
    if path.lower().endswith((".json", ".yaml", ".yml")):
        return Rulebook.from_manifest(spark, path)
    return Rulebook.from_tables(spark, path)


def _load_release(
    spark: SparkSession, arguments: argparse.Namespace, rulebook: Rulebook
) -> tuple[str, Dataset]:
    """Return the release's path and dataset. Command-line arguments override the manifest."""
    if not (path := arguments.input or rulebook.settings.input_file):
        raise ValueError("name a table to read, here or as input_file in the manifest")
    sheet = rulebook.settings.input_sheet
    if arguments.sheet:
        sheet = int(arguments.sheet) if arguments.sheet.isdigit() else arguments.sheet
    options = ReadOptions(
        arguments.id_column, arguments.delimiter, arguments.encoding, sheet
    )
    return path, release.open_release(spark, path, rulebook, options)


def _print_summary(report: RunReport, report_dir: str, verbose: bool) -> None:
    for channel in CHANNEL_LISTS if verbose else ["error"]:
        for finding in report.findings(channel):
            print(
                f"{channel:<8}"
                + "{severity:<8}{category}/{rule}: {message}".format(**finding)
            )
    summary = report.summary()
    counts = ", ".join(f"{channel} {n}" for channel, n in summary["by_channel"].items())
    status = "PASSED" if report.passed else "FAILED"
    print(
        f"{status}: {summary['passed']} of {summary['total_checks']} checks passed ({counts})"
    )
    print(
        f"{report.n_rows} rows in {report.seconds:.1f} s; reports are in {report_dir}"
    )


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str):
        """Exit with code 1 on usage errors, since 2 signals a validation failure to schedulers."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: error: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    common = _ArgumentParser(add_help=False)
    common.add_argument(
        "-v", "--verbose", action="store_true", help="show all findings and traces"
    )

    input_parser = _ArgumentParser(add_help=False, parents=[common])
    add = input_parser.add_argument
    add("input", nargs="?", help="the table to read, unless the manifest names it")
    add("-r", "--rules", help="a folder of rule tables, or a JSON or YAML manifest")
    add("--id-column", default="row_id", help="the whole number that identifies a row")
    add("--delimiter", default=",", help="of a CSV file")
    add("--encoding", default="UTF-8", help="of a CSV file")
    add("--sheet", help="of a workbook: its name, or its position from 0")

    check_parser = _ArgumentParser(add_help=False, parents=[input_parser])
    add = check_parser.add_argument
    add(
        "-o",
        "--output",
        help="each run adds a folder here; by default as in the manifest",
    )
    add(
        "--format",
        choices=_REPORT_FORMATS,
        default="both",
        help="both means json and markdown",
    )
    add("--skip", nargs="+", default=[], choices=STANDARD_CHECKS, metavar="CHECK")
    add("--pin", help="a file from the pin command, to compare with")
    add(
        "--top-values",
        type=int,
        default=release.TOP_VALUES,
        help="how many wrong values to list",
    )
    add("-q", "--quiet", action="store_true", help="print no summary")

    parser = _ArgumentParser(
        prog="tablegate", description="Check the quality of a table with Spark."
    )
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, parent, description):
        subparser = subparsers.add_parser(name, parents=[parent], help=description)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command(
        "run", _run, check_parser, "validate a release; end with 0 if it passed, else 1"
    )
    add = add_command(
        "gate", _gate, check_parser, "validate a release; end with 2 if a check failed"
    )
    add(
        "--fail-on-warning",
        action="store_true",
        help="end with 1 if there is a warning",
    )
    add(
        "--fail-on",
        nargs="+",
        default=[],
        choices=SEVERITIES,
        help="fail on these in any channel",
    )
    add = add_command(
        "pin",
        _pin,
        input_parser,
        "store a release's fingerprint, row count and columns",
    )
    add("--to", required=True, help="the file to write")
    add = add_command(
        "strict", _strict, common, "hold delivered lines to the strict profile"
    )
    add("input", help="the table to read")
    add("-o", "--output", default="reports", help="where the summary goes")
    _add_job_parsers(
        subparsers.add_parser("job", help="run a ready-made job; job --help lists them")
    )
    return parser


def _add_job_parsers(parser: argparse.ArgumentParser) -> None:
    common = _ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder with the tables")
    common.add_argument(
        "-o", "--output", default="outputs", help="a rerun resumes in this folder"
    )
    common.add_argument("-v", "--verbose", action="store_true", help="show traces")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in queries.catalog().items():
        summary = (job.__doc__ or "").partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=job.__doc__
        )
        subparser.set_defaults(command=_job, job=job)
