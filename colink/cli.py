"""Command-line interface: ``python -m colink <command>`` or ``spark-submit colink/__main__.py``."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Row, SparkSession

from colink.operators.runs import RUN, count_results, validate_runs
from colink.plans.batch import run_named_job, run_table_job, run_text_job
from colink.plans.export import export_folder, export_runs
from colink.plans.settings import DEFAULT_K, NAMED_RUN_K, NO_CAP, check_settings
from colink.sources.paths import resolve
from colink.sources.text import read_run_files

_DEFECT_METRICS = (
    "malformed_lines",
    "self_lines",
    "bad_rank_sites",
    "misordered_sites",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "k" in options:
        if options.k is None:
            options.k = NAMED_RUN_K if getattr(options, "dataset", None) else DEFAULT_K
        try:
            check_settings(options.k, options.hub_cap)
        except ValueError as error:
            parser.error(str(error))
    if (
        getattr(options, "run_id", None)
        and not options.dataset
        and options.run != _run_export_folder
    ):
        parser.error("--run-id needs --dataset")
    builder = SparkSession.builder.appName("colink")
    spark = (
        builder.master(options.master) if options.master else builder
    ).getOrCreate()
    return options.run(spark, options)


def _run_recommend(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = (
        options.k,
        options.hub_cap,
        options.write_intermediate,
        options.comment_prefix,
    )
    if options.dataset:
        run_id = options.run_id or datetime.now(UTC).strftime("%Y%m%d-%H%M%S")
        run_key = options.dataset, run_id
        print(run_named_job(spark, *run_key, options.input, options.output, *settings))
    else:
        run_text_job(spark, options.input, options.output, *settings)
        print(resolve(options.output))
    return 0


def _run_recommend_table(spark: SparkSession, options: argparse.Namespace) -> int:
    df = spark.read.parquet(resolve(options.input))
    run_table_job(
        df, options.source, options.target, options.output, options.k, options.hub_cap
    )
    return 0


def _run_export(spark: SparkSession, options: argparse.Namespace) -> int:
    run_files = read_run_files(spark, options.input, *_get_run_path_parts(options))
    export_runs(run_files, options.output)
    for row in count_results(run_files).orderBy(*RUN, "result").toLocalIterator():
        print(*row)
    return 0


def _run_export_folder(spark: SparkSession, options: argparse.Namespace) -> int:
    export = export_folder(
        spark, options.input, options.output, options.dataset, options.run_id
    )
    print(export.folder)
    for result, line_count in export.line_counts.items():
        print(export.dataset_name, export.run_id, result, line_count)
    return _report_validation(export.validation) if export.validation else 0


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> int:
    report = validate_runs(
        read_run_files(spark, options.input, *_get_run_path_parts(options))
    )
    status = 0
    for row in report.orderBy(*RUN).toLocalIterator():
        status |= _report_validation(row)
    return status


def _report_validation(validation: Row) -> int:
    print(*(f"{name}={value}" for name, value in validation.asDict().items()))
    return int(
        not validation.finished or any(validation[metric] for metric in _DEFECT_METRICS)
    )


def _get_run_path_parts(options: argparse.Namespace) -> list[str]:
    return [name for name in (options.dataset, options.run_id) if name]


def _build_parser() -> argparse.ArgumentParser:
    input_args, output_args, ranking_args, run_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument(
        "--input", required=True, help="a URI, or a bare local path"
    )
    input_args.add_argument(
        "--master", help="overrides the master that Spark is configured with"
    )
    output_args.add_argument(
        "--output", required=True, help="a URI, or a bare local path"
    )
    ranking_args.add_argument(
        "--topk", dest="k", type=int, help="list length: 10, or 20 if named"
    )
    ranking_args.add_argument(
        "--hub-cap",
        "--max-referrers-per-dst",
        type=int,
        default=NO_CAP,
        help="ignore targets with more referrers than this; 0 keeps all",
    )
    run_args.add_argument(
        "--dataset", help="runs are kept in <root>/<dataset>/<run id>"
    )
    run_args.add_argument(
        "--run-id", help="for a new run, the current UTC time by default"
    )

    parser = argparse.ArgumentParser(
        prog="colink", description="Similar sites from their links."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[input_args, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    text_parser = add_command(
        "recommend",
        _run_recommend,
        "edge lists to ordered text",
        output_args,
        ranking_args,
        run_args,
    )
    text_parser.add_argument(
        "--write-intermediate", action="store_true", help="also edges and pairs"
    )
    text_parser.add_argument(
        "--comment-prefix", help="skip the lines that start with this"
    )
    table_parser = add_command(
        "recommend-table",
        _run_recommend_table,
        "Parquet to Parquet",
        output_args,
        ranking_args,
    )
    table_parser.add_argument(
        "--source", default="src_id", help="the column of the things to compare"
    )
    table_parser.add_argument(
        "--target", default="dst_id", help="the column of what they link to"
    )
    add_command(
        "export",
        _run_export,
        "one text file for each result of the stored runs",
        output_args,
        run_args,
    )
    add_command(
        "export-folder",
        _run_export_folder,
        "check and export one job's output",
        output_args,
        run_args,
    )
    add_command(
        "validate",
        _run_validate,
        "check stored runs; exits with 1 on any defect",
        run_args,
    )
    return parser
