"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline import config
from threshline.config import PrepareConfig, Template
from threshline.operators.cleaning import project_raw
from threshline.operators.funnel import compute_funnel_stats
from threshline.operators.profiling import with_site
from threshline.operators.provenance import trace_to_posts
from threshline.operators.raw_lines import infer_fields
from threshline.operators.tokenization import (
    PretrainedTokenizer,
    SubwordTokenizer,
    Tokenizer,
)
from threshline.plans import feed, merge, prepare
from threshline.plans.audit import audit_split_folders
from threshline.plans.compare import compare_model_responses
from threshline.plans.importing import import_corpus, import_raw_shards
from threshline.plans.ingest import ingest_corpus
from threshline.plans.repair import repair_split_folders
from threshline.plans.report import write_corpus_report
from threshline.plans.republish import republish_splits
from threshline.plans.validate import quarantine_bad_lines
from threshline.queries import available_queries
from threshline.session import get_session
from threshline.sources import schemas
from threshline.sources.jsonl import read_lines, write_jsonl, write_stats
from threshline.sources.line_files import build_output_manifest
from threshline.sources.publishing import resolve_input_paths, list_superseded_run_paths
from threshline.sources.shards import write_shards
from threshline.sources.split_folders import read_splits
from threshline.sources.tables import read_upstream
from threshline.streaming.arrivals import read_arrivals
from threshline.streaming.feed import training_texts_stream
from threshline.streaming.ingest import ingest_progress_stream, ingest_stream
from threshline.streaming.prepare import funnel_stream, prepare_stream

Job = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 100
_FORMATS = ("parquet", "json", "orc")

_ARGUMENTS = {
    "download": dict(help="folder of downloaded shards, compressed or not"),
    "source": dict(help="files of the published corpus"),
    "raw": dict(help="folder of raw JSON Lines"),
    "inbox": dict(help="folder of delivered files"),
    "destination": dict(help="folder for the output"),
    "table": dict(help="folder of the prepared table"),
    "folder": dict(help="folder to work on"),
    "questions": dict(help="Parquet table of evaluation questions"),
    "outputs": dict(help="Parquet table of logged model outputs"),
    "name": dict(help="name of the query; see the command list-queries"),
    "data_dir": dict(help="folder of named Parquet tables"),
    "--output": dict(
        help="write all rows here as JSON Lines, instead of showing the first"
    ),
    "--keep": dict(type=int, default=1, help="how many of the last versions stay"),
    "--format": dict(default="parquet", choices=_FORMATS, help="input format"),
    "--download-format": dict(
        default="json", choices=_FORMATS, help="format of the shards"
    ),
    "--cap": dict(type=int, help="how many of the first records or texts to take"),
    "--target-mib": dict(
        type=float, default=config.SHARD_BYTES / config.MIB, help="file size"
    ),
    "--schema": dict(help="the fields to keep, as DDL; all by default"),
    "--tokenizer": dict(
        required=True,
        nargs="+",
        help="a tokenizer.json, or the merge and vocabulary tables",
    ),
    "--every": dict(
        help='keep running and look for files this often, such as "1 minute"'
    ),
    "--max-files": dict(type=int, help="most files in one batch"),
    "--keys": dict(nargs="+", help="columns that identify a record"),
    "--order-by": dict(
        nargs="*", help="of a key's records, keep the least by these columns"
    ),
    "--carry": dict(nargs="*", help="further columns to keep on the examples"),
    "--whitespace": dict(
        choices=["space", "unicode"], help="what counts as white space"
    ),
    "--token-factor": dict(type=float, help="tokens assumed per word"),
    "--min-tokens": dict(type=int, help="shortest length to keep"),
    "--max-tokens": dict(type=int, help="longest length to keep"),
    "--template": dict(type=Template.parse, help="prompt wording around {text}"),
    "--split-method": dict(
        choices=["key", "random", "exact"], help="how examples are dealt"
    ),
    "--split-on": dict(nargs="+", help="columns that decide the split"),
    "--weights": dict(
        type=float, nargs=3, metavar=("TRAIN", "VAL", "TEST"), help="split sizes"
    ),
    "--seed": dict(type=int, help="seed of the split"),
}
_CLEANING_ARGS = ("--whitespace", "--token-factor", "--min-tokens", "--max-tokens")
_SPLIT_ARGS = ("--split-method", "--split-on", "--weights", "--seed")
_PREPARE_ARGS = (
    "--keys",
    "--order-by",
    "--carry",
    *_CLEANING_ARGS,
    "--template",
    *_SPLIT_ARGS,
)
_STREAMING_ARGS = ("inbox", "destination", "--format", "--every", "--max-files")

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, arguments)
        return job

    return register


def _build_config(preset: PrepareConfig, args: Namespace) -> PrepareConfig:
    """Return the preset with command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(preset)
    }
    return replace(
        preset,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _resolve_cap(args: Namespace, default: int) -> int:
    return default if args.cap is None else args.cap


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_jsonl(df, args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _read_input_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_arrivals(
        spark, args.inbox, schemas.ARRIVING, args.format, args.max_files
    )


def _tokenizer(spark: SparkSession, args: Namespace) -> Tokenizer:
    if len(args.tokenizer) == 1:
        return PretrainedTokenizer.from_file(spark, *args.tokenizer)
    merges_df, vocabulary_df = map(spark.read.parquet, args.tokenizer)
    return SubwordTokenizer.from_tables(merges_df, vocabulary_df)


@_command("import", "download", "destination", "--download-format")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import downloaded shards as a source corpus, assigning sequence numbers in file order."""
    import_corpus(spark, args.download, args.destination, args.download_format)


@_command("import-raw", "download", "destination")
def _import_raw(spark: SparkSession, args: Namespace) -> None:
    """Import raw JSON Lines shards, numbering valid lines from 0 and skipping malformed ones."""
    import_raw_shards(spark, args.download, args.destination)


@_command("ingest", "source", "destination", "--cap", "--format", "--target-mib")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a published corpus, or its first N records, as raw JSON Lines."""
    target_bytes = int(args.target_mib * config.MIB)
    ingest_corpus(
        spark, args.source, args.destination, args.cap, args.format, target_bytes
    )


@_command("shard", "source", "destination", "--format", "--target-mib")
def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write a published corpus as ordered, evenly sized shards with an index."""
    records_df = project_raw(read_upstream(spark, args.source, args.format), keep="seq")
    write_shards(
        records_df, args.destination, target_bytes=int(args.target_mib * config.MIB)
    )


@_command("manifest", "folder", "destination")
def _manifest(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest with the line count and size of each file in a folder."""
    write_jsonl(build_output_manifest(spark, args.folder), args.destination).show(
        truncate=False
    )


@_command("infer-schema", "raw", "--output")
def _infer_schema(spark: SparkSession, args: Namespace) -> None:
    """Infer field types from raw JSON Lines, then save all fields or show the most frequent."""
    _save_or_show(
        infer_fields(read_lines(spark, args.raw)).orderBy(F.desc("n_values")), args
    )


@_command("validate", "raw", "destination")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate raw JSON Lines, writing valid lines and quarantining the rest."""
    lines_df = read_lines(spark, args.raw).select("_metadata.file_name", "line")
    quarantine_bad_lines(lines_df, args.destination)


@_command("prepare", "source", "destination", "--format", *_PREPARE_ARGS)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Prepare a full published corpus deterministically."""
    settings = _build_config(config.REPRODUCIBLE, args)
    prepare.prepare_upstream(
        spark, args.source, args.destination, settings, args.format
    )


@_command("republish", "source", "destination", "--output", "--format", *_PREPARE_ARGS)
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Prepare a corpus, replace the published splits and report the changes per id."""
    settings = _build_config(config.REPRODUCIBLE, args)
    changes_df = republish_splits(
        spark, args.source, args.destination, settings, args.format
    )
    _save_or_show(changes_df, args)


@_command("prepare-raw", "raw", "destination", *_PREPARE_ARGS)
def _prepare_raw(spark: SparkSession, args: Namespace) -> None:
    """Prepare raw JSON Lines, keeping one arbitrary record per id."""
    prepare.prepare_raw_jsonl(
        spark, args.raw, args.destination, _build_config(config.UNORDERED, args)
    )


@_command(
    "prepare-capped", "source", "destination", "--cap", "--format", *_PREPARE_ARGS
)
def _prepare_capped(spark: SparkSession, args: Namespace) -> None:
    """Prepare the first N records (default 500,000) into splits of exact sizes."""
    cap = _resolve_cap(args, config.RECORD_CAP)
    settings = _build_config(config.ORDERED, args)
    prepare.prepare_capped(
        spark, args.source, args.destination, cap, settings, args.format
    )


@_command(
    "ingest-and-prepare", "source", "raw", "destination", "--format", *_PREPARE_ARGS
)
def _ingest_and_prepare(spark: SparkSession, args: Namespace) -> None:
    """Ingest a published corpus and prepare the raw output. Rerun to resume."""
    settings = _build_config(config.LANDED, args)
    prepare.ingest_and_prepare(
        spark, args.source, args.raw, args.destination, settings, args.format
    )


@_command("create-table", "source", "table", "--format", *_CLEANING_ARGS, "--template")
def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Prepare a published corpus into a table that supports incremental merges."""
    posts_df = read_upstream(spark, args.source, args.format)
    merge.create_prepared_table(
        posts_df, args.table, _build_config(config.REPRODUCIBLE, args)
    )


@_command("merge", "inbox", "table", "--format")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming records into a prepared table, inserting only previously unseen ids."""
    merge.merge_inbox(spark, args.inbox, args.table, args.format)


@_command("audit-splits", "folder", "destination", "--keys", *_CLEANING_ARGS)
def _audit_splits(spark: SparkSession, args: Namespace) -> None:
    """Write an audit of split sizes, text lengths, and id and text leakage across splits."""
    settings = _build_config(config.REPRODUCIBLE, args)
    for audit_df in audit_split_folders(
        spark, args.folder, args.destination, settings
    ).values():
        audit_df.show(truncate=60)


@_command("repair-splits", "folder", "--schema", "--keys")
def _repair_splits(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a folder's train, val and test splits so that each id appears in only one."""
    repair_split_folders(spark, args.folder, args.schema, args.keys or "id")


@_command("trace", "folder", "source", "destination", "--format")
def _trace(spark: SparkSession, args: Namespace) -> None:
    """Write the source post's site and URL for each example in a folder's splits."""
    examples_df = read_splits(spark, args.folder, "id string, text string")
    posts_df = read_upstream(spark, args.source, args.format)
    write_jsonl(trace_to_posts(examples_df, posts_df), args.destination)


@_command("funnel", "source", "destination", "--format", *_PREPARE_ARGS)
def _funnel(spark: SparkSession, args: Namespace) -> None:
    """Save the funnel stats that a prepare run would report, without writing examples."""
    posts_df = with_site(read_upstream(spark, args.source, args.format))
    stats_df = compute_funnel_stats(posts_df, _build_config(config.REPRODUCIBLE, args))
    write_stats(stats_df, args.destination).show(truncate=False)


@_command("report", "source", "destination", "--format", *_CLEANING_ARGS, "--weights")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the report tables for stage counts, split sizes and text lengths."""
    posts_df = read_upstream(spark, args.source, args.format)
    report = write_corpus_report(
        posts_df, args.destination, _build_config(config.REPRODUCIBLE, args)
    )
    report.values().show(_MAX_DISPLAY_ROWS)


@_command("select-texts", "source", "destination", "--cap", "--format")
def _select_texts(spark: SparkSession, args: Namespace) -> None:
    """Select and truncate training texts (default 500,000)."""
    cap = _resolve_cap(args, config.RECORD_CAP)
    feed.write_training_texts(spark, args.source, args.destination, cap, args.format)


@_command("build-feed", "source", "destination", "--tokenizer", "--cap", "--format")
def _build_feed(spark: SparkSession, args: Namespace) -> None:
    """Select, truncate and tokenize training texts (default 31,077)."""
    tokenizer = _tokenizer(spark, args)
    cap = _resolve_cap(args, config.FEED_QUOTA)
    feed.write_training_feed(
        spark, args.source, args.destination, tokenizer, cap, file_format=args.format
    )


@_command("build-split-feed", "folder", "destination", "--tokenizer")
def _build_split_feed(spark: SparkSession, args: Namespace) -> None:
    """Select, truncate and tokenize training texts from a folder's train split."""
    feed.write_train_split_feed(
        spark, args.folder, args.destination, _tokenizer(spark, args)
    )


@_command("compare-responses", "questions", "outputs", "destination")
def _compare_responses(spark: SparkSession, args: Namespace) -> None:
    """Write the latest responses before and after fine-tuning, and a side-by-side comparison."""
    questions_df, outputs_df = map(spark.read.parquet, (args.questions, args.outputs))
    comparison_df = compare_model_responses(questions_df, outputs_df, args.destination)
    write_jsonl(comparison_df, f"{args.destination}/side_by_side").show(truncate=60)


@_command("stream-ingest", *_STREAMING_ARGS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the input stream as raw JSON Lines."""
    ingest_stream(_read_input_stream(spark, args), args.destination, args.every)


@_command("stream-progress", *_STREAMING_ARGS)
def _stream_progress(spark: SparkSession, args: Namespace) -> None:
    """Track record and byte counts by arrival day."""
    daily_df = ingest_progress_stream(
        _read_input_stream(spark, args), args.destination, args.every
    )
    daily_df.orderBy(F.desc("arrival_day")).show()


@_command("stream-prepare", *_STREAMING_ARGS, *_PREPARE_ARGS)
def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Prepare the input stream, deduplicating by id across batches."""
    settings = _build_config(config.ARRIVING, args)
    prepare_stream(
        _read_input_stream(spark, args), args.destination, settings, args.every
    )


@_command("stream-funnel", *_STREAMING_ARGS, *_CLEANING_ARGS)
def _stream_funnel(spark: SparkSession, args: Namespace) -> None:
    """Maintain running funnel stats for the input stream."""
    settings = _build_config(config.ARRIVING, args)
    funnel_stream(
        _read_input_stream(spark, args), args.destination, settings, args.every
    ).show()


@_command("stream-texts", *_STREAMING_ARGS, "--cap")
def _stream_texts(spark: SparkSession, args: Namespace) -> None:
    """Select training texts (default 31,077) from the input stream."""
    quota = _resolve_cap(args, config.FEED_QUOTA)
    training_texts_stream(
        _read_input_stream(spark, args), args.destination, quota, args.every
    )


@_command("published", "folder")
def _list_published(spark: SparkSession, args: Namespace) -> None:
    """Print a destination's current output paths for downstream tools."""
    print(*resolve_input_paths(spark, args.folder), sep="\n")


@_command("superseded", "folder", "--keep")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of a destination's superseded versions and aborted runs for cleanup."""
    for run_path in list_superseded_run_paths(spark, args.folder, args.keep):
        print(run_path)


@_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of tables."""
    _save_or_show(available_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "threshline", description="Turn raw text into fine-tuning datasets."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(job=job)
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Job exceptions propagate so the process exits with a non-zero status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list-queries":
        for name, query in sorted(available_queries().items()):
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query" and args.name not in available_queries():
        parser.error(f"there is no query {args.name!r}; see list-queries")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threshline").setLevel(logging.INFO)
    args.job(get_session(f"threshline {args.command}", args.local), args)
