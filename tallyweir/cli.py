"""Count, join, publish and inspect keyed record streams with Spark."""

from __future__ import annotations

import argparse
import inspect
import re
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.json_objects import OBJECT
from tallyweir.functions.wire import BYTES, LONG, TEXT
from tallyweir.operators.records import decode, encode
from tallyweir.plans import records
from tallyweir.plans.catalog import JOBS, SUBJECTS, Job
from tallyweir.plans.operations import STREAM_JOBS, start_jobs
from tallyweir.plans.places import Locations, Outputs
from tallyweir.session import build_session
from tallyweir.sources import synthetic
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import MESSAGE_RECORD_SCHEMA, OUTBOX_SCHEMA
from tallyweir.sources.tables import superseded_parts
from tallyweir.sources.topics import FetchLimit, open_topic
from tallyweir.streaming import progress
from tallyweir.streaming.console import PREVIEW_WIDTH, print_rows

PREVIEW_ROWS = 20
CODECS = {"text": TEXT, "long": LONG, "json": OBJECT, "bytes": BYTES}

DURATION_OPTIONS = ("window", "grace", "interval")
NUMBER_OPTIONS = ("partitions", "size", "factor")
TEXT_OPTIONS = ("group", "reset")
DURATION_PATTERN = re.compile(r"(\d+)(ms|s|m|h|d)")
DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def list_jobs(arguments: Arguments) -> None:
    """List the jobs. Streaming jobs are marked * and can be run continuously with 'start'."""
    for subject, jobs in SUBJECTS.items():
        print(subject)
        for job in jobs:
            marker = "*" if job.__name__ in STREAM_JOBS else " "
            print(f" {marker} {job.__name__:30} {inspect.getdoc(job).splitlines()[0]}")


def describe(arguments: Arguments) -> None:
    """Describe a job's inputs, outputs, result and parameters."""
    job = JOBS[arguments.job]
    print(inspect.getdoc(job), inspect.getdoc(inspect.getmodule(job)), sep="\n\n")
    for name, default in _get_keyword_defaults(job).items():
        print(f"--set {name}=... (default: {default})")


def run(arguments: Arguments) -> None:
    """Run one job on the available input, store its result and print a preview."""
    job = JOBS[arguments.job]
    options = _parse_job_options(arguments)
    if unknown_options := set(options) - set(_get_keyword_defaults(job)):
        raise SystemExit(
            f"{arguments.job} has no parameter {', '.join(sorted(unknown_options))}"
        )
    spark, (inputs, outputs) = _create_session(arguments), _locations(arguments)
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, inputs, outputs, **options)
    else:
        result_df = Outputs(spark, outputs, arguments.job).store(
            "result", job(spark, inputs, **options)
        )
    _show_preview(result_df, arguments)


def start(arguments: Arguments) -> None:
    """Run streaming jobs concurrently, and shut them down gracefully on SIGINT or SIGTERM."""
    spark = _create_session(arguments)
    with _stop_on_signal() as stop_event:
        start_jobs(
            spark,
            arguments.jobs,
            *_locations(arguments),
            every=None if arguments.catch_up else arguments.every,
            stop=stop_event,
            console_rows=arguments.rows,
            fetch_limit=FetchLimit(arguments.fetch_bytes, arguments.fetch_records),
            **_parse_job_options(arguments),
        )


def messages(arguments: Arguments) -> None:
    """Publish an outbox table to a topic, read its messages back, or both."""
    if not arguments.publish and not arguments.read:
        raise SystemExit("give --publish, --read or both")
    spark = _create_session(arguments)
    topic = open_topic(spark, arguments.topic, MESSAGE_RECORD_SCHEMA)
    if arguments.publish:
        outbox_df = spark.read.schema(OUTBOX_SCHEMA).parquet(arguments.publish)
        records.publish_outbox(outbox_df, topic, arguments.partitions)
    if arguments.read and arguments.rows is None:
        print_rows(records.read_published_messages(topic), topic.name)
    elif arguments.read:
        _show_preview(records.read_published_messages(topic), arguments)


def generate(arguments: Arguments) -> None:
    """Append synthetic data to a topic: random words with one-letter keys, or numbered records."""
    spark = _create_session(arguments)
    base_df = synthetic.generate_base_records(
        spark, arguments.count, start=datetime.now(timezone.utc)
    )
    base_df = base_df.drop("partition_no", "log_offset")
    if arguments.numbered:
        encoded_df = encode(synthetic.numbered(base_df), key=LONG)
    else:
        key_seed = None if arguments.keyless else arguments.seed + 1
        encoded_df = encode(
            synthetic.with_random_words(
                base_df, arguments.length, arguments.seed, key_seed
            )
        )
    open_topic(spark, arguments.topic, synthetic.GENERATED_RECORD_SCHEMA).append(
        encoded_df
    )


def peek(arguments: Arguments) -> None:
    """Print a preview of a topic's decoded records."""
    raw_df = open_topic(_create_session(arguments), arguments.topic).read()
    _show_preview(
        decode(raw_df, CODECS[arguments.key], CODECS[arguments.value]), arguments
    )


def show_progress(arguments: Arguments) -> None:
    """Print the latest recorded batches of running and stopped jobs."""
    events_df = progress.read_events(
        ClusterPath(_create_session(arguments), arguments.state)
    )
    _show_preview(
        progress.batch_report(events_df).orderBy("started_at", ascending=False),
        arguments,
    )


def superseded(arguments: Arguments) -> None:
    """Print the directories of a stored table that new readers no longer use."""
    table_path = ClusterPath(_create_session(arguments), arguments.table)
    for part in superseded_parts(table_path):
        print(table_path / part.name)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default what Spark is configured with"
    )
    _add_key_value_option(session_parser, "--conf", "KEY=VALUE", "a Spark setting")
    session_parser.add_argument(
        "--rows", type=int, help="preview so many rows of a result or a batch"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument(
        "--data", required=True, help="folder that holds each input as NAME.parquet"
    )
    job_parser.add_argument(
        "--out", required=True, help="folder that gets each output as JOB/NAME"
    )
    job_parser.add_argument(
        "--state", help="folder for saved state; by default OUT/state"
    )
    _add_key_value_option(
        job_parser,
        "--at",
        "NAME=ADDRESS",
        "another path or a broker topic for an input or output",
    )
    _add_key_value_option(
        job_parser,
        "--set",
        "NAME=VALUE",
        "a job parameter, such as window=60s or partitions=12",
    )

    parser = argparse.ArgumentParser(prog="tallyweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *parents
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_jobs)
    add_command("describe", describe).add_argument("job", choices=JOBS, metavar="JOB")
    add_command("run", run, job_parser).add_argument("job", choices=JOBS, metavar="JOB")

    command = add_command("start", start, job_parser)
    command.add_argument("jobs", nargs="+", type=_stream_job, metavar="JOB[:NAME]")
    command.add_argument(
        "--every", default="30 seconds", help="how often to look for new input"
    )
    command.add_argument(
        "--catch-up", action="store_true", help="stop at the end of the input"
    )
    default_limit = FetchLimit()
    command.add_argument(
        "--fetch-bytes", type=int, default=default_limit.max_bytes, help="per batch"
    )
    command.add_argument(
        "--fetch-records", type=int, default=default_limit.max_records, help="per batch"
    )

    topic_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    topic_parser.add_argument("topic", help="a folder or a broker address")

    command = add_command("messages", messages, topic_parser)
    command.add_argument(
        "--publish", metavar="OUTBOX", help="path of the table to publish"
    )
    command.add_argument(
        "--read", action="store_true", help="print the topic's messages"
    )
    command.add_argument("--partitions", type=int, default=records.PUBLISHED_PARTITIONS)

    command = add_command("generate", generate, topic_parser)
    command.add_argument("--count", type=int, required=True, help="records to append")
    command.add_argument("--length", type=int, default=5, help="letters per word")
    command.add_argument("--seed", type=int, default=synthetic.VALUE_SEED)
    command.add_argument("--keyless", action="store_true", help="words without keys")
    command.add_argument(
        "--numbered", action="store_true", help="numbered records, not words"
    )

    command = add_command("peek", peek, topic_parser)
    command.add_argument("--key", choices=CODECS, default="text")
    command.add_argument("--value", choices=CODECS, default="text")

    add_command("progress", show_progress, session_parser).add_argument(
        "state", help="the jobs' state folder"
    )
    add_command("superseded", superseded, session_parser).add_argument(
        "table", help="the table's folder"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected {metavar}")
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _stream_job(text: str) -> str:
    if text.partition(":")[0] not in STREAM_JOBS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(STREAM_JOBS)}")
    return text


def _get_keyword_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_job_options(arguments: Arguments) -> dict[str, Any]:
    return {name: _parse_option_value(name, text) for name, text in arguments.set}


def _parse_option_value(name: str, text: str) -> timedelta | int | str:
    if name in DURATION_OPTIONS:
        match = DURATION_PATTERN.fullmatch(text)
        if not match:
            raise SystemExit(
                f"{name} takes a duration such as 500ms, 30s, 5m, 24h or 7d"
            )
        return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})
    if name in NUMBER_OPTIONS:
        if not text.isdecimal() or int(text) == 0:
            raise SystemExit(f"{name} takes a whole number above 0")
        return int(text)
    if name not in TEXT_OPTIONS:
        raise SystemExit(f"no job has the parameter {name}")
    return text


def _create_session(arguments: Arguments) -> SparkSession:
    return build_session(master=arguments.master, settings=dict(arguments.conf))


def _locations(arguments: Arguments) -> tuple[Locations, Locations]:
    overrides = dict(arguments.at)
    if arguments.state:
        overrides["state"] = arguments.state
    return Locations(arguments.data, overrides), Locations(arguments.out, overrides)


def _show_preview(df: DataFrame, arguments: Arguments) -> None:
    df.show(
        PREVIEW_ROWS if arguments.rows is None else arguments.rows,
        truncate=PREVIEW_WIDTH,
    )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
