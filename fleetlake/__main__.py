"""Command line: run a named job, or land the feed topics into the lake.

    python -m fleetlake jobs
    python -m fleetlake run conditions_summary /data/fleet --output /data/reports/conditions
    python -m fleetlake ingest --bootstrap-servers broker:9092 --lake s3a://bucket/fleet/lake --max-messages 1000000

The session takes its master and settings from the Spark configuration
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``). ``run`` reads the
tables below the given root and writes the job's result as Parquet, or shows
its first rows. ``ingest`` starts one checkpointed landing query per feed and
waits on all of them; the first failure stops the rest and ends the command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import building_blocks, lake_jobs, lake_queries, message_queries, stream_queries

JOB_MODULES = (lake_queries, message_queries, lake_jobs, stream_queries, building_blocks)


def jobs() -> dict:
    """Every job function of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "root"]:
                found[name] = fn
    return found


def _option(text: str) -> tuple[str, str]:
    name, given, value = text.partition("=")
    if not name or not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the job names")
    run = sub.add_parser("run", help="run one job over a table root")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables (<root>/<table>.parquet)")
    run.add_argument("--output", help="write the result here as Parquet (default: show it)")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    ingest = sub.add_parser("ingest", help="land the five feed topics into the lake")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka brokers")
    source.add_argument("--envelopes", help="folder of envelope files instead of Kafka")
    ingest.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE", type=_option,
                        help="reader option, such as kafka.security.protocol=SASL_SSL (repeatable)")
    ingest.add_argument("--max-messages", type=int, help="most Kafka messages of a topic in one micro-batch")
    ingest.add_argument("--glob", help="only envelope files whose name matches this pattern")
    ingest.add_argument("--lake", required=True, help="lake root (data/ and checkpoints/ below it)")
    ingest.add_argument("--trigger", default=None, help="processing-time trigger, such as '1 minute'")
    ingest.add_argument("--once", action="store_true", help="process what is there, then stop")
    ingest.add_argument("--quarantine", action="store_true", help="also divert undecodable messages")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName(f"fleetlake-{args.command}").getOrCreate()
    if args.command == "run":
        table = jobs()[args.job](spark, args.root)
        if args.output:
            table.write.mode("overwrite").parquet(args.output)
        else:
            table.show(args.show, truncate=False)
        return 0
    from .sources.transport import FileTransport, KafkaTransport
    from .streaming.ingest import ingest

    transport = (KafkaTransport(args.bootstrap_servers, dict(args.kafka_option), args.max_messages) if args.bootstrap_servers
                 else FileTransport(args.envelopes, glob=args.glob))
    trigger = {"availableNow": True} if args.once else args.trigger
    ingest(spark, transport, args.lake, trigger=trigger, quarantine=args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
