"""Command-line interface. Run `python -m threadlens COMMAND ...` or `spark-submit __main__.py`."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from threadlens.plans.corpus import MODEL_DIR_CONF
from threadlens.plans.full_run import run_sentiment_pipeline
from threadlens.plans.ingest import accepted, ingest, quarantined, sanitize_files
from threadlens.plans.reporting import write_reports_from_tables
from threadlens.plans.saved_models import SavedModel, score_dump
from threadlens.plans.stages import Workspace
from threadlens.queries import catalog
from threadlens.sources import dumps
from threadlens.streaming import tables
from threadlens.streaming.jobs import StreamOutput, read_dump_stream


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadlens").setLevel(logging.INFO)
    arguments.command(arguments)


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("threadlens")
    return builder.config("spark.ui.enabled", arguments.ui).getOrCreate()


def _workspace(arguments: argparse.Namespace) -> Workspace:
    return Workspace(_get_spark_session(arguments), arguments.output)


def _run(arguments: argparse.Namespace) -> None:
    """Train, score and report on the raw files in INPUT/comments, /submissions and /labels."""
    print(
        run_sentiment_pipeline(
            _get_spark_session(arguments), arguments.input, arguments.output
        ).location()
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest raw files of one record type into Parquet, quarantining invalid lines."""
    stage = ingest(_workspace(arguments), arguments.kind, arguments.input)
    ingested_df = stage.get()
    print(
        f"{accepted(ingested_df).count()} rows, {quarantined(ingested_df).count()} lines set aside"
    )
    print(stage.location())


def _sanitize(arguments: argparse.Namespace) -> None:
    """Write the clean text, unigrams, bigrams and trigrams of each comment in JSON-lines files."""
    print(sanitize_files(_workspace(arguments), arguments.input).location())


def _score(arguments: argparse.Namespace) -> None:
    """Score a new comment dump with a previously saved model."""
    workspace = _workspace(arguments)
    model = SavedModel(workspace.spark, arguments.model)
    print(score_dump(workspace, model.as_input(), arguments.input).location())


def _report(arguments: argparse.Namespace) -> None:
    """Write all reports from saved scored comments and submissions, without reading raw dumps."""
    paths = (arguments.scored, arguments.submissions, arguments.output)
    print(write_reports_from_tables(_get_spark_session(arguments), *paths).location())


def _publish(arguments: argparse.Namespace) -> None:
    """Publish a saved model as tables for use by the built-in queries."""
    print(SavedModel(_get_spark_session(arguments), arguments.model).publish_tables())


def _watch(arguments: argparse.Namespace) -> None:
    """Watch a directory for new comment dumps and append them to a table."""
    output = StreamOutput(arguments.output, arguments.interval)
    tables.ingest_comments(
        read_dump_stream(_get_spark_session(arguments), arguments.input), output
    ).wait()
    print(output.path("comments"))


def _query(arguments: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables, and show or save the result."""
    spark = _get_spark_session(arguments)
    if arguments.model:
        spark = spark.newSession()
        spark.conf.set(MODEL_DIR_CONF, arguments.model)
    result = catalog.queries()[arguments.name](spark, arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.printSchema()
        result.show(arguments.rows, truncate=60)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadlens")
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    add_command("run", _run, "input", "output")
    add_command("ingest", _ingest, "input", "output").add_argument(
        "--kind", choices=dumps.PARSERS, default="comments"
    )
    add_command("sanitize", _sanitize, "input", "output")
    add_command("score", _score, "model", "input", "output")
    add_command("report", _report, "scored", "submissions", "output")
    add_command("publish", _publish, "model")
    add_command("watch", _watch, "input", "output").add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument("tables", metavar="TABLES")
    query_parser.add_argument(
        "--model", help="model tables to use, as the command publish writes them"
    )
    query_parser.add_argument("--output", help="a new folder to write Parquet to")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    add_command("list", _list)
    return parser
