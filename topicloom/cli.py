"""Command-line interface, run locally with ``python -m topicloom`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from topicloom import jobs
from topicloom.operators.terms import ENGLISH_STOP_WORDS, collect_stop_words
from topicloom.plans import (
    chunks,
    files,
    scores,
    streams,
    terms,
    topics,
    vocabulary,
    weights,
)
from topicloom.runtime import create_session
from topicloom.sources.buckets import FileStore
from topicloom.sources.loads import publish
from topicloom.sources.tables import escape_glob, write_results


def vectorize_folder(
    spark: SparkSession,
    root: str,
    output: str,
    prefix: str = jobs.INPUT_PREFIX,
    stop_words: str | None = None,
) -> DataFrame:
    """Vectorize the input file of each bucket in a folder of <bucket>/<file name> entries.

    Stop words are read from a Parquet table with word and list_name columns, if one is given.
    Otherwise the built-in list is used.
    """
    words = (
        collect_stop_words(spark.read.parquet(escape_glob(stop_words)))
        if stop_words
        else ENGLISH_STOP_WORDS
    )
    return jobs.vectorize_buckets(spark, root, prefix, output, words)


def project_folder(
    spark: SparkSession, root: str, output: str, model: str, prefix: str = ""
) -> DataFrame:
    """Project the lines in a folder of <bucket>/<file name> entries into a saved model's topic space.

    The model must have been saved by vectorize_corpus; it is not refitted.
    """
    return jobs.project_files(spark, root, prefix, model, output)


def upload_paths(
    spark: SparkSession,
    root: str,
    output: str,
    paths: str,
    bucket: str,
    base_path: str = "",
) -> DataFrame:
    """Upload files to a bucket in the output file store, overwriting files with the same name.

    The paths option names a text file with one path per line, relative to the input folder. The
    locations of the uploaded files are written to the <output>/locations table.
    """
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    paths_df = (
        spark.read.text(escape_glob(paths))
        .toDF("source")
        .filter("source != ''")
        .distinct()
    )
    version_columns = {"uploaded_at": now, "upload_id": xxhash64("source", now)}
    sources_df = paths_df.withColumns({"bucket_name": lit(bucket), **version_columns})
    store = FileStore(spark, output)
    return publish(
        store.describe(store.upload_paths(sources_df, root, base_path)),
        f"{output}/locations",
    )


FOLDER_JOBS = (vectorize_folder, project_folder, upload_paths)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a SparkSession, an input folder and any job-specific options."""
    plans = {
        name: function
        for module in (
            files,
            chunks,
            terms,
            vocabulary,
            weights,
            topics,
            scores,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return {job.__name__: job for job in FOLDER_JOBS} | plans


def build_parser(
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Text vectors and score summaries."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in jobs_by_name.items():
        description = re.sub(r":func:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job stores"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.name == "output":
                continue
            if param.default is param.empty:
                subparser.add_argument(flag, required=True)
            else:
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs_by_name: Mapping[str, Callable] | None = None,
) -> None:
    """Run one job. If it has no ``output`` parameter, write its result to ``<output>/result``."""
    jobs_by_name = jobs_by_name or get_commands()
    options = vars(build_parser(jobs_by_name).parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    name = options.pop("command")
    input_dir = options.pop("input")
    job = jobs_by_name[name]
    spark = create_session(f"topicloom {name}")
    if "output" in inspect.signature(job).parameters:
        job(spark, input_dir, **options)
    else:
        output = options.pop("output")
        write_results(job(spark, input_dir, **options), f"{output}/result")
