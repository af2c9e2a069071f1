"""Command-line interface for the end-to-end jobs: ``python -m tastemill JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import SparkSession

from tastemill.functions.minhash import DEFAULT_BANDING, WIDE_BANDING
from tastemill.operators.factors.als import (
    DEFAULT_ITERATIONS,
    DEFAULT_SETTINGS,
    AlsSettings,
)
from tastemill.operators.mining.rules import DEFAULT_CONFIDENCE
from tastemill.plans import csv_jobs
from tastemill.session import build_session
from tastemill.sources.rating_csv import UnreadableLineError

JOBS = {
    "rules": csv_jobs.mine_rules,
    "neighbors": csv_jobs.predict_from_neighbors,
    "als": csv_jobs.predict_from_factors,
    "all": csv_jobs.run_all,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        _run_job(build_session(f"tastemill {args.job}"), args)
    except (UnreadableLineError, FileExistsError) as error:
        parser.exit(1, f"tastemill: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the job with the parsed arguments, most of which map directly to its parameters."""
    kwargs = dict(vars(args))
    if "rank" in kwargs:
        kwargs["settings"] = AlsSettings(*map(kwargs.pop, ("rank", "reg", "seed")))
    JOBS[kwargs.pop("job")](spark, kwargs.pop("input"), kwargs.pop("output"), **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input", help="a ratings CSV file, or a folder of them")
    io_parser.add_argument("output", help="the folder to write")
    io_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable line"
    )

    mining_parser = argparse.ArgumentParser(add_help=False)
    mining_parser.add_argument(
        "--support", type=float, required=True, help="least number of baskets"
    )
    mining_parser.add_argument(
        "--support-share", type=Fraction, default="0", help="and share, like 1/50"
    )
    mining_parser.add_argument("--confidence", type=float, default=DEFAULT_CONFIDENCE)

    neighbors_parser = argparse.ArgumentParser(add_help=False)
    neighbors_parser.add_argument("-k", type=int, default=3, help="neighbours per user")
    banding_kwargs = {
        "action": "store_const",
        "const": WIDE_BANDING,
        "default": DEFAULT_BANDING,
    }
    neighbors_parser.add_argument(
        "--wide-hashes", dest="banding", help="hashes for big data", **banding_kwargs
    )

    als_parser = argparse.ArgumentParser(add_help=False)
    als_parser.add_argument("--rank", type=int, default=DEFAULT_SETTINGS.rank)
    als_parser.add_argument("--reg", type=float, default=DEFAULT_SETTINGS.reg)
    als_parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    als_parser.add_argument("--iterations", type=int, default=DEFAULT_ITERATIONS)
    als_parser.add_argument(
        "--numpy-start", action="store_true", help="start from NumPy's seeded stream"
    )

    single_file_parser = argparse.ArgumentParser(add_help=False)
    single_file_parser.add_argument(
        "--single-file", action="store_true", help="write one sorted file"
    )

    parser = argparse.ArgumentParser(prog="tastemill")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, parents, help_text in [
        ("rules", [mining_parser], "report frequent sets and association rules"),
        (
            "neighbors",
            [neighbors_parser, single_file_parser],
            "predict from look-alikes",
        ),
        ("als", [als_parser, single_file_parser], "score by alternating least squares"),
        (
            "all",
            [mining_parser, neighbors_parser, als_parser],
            "run all three, resuming an interrupted run",
        ),
    ]:
        subparsers.add_parser(name, parents=[io_parser, *parents], help=help_text)
    return parser
