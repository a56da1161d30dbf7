"""Command-line interface for the end-to-end forecasting pipeline."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from hourline.config import DEFAULT_CONFIG, Config
from hourline.plans.evaluation import SUMMARY_REPORT_PATH
from hourline.plans.run import run_forecast
from hourline.session import build_session, create_local_session
from hourline.sources.tables import read_table, table_path
from hourline.workspace import exists


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for `python -m hourline`."""
    parser = argparse.ArgumentParser(
        prog="hourline",
        description="Train a PM2.5 model and report how well it forecasts.",
    )
    parser.add_argument("data_dir", help="folder of the landed tables")
    parser.add_argument(
        "out_dir", help="folder for cache, model, reports and figure tables"
    )
    parser.add_argument(
        "--config", help="TOML file with settings that differ from the defaults"
    )
    parser.add_argument("--alpha", type=float, help="ridge penalty for this run")
    parser.add_argument("--learning-rate", type=float, help="step size for this run")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "--refetch", action="store_true", help="rebuild a complete cache"
    )
    parser.add_argument(
        "--allow-missing-cities",
        action="store_true",
        help="train on a cache that has no file for some configured cities",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses-dir", help="read this folder of JSON responses"
    )
    source_group.add_argument(
        "--skip-fetch", action="store_true", help="read the cache_lines table"
    )
    source_group.add_argument(
        "--cache-dir", help="read this folder of cached CSV files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline and print the summary. Return exit code 1 if there are no forecasts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourline").setLevel(logging.INFO)
    config = Config.from_toml(args.config) if args.config else DEFAULT_CONFIG

    spark = create_local_session(args.cores) if args.cores else build_session()
    check_cities = not args.allow_missing_cities and exists(
        spark, table_path(args.data_dir, "cities")
    )
    forecasts = run_forecast(
        spark,
        args.data_dir,
        args.out_dir,
        config,
        alpha=args.alpha,
        learning_rate=args.learning_rate,
        skip_fetch=args.skip_fetch or args.cache_dir is not None,
        refetch=args.refetch,
        cache_dir=args.cache_dir,
        cities=read_table(spark, args.data_dir, "cities") if check_cities else None,
        responses_dir=args.responses_dir,
    )
    if forecasts.isEmpty():
        return 1
    print(
        spark.read.text(f"{args.out_dir}/{SUMMARY_REPORT_PATH}", wholetext=True)
        .first()
        .value
    )
    return 0
