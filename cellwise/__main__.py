"""Command line for the hotel-weather job: ``python -m cellwise`` or ``spark-submit cellwise/__main__.py``.

The session comes from the environment (spark-submit or a default local one);
this module sets no master.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

if not __package__:  # run as a file, as spark-submit does: the package lies one folder up
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from cellwise.plans.hotel_weather import run_hotel_weather


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellwise", description="Pair hotels with the daily weather of their map cell.")
    parser.add_argument("--hotels", required=True, help="folder of headed hotel CSV files")
    parser.add_argument("--weather", required=True, help="Parquet store of readings under year=/month=/day= folders")
    parser.add_argument("--gazetteer", required=True, help="Parquet table of stored geocoder answers")
    parser.add_argument("--output", required=True, help="output folder, written as Parquet under year=/month=/day=")
    parser.add_argument("--how", choices=("inner", "left"), default="inner")
    parser.add_argument("--replace", choices=("all", "present"), default="all")
    parser.add_argument("--precision", type=int, default=4)
    parser.add_argument("--on-unresolved", choices=("keep", "error"), default="keep")
    parser.add_argument("--on-invalid", choices=("drop", "error"), default="drop")
    parser.add_argument("--shuffle-partitions", type=int, help="partitions that the largest shuffle starts with")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cellwise-hotel-weather").getOrCreate()
    run_hotel_weather(
        spark,
        args.hotels,
        args.weather,
        args.gazetteer,
        args.output,
        how=args.how,
        replace=args.replace,
        precision=args.precision,
        on_unresolved=args.on_unresolved,
        on_invalid=args.on_invalid,
        shuffle_partitions=args.shuffle_partitions,
    )


if __name__ == "__main__":
    main()
