"""Command line: run the stored pipeline stages.

    python -m hourcast all      --trips T --zones Z --out RUN_DIR
    python -m hourcast ingest   --trips T --zones Z --out RUN_DIR
    python -m hourcast features --out RUN_DIR [--gap-filled]
    python -m hourcast train    --out RUN_DIR
    python -m hourcast score    --out RUN_DIR
    python -m hourcast reports  --out RUN_DIR

Each stage prints its report as one JSON line. Spark settings come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession

from hourcast.config import DEFAULT
from hourcast.plans import jobs


def _report(stage: str, value) -> None:
    body = asdict(value) if is_dataclass(value) else value
    print(json.dumps({"stage": stage, **(body or {})}, default=str))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourcast", description="Hourly taxi demand pipeline")
    parser.add_argument("stage", choices=["all", "ingest", "features", "train", "score", "reports"])
    parser.add_argument("--trips", help="raw trip table (Parquet), or a quoted pattern of monthly ones")
    parser.add_argument("--zones", help="zone lookup (Parquet, or CSV by its name)")
    parser.add_argument("--out", required=True, help="run folder shared by all stages")
    parser.add_argument("--year", type=int, default=DEFAULT.year)
    parser.add_argument("--cutoff", default=DEFAULT.cutoff, help="first hour of the test period")
    parser.add_argument("--gap-filled", action="store_true", help="features over every clock hour")
    args = parser.parse_args(argv)

    cfg = DEFAULT.with_(year=args.year, cutoff=args.cutoff)
    spark = SparkSession.builder.appName(f"hourcast-{args.stage}").getOrCreate()
    paths = jobs.StagePaths(args.out.rstrip("/"))
    if args.stage in ("all", "ingest") and not (args.trips and args.zones):
        parser.error("--trips and --zones are required for this stage")

    if args.stage == "all":
        _report("all", jobs.run_end_to_end(spark, args.trips, args.zones, paths.root, cfg))
        return
    if args.stage == "ingest":
        _report("ingest", jobs.run_ingest(spark, args.trips, args.zones, paths, cfg))
    elif args.stage == "features":
        _report("features", jobs.run_features(spark, paths, cfg, args.gap_filled))
    elif args.stage == "train":
        _report("train", jobs.run_train(spark, paths, cfg))
    elif args.stage == "score":
        _report("score", jobs.run_score(spark, paths, cfg))
    else:
        jobs.run_reports(spark, paths, cfg)
        _report("reports", {"borough_ranking": paths.borough_ranking, "zone_series": paths.zone_series})


if __name__ == "__main__":
    main()
