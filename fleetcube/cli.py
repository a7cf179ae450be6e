"""Command line for the main jobs.

    python -m fleetcube.cli build-cube --logs 's3a://fleet/avl/*/*/*/*.csv' --store s3a://fleet/cube
    python -m fleetcube.cli speed-map --tables /data/fleet --day 1 --hourmin 7 --hourmax 11 --out /maps/mon
    python -m fleetcube.cli answer-requests --tables /data/fleet --out /maps/requests

On a cluster, ship the package with ``spark-submit --py-files fleetcube.zip fleetcube/cli.py ...``.
"""

from __future__ import annotations

import argparse

from fleetcube.operators.maps import MapRequest
from fleetcube.session import build_session

MAP_ARGS = ["day", "daymin", "daymax", "hourmin", "hourmax"]
BOX_ARGS = ["lonmin", "lonmax", "latmin", "latmax"]


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetcube")
    sub = p.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build-cube", help="raw log files or a log_lines table to the stored cube")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--logs", help="path or glob of raw text log files")
    source.add_argument("--tables", help="folder holding log_lines.parquet")
    build.add_argument("--store", help="folder of the stored cube (default: under the checkpoint folder)")

    one = sub.add_parser("speed-map", help="one map over the current monthly cubes, as JSON Lines")
    one.add_argument("--tables", required=True, help="folder holding cube_batches.parquet")
    for name in MAP_ARGS:
        one.add_argument(f"--{name}", type=int)
    for name in BOX_ARGS:
        one.add_argument(f"--{name}", type=float)
    one.add_argument("--direction", type=int, default=0)
    one.add_argument("--out", required=True, help="folder for the JSON Lines files")

    many = sub.add_parser("answer-requests", help="answer every logged map request in one job")
    many.add_argument("--tables", required=True, help="folder holding cube_batches and map_requests")
    many.add_argument("--out", required=True, help="folder for the answers (Parquet)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "speed-map":
        MapRequest(**{k: getattr(args, k) for k in MAP_ARGS + BOX_ARGS}).validate()
    spark = build_session()
    if args.command == "build-cube":
        from fleetcube.plans import logs
        from fleetcube.session import job_folder

        if args.logs:
            store = args.store or job_folder(spark, "cube", args.logs)
            cube = logs.build_cube_from_files(spark, args.logs, store)
        else:
            cube = logs.build_cube(spark, args.tables)
        print(f"stored cube rows: {cube.count()}")
    elif args.command == "speed-map":
        from fleetcube.plans.serving import speed_map_for
        from fleetcube.sources.sinks import map_json_lines

        request = MapRequest(**{k: getattr(args, k) for k in MAP_ARGS + BOX_ARGS})
        points = speed_map_for(spark, args.tables, request, args.direction)
        map_json_lines(points).write.mode("errorifexists").text(args.out)
    elif args.command == "answer-requests":
        from fleetcube.plans.serving import speed_maps_for_requests

        speed_maps_for_requests(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
