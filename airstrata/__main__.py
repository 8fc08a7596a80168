"""Command-line entry point. Run `python -m airstrata --help`, or pass this file and its arguments to spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from airstrata.plans.catch_up import catch_up
from airstrata.plans.job import run_job
from airstrata.plans.lake import Lake
from airstrata.plans.layers import refresh
from airstrata.plans.repair import repair_gold
from airstrata.plans.retention import KEY_RETENTION_DAYS, archive_days
from airstrata.plans.spec import SpecError, read_spec
from airstrata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default the process's arguments) and run the requested job."""
    parser = argparse.ArgumentParser(
        prog="airstrata",
        description="Run one job from a spec, or refresh a whole lake.",
    )
    mode = parser.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--conf-file", metavar="SPEC", help="a JSON spec, or the name of a shipped one"
    )
    mode.add_argument(
        "--refresh", action="store_true", help="run all five sensor jobs in order"
    )
    mode.add_argument(
        "--catch-up",
        action="store_true",
        help="refresh the arrival days that are new or have changed",
    )
    mode.add_argument(
        "--repair-gold",
        action="store_true",
        help="check all of gold against silver, and repair it",
    )
    mode.add_argument(
        "--retire-before",
        type=date.fromisoformat,
        metavar="DAY",
        help="archive silver's earlier days",
    )
    parser.add_argument("--root", help="the lake's folder; fills {ROOT} in a spec")
    parser.add_argument("--env", help="the environment; overrides the spec's")
    parser.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="only these days",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="DAY",
        help="of the report; by default today",
    )
    parser.add_argument(
        "--retract",
        action="store_true",
        help="a catch-up deletes what corrected files no longer hold",
    )
    parser.add_argument(
        "--remember-days",
        type=int,
        default=KEY_RETENTION_DAYS,
        help="retired days that keep their keys",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="fills {NAME} in a spec",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("airstrata").setLevel(logging.INFO)

    if args.retract and not args.catch_up:
        parser.error("--retract goes with --catch-up")
    if not args.conf_file:
        if not (args.root and args.env):
            parser.error("a job on a whole lake needs --root and --env")
        if args.dates and not args.refresh:
            parser.error("this job finds its days itself, and takes no --dates")
        lake = Lake(build_session("lake"), args.root, args.env)
        if args.refresh:
            print(refresh(lake, args.dates, args.run_date))
        elif args.catch_up:
            print(*catch_up(lake, run_date=args.run_date, retract=args.retract))
        elif args.retire_before:
            print(
                *archive_days(
                    lake, args.retire_before, remember_days=args.remember_days
                ),
                sep="\n",
            )
        else:
            print(f"{repair_gold(lake).count()} readings repaired")
        return
    variables = {
        name: value for name, _, value in (pair.partition("=") for pair in args.set)
    }
    if args.root:
        variables["root"] = args.root
    try:
        spec = read_spec(args.conf_file, env=args.env, **variables)
        run_job(
            build_session(spec.name, spec.master, spec.settings),
            spec,
            args.dates,
            run_date=args.run_date,
        )
    except SpecError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
