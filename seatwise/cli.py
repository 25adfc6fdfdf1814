"""Command-line interface for listing and running jobs."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from seatwise.catalog import discover_jobs
from seatwise.design import FLAT, LINKED, PHASES, WAVES, PricingRule, Wave
from seatwise.session import build_session

LAYOUTS = {"flat": FLAT, "linked": LINKED}
WAVE_FLAG_HELP = {
    "--mergers": "let a linked wave merge routes by its route sheet",
    "--from-workbooks": "take the wave's roster and statistics from the uploaded workbooks",
    "--stop-before-draw": "only prepare the wave",
    "--resume": "keep what a stopped run of the wave has finished",
}
JOB_OPTIONS = (
    "out_dir",
    "seed",
    "phases",
    "stop_after_preparing",
    "from_workbooks",
    "stop_before_draw",
    "resume",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seatwise", description="Price and randomize a shared-taxi field trial."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", help="a name from 'seatwise list'")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", dest="out_dir", help="folder for the files that the job delivers"
    )
    run_parser.add_argument("--seed", type=int, help="seed of the random draws")
    run_parser.add_argument("--phases", nargs="+", choices=PHASES, help="phases to run")
    run_parser.add_argument(
        "--stop-after-preparing", choices=WAVES, help="stop before this wave's draw"
    )
    run_parser.add_argument("--wave", help="name of a wave of your own")
    run_parser.add_argument(
        "--layout", choices=LAYOUTS, default="flat", help="roster layout of that wave"
    )
    run_parser.add_argument(
        "--filed-under",
        help="phase that its statistics and workbooks carry, if not its name",
    )
    for flag, help_text in WAVE_FLAG_HELP.items():
        run_parser.add_argument(flag, action="store_true", default=None, help=help_text)
    run_parser.add_argument(
        "--divisor", type=float, help="the target is the mean headway over this number"
    )
    run_parser.add_argument(
        "--step", type=int, help="targets are multiples of this many minutes"
    )
    run_parser.add_argument("--capacity", type=int, help="seats in a vehicle")
    run_parser.add_argument(
        "--save",
        help="write the whole result as Parquet to this new folder instead of previewing it",
    )
    run_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the requested command."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'seatwise list'")

    job = jobs[args.job]
    provided = {name: value for name, value in vars(args).items() if value is not None}
    options = {name: provided[name] for name in JOB_OPTIONS if name in provided}
    job_params = inspect.signature(job).parameters
    try:
        if rule_kwargs := {
            field.name: provided[field.name]
            for field in fields(PricingRule)
            if field.name in provided
        }:
            options["rule"] = PricingRule(**rule_kwargs)
        if args.wave:
            wave = Wave(
                args.wave,
                LAYOUTS[args.layout],
                args.filed_under,
                mergers=bool(args.mergers),
            )
            options |= {"waves": [wave]} if "waves" in job_params else {"wave": wave}
    except ValueError as error:
        parser.error(str(error))
    if ("wave" in job_params or args.mergers) and not args.wave:
        parser.error(f"{args.job} needs a name for the wave; give it with --wave")
    if unsupported := sorted(set(options) - set(job_params)):
        parser.error(f"{args.job} takes no {' or '.join(unsupported)}")
    if "out_dir" in job_params and "out_dir" not in options:
        parser.error(f"{args.job} delivers files; say where with --out")

    result = job(build_session(args.master), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
