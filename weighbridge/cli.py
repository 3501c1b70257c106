"""Run any job from the command line: ``python -m weighbridge JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from weighbridge import streaming
from weighbridge.plans import batting, buildings, exams, homes, households, trees
from weighbridge.session import get_session
from weighbridge.sources.delimited import write_delimited
from weighbridge.sources.outputs import Output

PACKAGES = (buildings, homes, households, exams, trees, batting, streaming)


def discover_jobs(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Callable]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    exports = {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
    return {
        name: job
        for name, job in exports.items()
        if _get_required_params(job) == ["spark", "data_dir"]
    }


def _get_required_params(job: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in offered.items()
    )
    parser = argparse.ArgumentParser(
        prog="weighbridge",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=offered, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="keep all outputs here; without it the first rows are shown",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of the result",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    offered = offered or discover_jobs()
    parser = _build_parser(offered)
    args = parser.parse_args(argv)
    job, options = offered[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(job_params)):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown)}; it takes: {', '.join(job_params) or 'none'}"
        )
    if "output_dir" in job_params:
        options.setdefault("output_dir", args.output)
    if "pace" in options:
        options["pace"] = streaming.Pace(**options["pace"])

    spark = get_session()
    try:
        result = job(spark, args.data_dir, **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args.output is None:
        result.show(truncate=False)
        return
    with Output(spark, args.output, f"results/{args.job}").new_version() as path:
        if args.format == "csv":
            write_delimited(result, path)
        else:
            result.write.parquet(path)
    print(path)
