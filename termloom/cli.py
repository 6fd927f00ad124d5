"""The command line: publish a release from its folder, or run any job on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException

from termloom.catalog import all_jobs
from termloom.lexicon.search import search
from termloom.plans.publish import process_release, read_and_validate
from termloom.plans.validation import decode_release
from termloom.profile import DEFAULT_PROFILE, Profile
from termloom.session import build_session
from termloom.sources.folder import check_folder
from termloom.sources.store import TableStore
from termloom.sources.tables import write_snapshot
from termloom.streaming.runner import AVAILABLE_NOW, Pace

logger = logging.getLogger(__name__)


def _flatten(args: argparse.Namespace) -> None:
    """Publish ids, terms, definitions and relations from a folder with both packages."""
    process_release(
        build_session(),
        args.input_dir,
        args.output_dir,
        id_filter=args.id_filter,
        limit=args.limit,
        validate=args.validate,
        strict=args.strict,
        profile=_profile(args),
    )


def _check(args: argparse.Namespace) -> None:
    """Show which file feeds which table, and which lines would not parse cleanly."""
    report = check_folder(build_session(), args.input_dir, _profile(args)).orderBy(
        "file_id"
    )
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def _load(args: argparse.Namespace) -> None:
    """Store a folder with both packages, and its invalid rows, as a new data folder."""
    options = {
        "validate": args.validate,
        "strict": args.strict,
        "profile": _profile(args),
    }
    release, reports = read_and_validate(build_session(), args.input_dir, **options)
    # Later jobs know only the usual codes, so a profile's labels are applied now.
    write_snapshot(
        decode_release(release) if args.profile else release, args.data_dir, reports
    )


def _jobs(_args: argparse.Namespace) -> None:
    """List the jobs that can be run on a data folder."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data folder and publish its result."""
    job = all_jobs().get(args.job)
    if job is None:
        raise ValueError(f"there is no job {args.job}; the command 'jobs' lists them")
    accepted = inspect.signature(job).parameters

    pace = Pace(args.files_per_batch, args.poll_every)
    given = {
        "id_filter": args.id_filter,
        "limit": args.limit,
        "moment": args.moment,
        "sufficient_status": args.sufficient_status,
        "pace": None if pace == AVAILABLE_NOW else pace,
    }
    options = {name: value for name, value in given.items() if value is not None}
    if refused := options.keys() - accepted.keys():
        raise ValueError(f"{args.job} has no option {', '.join(sorted(refused))}")

    spark = build_session()
    if "output_dir" in accepted:
        job(spark, args.data_dir, args.output_dir, **options)
    else:
        TableStore(spark, args.output_dir).publish(
            {args.job: job(spark, args.data_dir, **options)}
        )


def _show(args: argparse.Namespace) -> None:
    """Show the first rows of a published table as it stands."""
    TableStore(build_session(), args.output_dir).read(args.table).show(truncate=60)


def _search(args: argparse.Namespace) -> None:
    """Look concepts up in the index that the job term_word_index has published."""
    index = TableStore(build_session(), args.index_dir)
    search(index, args.text, args.dialect).show(truncate=False)


def _profile(args: argparse.Namespace) -> Profile:
    if not args.profile:
        return DEFAULT_PROFILE
    return Profile(**json.loads(Path(args.profile).read_text(encoding="utf-8")))


def _id_list(text: str) -> list[str]:
    return text.split(",") if text else []


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., None], *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    flatten = add(_flatten, "input_dir", "output_dir")
    check = add(_check, "input_dir")
    load = add(_load, "input_dir", "data_dir")
    add(_jobs)
    run = add(_run, "job", "data_dir", "output_dir")
    add(_show, "output_dir", "table")
    add(_search, "index_dir", "dialect", "text")

    for selecting in (flatten, run):
        selecting.add_argument(
            "--id-filter", type=_id_list, help="concept ids joined by commas"
        )
        selecting.add_argument(
            "--limit",
            type=int,
            help="keep the first N concepts; 0 keeps all, -N drops the last N",
        )
    for loading in (flatten, load):
        switch = argparse.BooleanOptionalAction
        loading.add_argument(
            "--validate", action=switch, default=True, help="check every row"
        )
        loading.add_argument(
            "--strict", action="store_true", help="stop if any row is invalid"
        )
    for reading in (flatten, check, load):
        reading.add_argument(
            "--profile", help="a JSON file of path_pattern, file_patterns, labels"
        )
    run.add_argument(
        "--moment", type=datetime.fromisoformat, help="a time, in UTC unless it says"
    )
    run.add_argument(
        "--sufficient-status", help="the status code of sufficiently defined concepts"
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        default=AVAILABLE_NOW.files_per_batch,
        help="for a stream",
    )
    run.add_argument(
        "--poll-every", help="keep a stream running, as in --poll-every '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1, after logging why, if the input is missing or refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0
