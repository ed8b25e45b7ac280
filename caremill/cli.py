"""Command-line interface: ``python -m caremill JOB DATA_DIR [options]``.

Each public function in a ``jobs`` module becomes a subcommand, with its keyword parameters exposed
as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from caremill.plans.adhoc import jobs as adhoc
from caremill.plans.claims import jobs as claims
from caremill.plans.gaps import jobs as gaps
from caremill.plans.gaps.rules import GapConfig, load_config
from caremill.plans.matching import jobs as matching
from caremill.plans.models import jobs as models
from caremill.plans.organisation import jobs as organisation
from caremill.plans.patients import jobs as patients
from caremill.plans.students import jobs as students
from caremill.scratch import scratch_scope
from caremill.session import build_session
from caremill.streaming import jobs as streaming

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    gaps, matching, claims, patients, organisation, students, models, adhoc, streaming
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _yes_or_no(text: str) -> bool:
    return bool(["no", "yes"].index(text))


def _integers(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(","))


_OPTION_PARSERS = {
    str: str,
    str | None: lambda text: text or None,
    int: int,
    bool: _yes_or_no,
    date: date.fromisoformat,
    datetime: _instant,
    tuple[int, ...]: _integers,
    GapConfig: load_config,
}
_OPTION_HELP = {
    GapConfig: "a JSON file of overrides",
    bool: "yes or no; default: %(default)s",
}


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caremill", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the source tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_PARSERS[param.annotation],
                default=param.default,
                help=_OPTION_HELP.get(param.annotation, "default: %(default)s"),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the requested job, then write its result to Parquet or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("caremill").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=False)
