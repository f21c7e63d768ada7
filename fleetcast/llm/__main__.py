"""Run a corpus operator on a data directory: ``python -m fleetcast.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from fleetcast import create_session
from fleetcast.llm.queries import JOBS
from fleetcast.llm.tables import require_new_output


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result to a new Parquet table."""
    parser = ArgumentParser(
        prog="fleetcast.llm", description="Prepare text corpora for training."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument("output", help="a folder that does not exist yet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = create_session(args.master)
    require_new_output(spark, args.output)
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
