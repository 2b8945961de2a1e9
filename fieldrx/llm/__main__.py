"""Apply one of the corpus operators to a corpus folder."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from fieldrx.llm.queries import JOBS
from fieldrx.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("fieldrx.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
