"""Run a corpus job over a data folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from feedmart.llm import jobs
from feedmart.session import start_session

JOBS = [
    jobs.edit_copy_classes,
    jobs.embedding_neighbours,
    jobs.token_records,
    jobs.secret_findings,
    jobs.packed_pieces,
    jobs.packed_sequences,
    jobs.page_articles,
    jobs.toxicity_scores,
    jobs.near_duplicate_classes,
    jobs.quality_scores,
    jobs.source_mix,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with the input tables",
        )
        job_parser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        for param_name in list(inspect.signature(job).parameters)[2:]:
            job_parser.add_argument(
                f"--{param_name.removesuffix('_dir')}", dest=param_name
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    result_df = job(start_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
