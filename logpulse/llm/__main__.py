"""Command-line entry point for the corpus jobs: python -m logpulse.llm JOB DATA_DIR OUTPUT."""

import argparse
from collections.abc import Sequence

from logpulse.llm import plans
from logpulse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        plans.document_fingerprints,
        plans.quality_scores,
        plans.sentence_span_dedup,
        plans.document_languages,
        plans.warc_round_trip,
        plans.url_verdicts,
        plans.benchmark_contamination,
        plans.near_duplicate_groups,
        plans.stratified_shards,
        plans.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="logpulse.llm",
        description="Prepare a text corpus for training on Apache Spark.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
