"""Apply one operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from loadloom.llm import queries
from loadloom.session import create_session
from loadloom.sources.scratch import scratch_scope

JOBS = (
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.exact_duplicates,
    queries.chat_texts,
    queries.toxicity_scores,
    queries.token_counts,
    queries.jaccard_components,
    queries.quality_scores,
    queries.token_digests,
    queries.language_model_scores,
    queries.shared_beginnings,
    queries.repaired_conversations,
    queries.deduplicated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loadloom.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    options = parser.parse_args(argv)
    spark = create_session(options.master)
    with scratch_scope(spark):
        options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
