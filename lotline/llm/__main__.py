"""Command-line interface: ``python -m lotline.llm <job> <source> <result>``."""

import argparse

from lotline.llm import queries
from lotline.session import build_session
from lotline.workspace import staging_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.secret_spans,
        queries.personal_data_spans,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.source_mixture,
        queries.packed_pieces,
        queries.training_shards,
    )
}


def main() -> None:
    """Run the selected job and write its output."""
    parser = argparse.ArgumentParser(
        prog="lotline.llm", description="Run a job on a corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("result", help="new folder for the report, or for the shards")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    job = JOBS[args.job]
    with build_session(args.local) as spark, staging_scope(spark):
        if job is queries.training_shards:
            job(spark, args.source, args.result)
        else:
            job(spark, args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
