"""Run one operator over a folder with `documents`, `labels` and `embeddings` as Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caselake.llm import queries

JOBS = {
    "language": queries.predicted_languages,
    "toxicity": queries.toxicity_scores,
    "likelihood": queries.language_model_scores,
    "duplicates": queries.duplicate_documents,
    "fingerprints": queries.document_fingerprints,
    "embedding-duplicates": queries.duplicate_embeddings,
    "mix": queries.source_mix,
    "token-ids": queries.token_ids,
    "token-trees": queries.token_trees,
    "shards": queries.shard_layout,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m caselake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, query in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"caselake {args.job}").getOrCreate()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
