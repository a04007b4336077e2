"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse

from editlens.llm import queries
from editlens.runtime import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.languages,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.document_tokens,
    queries.source_mix,
    queries.formatted_chats,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="editlens.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="folder of NAME.parquet inputs")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(args.query), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
