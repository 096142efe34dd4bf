"""Command-line entry point for running a corpus query on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tripmart.llm import queries
from tripmart.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_sample,
    queries.document_toxicity,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.source_mix,
    queries.document_tokens,
    queries.nearest_sign_codes,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tripmart.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("source", help="the folder of the tables")
        subparser.add_argument(
            "--output", help="write Parquet to this new folder instead of showing"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.source)
    if args.output:
        result_df.write.mode("errorifexists").parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
