"""Run a corpus query on a directory of tables: ``python -m widelogit.llm``."""

import argparse
from collections.abc import Sequence

from widelogit.llm.queries import assembly, classifiers, cleaning, similarity
from widelogit.session import build_session
from widelogit.sources.tables import write_table

QUERIES = [
    classifiers.language_id,
    classifiers.toxicity,
    cleaning.personal_data,
    cleaning.line_dedup,
    cleaning.benchmark_contamination,
    cleaning.repaired_conversations,
    similarity.jaccard_components,
    similarity.warc_revisits,
    similarity.nearest_neighbours,
    assembly.source_mix,
    assembly.bpe_round_trip,
    assembly.dataset_manifest,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result."""
    parser = argparse.ArgumentParser(
        prog="widelogit.llm", description="Prepare text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument("data_dir", help="folder of Parquet tables")
        subparser.add_argument("result", help="folder for the result table")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(
        args.query(build_session(args.query.__name__), args.data_dir), args.result
    )


if __name__ == "__main__":
    main()
