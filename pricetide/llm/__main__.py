"""Run a corpus query on a folder of datasets, and show or save its result."""

import argparse
from collections.abc import Sequence

from pricetide.llm import queries
from pricetide.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.fertility_verdicts,
        queries.near_duplicate_groups,
        queries.page_texts,
        queries.quality_scores,
        queries.secret_findings,
        queries.source_mix,
        queries.substring_dedup,
        queries.suffix_array_dedup,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    parser = argparse.ArgumentParser(prog="pricetide.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of datasets")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
