"""Apply one corpus operator to the tables of a folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from studylake.llm import queries
from studylake.session import build_session

COMMANDS = {
    "filter-urls": queries.url_verdicts,
    "extract-pages": queries.page_main_texts,
    "identify-languages": queries.language_predictions,
    "check-quality": queries.quality_verdicts,
    "score-perplexity": queries.language_model_scores,
    "score-toxicity": queries.toxicity_scores,
    "find-near-duplicates": queries.near_duplicate_classes,
    "find-repeats": queries.repeated_span_removal,
    "find-benchmarks": queries.benchmark_contamination,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="studylake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with documents, pages, benchmark and labels",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
