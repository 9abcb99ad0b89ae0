"""Run a corpus operator over a data folder and save its result."""

import argparse
from collections.abc import Sequence

from airtally.llm import queries
from airtally.session import build_session

COMMANDS = {
    "mix": queries.mixed_documents,
    "dedup-lines": queries.deduplicated_lines,
    "extract": queries.page_main_texts,
    "quality": queries.document_quality,
    "licenses": queries.document_licenses,
    "neighbours": queries.embedding_neighbours,
    "near-duplicates": queries.near_duplicate_documents,
    "languages": queries.corpus_languages,
    "chats": queries.formatted_conversations,
    "tokens": queries.token_digests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="python -m airtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.query.__name__), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
