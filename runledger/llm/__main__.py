"""Apply one corpus operator to a data folder and store its result. Exits with 0 on success and 1 on failure."""

import argparse
import sys
from collections.abc import Sequence

from runledger.jobs.runner import Runner
from runledger.llm import plans
from runledger.session import build_session
from runledger.workspace import publish

_PLANS = {
    "count-tokens": plans.word_piece_counts,
    "near-duplicates": plans.near_duplicate_documents,
    "count-links": plans.near_duplicate_links,
    "fingerprints": plans.document_fingerprints,
    "format-chats": plans.formatted_conversations,
    "near-vectors": plans.near_duplicate_embeddings,
    "personal-data": plans.personal_data,
    "toxicity": plans.toxicity_scores,
    "repeats": plans.repeated_passages,
    "mix": plans.source_mix,
    "pack": plans.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="python -m runledger.llm", description=__doc__
    )
    parser.add_argument("operator", choices=_PLANS)
    parser.add_argument("data", help="a folder of <table>.parquet tables")
    parser.add_argument("output", help="a new or empty folder")
    args = parser.parse_args(argv)
    spark = build_session(args.operator)
    plan = _PLANS[args.operator]
    return (
        Runner(spark)
        .run(args.operator, lambda: publish(plan(spark, args.data), args.output))
        .exit_code
    )


if __name__ == "__main__":
    sys.exit(main())
