"""Run one corpus operator over a data folder: ``python -m tillgate.llm --help``."""

import argparse

from tillgate.llm import queries
from tillgate.llm.chat import format_conversations
from tillgate.llm.tables import read_corpus
from tillgate.plans.workspace import releasing_stages
from tillgate.session import build_session

COMMANDS = {
    "embedding-duplicates": queries.embedding_duplicates,
    "personal-data": queries.personal_data,
    "licenses": queries.license_mentions,
    "toxicity": queries.toxicity_scores,
    "encode": queries.piece_encodings,
    "text-duplicates": queries.simhash_groups,
    "shards": queries.shard_assignments,
    "urls": queries.url_verdicts,
    "benchmark-leaks": queries.benchmark_leaks,
    "chats": lambda spark, data_dir: format_conversations(
        read_corpus(spark, data_dir, "conversations")
    ),
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="tillgate.llm", description="Run one corpus operator over a data folder."
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    spark = build_session(f"tillgate {options.command}")
    with releasing_stages(spark):
        COMMANDS[options.command](spark, options.data_dir).write.parquet(options.output)
