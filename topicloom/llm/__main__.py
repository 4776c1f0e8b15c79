"""Run one operator on a directory of tables: ``python -m topicloom.llm JOB --input ... --output ...``."""

from topicloom import cli
from topicloom.llm import queries

JOBS = (
    queries.scan_secrets,
    queries.store_token_ids,
    queries.format_chats,
    queries.link_embeddings,
    queries.filter_urls,
    queries.link_documents,
    queries.report_contamination,
    queries.score_quality,
    queries.round_trip_pieces,
    queries.report_repeats,
)

if __name__ == "__main__":
    cli.main(jobs_by_name={job.__name__: job for job in JOBS})
