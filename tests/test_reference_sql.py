"""Every job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from tests.sqlcheck import same_rows
from wordmill.plans import feed, keyed, search

CASES = {
    "word_count": (feed.word_count, feed.WORD_COUNT_SQL),
    "tokenize_whitespace": (feed.tokenize_whitespace, feed.TOKENIZE_WHITESPACE_SQL),
    "normalize_text": (feed.normalize_text, feed.NORMALIZE_TEXT_SQL),
    "tokenize_normalized": (feed.tokenize_normalized, feed.TOKENIZE_NORMALIZED_SQL),
    "normalized_word_count": (feed.normalized_word_count, feed.NORMALIZED_WORD_COUNT_SQL),
    "word_count_tsv": (feed.word_count_tsv, feed.WORD_COUNT_SQL),
    "word_count_sorted_files": (feed.word_count_sorted_files, feed.WORD_COUNT_SQL),
    "producer_word_counts": (feed.producer_word_counts, feed.PRODUCER_WORD_COUNTS_SQL),
    "summed_producer_counts": (feed.summed_producer_counts, feed.WORD_COUNT_SQL),
    "daily_word_counts": (feed.daily_word_counts, feed.DAILY_WORD_COUNTS_SQL),
    "top_words": (feed.top_words, feed.TOP_WORDS_SQL),
    "top_words_per_producer": (feed.top_words_per_producer, feed.TOP_WORDS_PER_PRODUCER_SQL),
    "document_frequency": (feed.document_frequency, feed.DOCUMENT_FREQUENCY_SQL),
    "case_variant_groups": (feed.case_variant_groups, feed.CASE_VARIANT_GROUPS_SQL),
    "zipf_fit": (feed.zipf_fit, feed.ZIPF_FIT_SQL),
    "heaps_fit": (feed.heaps_fit, feed.HEAPS_FIT_SQL),
    "producer_ingest_summary": (feed.producer_ingest_summary, feed.PRODUCER_INGEST_SUMMARY_SQL),
    "late_feed_files": (feed.late_feed_files, feed.LATE_FEED_FILES_SQL),
    "ingest_rate_by_hour": (feed.ingest_rate_by_hour, feed.INGEST_RATE_BY_HOUR_SQL),
    "vocabulary_growth_by_day": (feed.vocabulary_growth_by_day, feed.VOCABULARY_GROWTH_BY_DAY_SQL),
    "resent_feed_files": (feed.resent_feed_files, feed.RESENT_FEED_FILES_SQL),
    "next_word_frequencies": (feed.next_word_frequencies, feed.NEXT_WORD_FREQUENCIES_SQL),
    "trending_words": (feed.trending_words, feed.TRENDING_WORDS_SQL),
    "line_rarity": (search.line_rarity, search.LINE_RARITY_SQL),
    "word_completions": (search.word_completions, search.WORD_COMPLETIONS_SQL),
    "spelling_suggestions": (search.spelling_suggestions, search.SPELLING_SUGGESTIONS_SQL),
    "ranked_search": (search.ranked_search, search.RANKED_SEARCH_SQL),
    "entry_history": (keyed.entry_history, keyed.ENTRY_HISTORY_SQL),
    "upsert_overwrite": (keyed.upsert_overwrite, keyed.UPSERT_OVERWRITE_SQL),
    "insert_if_absent": (keyed.insert_if_absent, keyed.INSERT_IF_ABSENT_SQL),
    "merge_add": (keyed.merge_add, keyed.MERGE_ADD_SQL),
    "apply_change_log": (keyed.apply_change_log, keyed.APPLY_CHANGE_LOG_SQL),
    "change_log_quarantine": (keyed.change_log_quarantine, keyed.CHANGE_LOG_QUARANTINE_SQL),
    "delta_quarantine": (keyed.delta_quarantine, keyed.DELTA_QUARANTINE_SQL),
    "repeated_shard_sends": (keyed.repeated_shard_sends, keyed.REPEATED_SHARD_SENDS_SQL),
    "batch_delta_totals": (keyed.batch_delta_totals, keyed.BATCH_DELTA_TOTALS_SQL),
    "entries_after_each_batch": (keyed.entries_after_each_batch, keyed.ENTRIES_AFTER_EACH_BATCH_SQL),
    "apply_count_deltas": (keyed.apply_count_deltas, keyed.APPLY_COUNT_DELTAS_SQL),
    "concurrent_delta_loads": (keyed.concurrent_delta_loads, keyed.APPLY_COUNT_DELTAS_SQL),
    "keyed_table_listing": (keyed.keyed_table_listing, keyed.KEYED_TABLE_LISTING_SQL),
    "keyed_table_count": (keyed.keyed_table_count, keyed.KEYED_TABLE_COUNT_SQL),
    "keyed_table_export": (keyed.keyed_table_export, keyed.KEYED_TABLE_LISTING_SQL),
    "keyed_table_roundtrip": (keyed.keyed_table_roundtrip, keyed.KEYED_TABLE_SCAN_SQL),
    "export_totals_tsv": (keyed.export_totals_tsv, keyed.EXPORT_TOTALS_TSV_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.exists(data_dir):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    ok, why = same_rows(job(spark, data_dir), data_dir, sql)
    assert ok, why
