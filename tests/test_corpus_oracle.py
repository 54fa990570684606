"""Line, book and statistics jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from corpuslens.plans import corpus as C
from corpuslens.plans import corpus_sql as Q

from .conftest import assert_same_rows, duck

CASES = [
    (C.corpus_statistics, Q.CORPUS_STATISTICS_SQL),
    (C.assemble_books, Q.ASSEMBLE_BOOKS_SQL),
    (C.build_books_frame, Q.BUILD_BOOKS_SQL),
    (C.clean_books, Q.CLEAN_BOOKS_SQL),
    (C.read_lines_in_order, Q.READ_LINES_IN_ORDER_SQL),
    (C.flag_book_starts, Q.FLAG_BOOK_STARTS_SQL),
    (C.head_lines, Q.HEAD_LINES_SQL),
    (C.concat_lines_by_book, Q.CONCAT_LINES_BY_BOOK_SQL),
    (C.trim_text, Q.TRIM_TEXT_SQL),
    (C.normalize_whitespace, Q.NORMALIZE_WHITESPACE_SQL),
    (C.strip_metadata, Q.STRIP_METADATA_SQL),
    (C.word_count_fields, Q.WORD_COUNT_FIELDS_SQL),
    (C.word_count_jvm, Q.WORD_COUNT_JVM_SQL),
    (C.word_count_tokens, Q.WORD_COUNT_TOKENS_SQL),
    (C.filter_min_words, Q.FILTER_MIN_WORDS_SQL),
    (C.length_frequencies, Q.LENGTH_FREQUENCIES_SQL),
    (C.length_histogram_fixed, Q.LENGTH_HISTOGRAM_FIXED_SQL),
    (C.top_books, Q.TOP_BOOKS_SQL),
    (C.sentence_length_frequencies, Q.SENTENCE_LENGTH_FREQUENCIES_SQL),
    (C.per_file_statistics, Q.PER_FILE_STATISTICS_SQL),
    (C.books_by_collection_language, Q.BOOKS_BY_COLLECTION_LANGUAGE_SQL),
    (C.collection_length_summary, Q.COLLECTION_LENGTH_SUMMARY_SQL),
    (C.duplicate_books, Q.DUPLICATE_BOOKS_SQL),
    (C.sample_books, Q.SAMPLE_BOOKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, oracle_dir, job, sql):
    assert_same_rows(job(spark, oracle_dir), duck(oracle_dir), sql)
