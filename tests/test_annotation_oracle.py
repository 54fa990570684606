"""Annotation, vocabulary, sentiment and loading jobs against reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from corpuslens.plans import annotation as N
from corpuslens.plans import annotation_sql as Q
from corpuslens.plans import ingest as I

from .conftest import assert_same_rows, duck

CASES = [
    (N.tokenize, Q.TOKENIZE_SQL),
    (N.annotate_document, Q.ANNOTATE_DOCUMENT_SQL),
    (N.lemmatize, Q.LEMMATIZE_SQL),
    (N.correct_spelling, Q.CORRECT_SPELLING_SQL),
    (N.fit_pos_tagger, Q.FIT_POS_TAGGER_SQL),
    (N.tag_pos, Q.TAG_POS_SQL),
    (N.pos_tag_distribution, Q.POS_TAG_DISTRIBUTION_SQL),
    (N.word_frequencies, Q.WORD_FREQUENCIES_SQL),
    (N.top_words, Q.TOP_WORDS_SQL),
    (N.lemma_frequencies, Q.LEMMA_FREQUENCIES_SQL),
    (N.spelling_error_rate_by_file, Q.SPELLING_ERROR_RATE_BY_FILE_SQL),
    (N.fit_sentiment_weights, Q.FIT_SENTIMENT_WEIGHTS_SQL),
    (N.evaluate_sentiment, Q.EVALUATE_SENTIMENT_SQL),
    (I.clean_labelled_texts, Q.CLEAN_LABELLED_TEXTS_SQL),
    (I.quarantine_bad_lines, Q.QUARANTINE_BAD_LINES_SQL),
    (I.load_corpus_lines, Q.LOAD_CORPUS_LINES_SQL),
    (I.register_corpus_files, Q.REGISTER_CORPUS_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, oracle_dir, job, sql):
    assert_same_rows(job(spark, oracle_dir), duck(oracle_dir), sql)
