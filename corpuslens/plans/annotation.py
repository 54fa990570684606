"""Annotation, vocabulary and sentiment jobs over the corpus tables.

Tokens are the word and punctuation tokens of each current line of a listed
file; null lines hold none.  Words are lower-cased letter-digit runs with
their apostrophe groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.nlp import word_array
from corpuslens.functions.text import count_words_jvm
from corpuslens.operators import annotate as A
from corpuslens.operators import fragments as FR
from corpuslens.operators import pipeline_stages as P
from corpuslens.operators import sentiment as S
from corpuslens.operators import vocab as V
from corpuslens.session import stored
from corpuslens.sources.tables import load_current_lines, read_table

KEYS = ["file_id", "line_no"]
PART_KEYS = ["file_id", "chunk", "line_no"]


def _lines(spark, data_dir, null_as_empty=False):
    return load_current_lines(spark, data_dir, null_as_empty=null_as_empty)


def _tokens(spark, data_dir):
    return A.tokenize(_lines(spark, data_dir), carry=["chunk"])


def _known(spark, data_dir):
    return A.known_words(read_table(spark, data_dir, "dictionary_words"))


def _lemmas(spark, data_dir):
    return A.lemma_table(read_table(spark, data_dir, "lemma_forms"))


def _tagger(spark, data_dir):
    return A.fit_pos_tagger(read_table(spark, data_dir, "tagged_tokens"))


def _lexicon(spark, data_dir):
    return S.polarity_lexicon(read_table(spark, data_dir, "polarity_words"))


def _words(spark, data_dir):
    return V.line_words(_lines(spark, data_dir))


def annotate_document(spark, data_dir):
    """file_id, line_no, document."""
    return A.annotate_document(_lines(spark, data_dir))


def detect_sentences(spark, data_dir):
    """file_id, line_no, sentence_no, sentence."""
    return A.detect_sentences(_lines(spark, data_dir))


def tokenize(spark, data_dir):
    """file_id, line_no, token_no, token."""
    return A.tokenize(_lines(spark, data_dir))


def correct_spelling(spark, data_dir):
    """file_id, line_no, token_no, token, corrected."""
    known = _known(spark, data_dir)
    return (A.annotate_tokens(_lines(spark, data_dir), lambda w: A.correct_words(w, known))
            .select(*KEYS, "token_no", "token", "corrected"))


def lemmatize(spark, data_dir):
    """file_id, line_no, token_no, token, lemma."""
    lemmas = _lemmas(spark, data_dir)
    return (A.annotate_tokens(_lines(spark, data_dir), lambda w: A.lemmatize(w, lemmas))
            .select(*KEYS, "token_no", "token", "lemma"))


def stem(spark, data_dir):
    """file_id, line_no, token_no, token, stem."""
    return (A.annotate_tokens(_lines(spark, data_dir), A.stem)
            .select(*KEYS, "token_no", "token", "stem"))


def fit_pos_tagger(spark, data_dir):
    """kind, key, tag, n, n_total."""
    return _tagger(spark, data_dir)


def tag_pos(spark, data_dir):
    """file_id, line_no, token_no, token, tag."""
    tagger = _tagger(spark, data_dir)
    return (A.annotate_tokens(_lines(spark, data_dir), lambda w: A.tag_pos(w, tagger))
            .select(*KEYS, "token_no", "token", "tag"))


def pos_tag_distribution(spark, data_dir):
    """tag, n_tokens, share: tokens are counted per distinct form before tagging."""
    forms = (_tokens(spark, data_dir).groupBy(F.lower("token").alias("t"))
             .agg(F.count(F.lit(1)).alias("c")))
    tagged = A.tag_words(forms, _tagger(spark, data_dir), "t")
    per_tag = tagged.groupBy("tag").agg(F.sum("c").alias("n_tokens"))
    # The total is a one-row aggregate of the same grouping in the same plan,
    # so Spark computes the per-tag counts once and reuses their exchange.
    one = F.lit(0).alias("_one")
    total = per_tag.agg(F.sum("n_tokens").alias("_total")).select("*", one)
    return (per_tag.select("*", one).join(F.broadcast(total), "_one")
            .select("tag", F.col("n_tokens").cast("long").alias("n_tokens"),
                    (F.col("n_tokens") / F.col("_total")).cast("double").alias("share")))


def _line_texts(spark, data_dir):
    cur = _lines(spark, data_dir, null_as_empty=True)
    return cur.select(*PART_KEYS, F.col("line").alias("text"))


def annotate(spark, data_dir):
    """file_id, line_no, text and the seven annotation layers of every line."""
    return P.annotate(_line_texts(spark, data_dir), KEYS, _known(spark, data_dir),
                      _lemmas(spark, data_dir), _tagger(spark, data_dir), part=A.LINE_PARTS).drop("chunk")


def finish_annotations(spark, data_dir):
    """file_id, line_no, text and finished_<layer> for the seven layers."""
    annotated = annotate(spark, data_dir)
    return P.finish(annotated).select(*KEYS, "text", *[f"finished_{l}" for l in P.LAYERS])


def annotation_chain(spark, data_dir):
    """The annotator and finisher fitted and applied as one pyspark.ml pipeline."""
    texts = _line_texts(spark, data_dir)
    pipe = P.annotation_pipeline(KEYS, _known(spark, data_dir), _lemmas(spark, data_dir),
                                 _tagger(spark, data_dir), part=A.LINE_PARTS)
    return pipe.fit(texts).transform(texts).drop("chunk")


# Vocabulary --------------------------------------------------------------------

def word_frequencies(spark, data_dir):
    return V.word_frequencies(_lines(spark, data_dir))


def top_words(spark, data_dir, k: int = V.TOP_WORDS):
    return V.top_words(V.word_counts(_words(spark, data_dir)), k)


def approx_top_words(spark, data_dir, k: int = V.TOP_WORDS):
    return V.approx_top_words(_words(spark, data_dir), k)


def lemma_frequencies(spark, data_dir):
    """lemma, n, n_forms: occurrences folded onto dictionary forms."""
    counts = V.word_counts(_words(spark, data_dir))
    mapped = A.lemmatize(counts, _lemmas(spark, data_dir), source="word")
    return mapped.groupBy("lemma").agg(F.sum("n").cast("long").alias("n"),
                                       F.count(F.lit(1)).cast("long").alias("n_forms"))


def spelling_error_rate_by_file(spark, data_dir):
    """file_id, n_checked, n_unknown, unknown_rate over checkable words."""
    per_file = (_words(spark, data_dir).where(A.checkable(F.col("word")))
                .groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("c")))
    known = _known(spark, data_dir).select("word", F.lit(True).alias("_k"))
    j = per_file.join(known, "word", "left")
    n = F.sum("c")
    unknown = F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("c"))), F.lit(0))
    return j.groupBy("file_id").agg(n.cast("long").alias("n_checked"),
                                    unknown.cast("long").alias("n_unknown"),
                                    (unknown / n).cast("double").alias("unknown_rate"))


# Sentiment ---------------------------------------------------------------------

def _labels(spark, data_dir):
    cur = _lines(spark, data_dir, null_as_empty=True)
    return cur, S.sentence_labels(cur, _lexicon(spark, data_dir))


def sentence_sentiment(spark, data_dir):
    """file_id, line_no, labels."""
    _, labels = _labels(spark, data_dir)
    return labels.select(*KEYS, "labels")


def text_sentiment(spark, data_dir):
    """file_id, line_no, text, num_words, sentiment."""
    cur, labels = _labels(spark, data_dir)
    return (cur.join(labels, PART_KEYS)
            .select(*KEYS, F.col("line").alias("text"), count_words_jvm("line").alias("num_words"),
                    S.first_label(F.col("labels")).alias("sentiment")))


def sentiment_by_file(spark, data_dir):
    """file_id, n_positive, n_negative, n_neutral."""
    _, labels = _labels(spark, data_dir)
    s = S.first_label(F.col("labels"))
    return labels.groupBy("file_id").agg(
        *[F.count(F.when(s == lab, 1)).cast("long").alias(f"n_{lab}")
          for lab in ("positive", "negative", "neutral")])


def _valid_texts(spark, data_dir):
    return S.valid_labelled(read_table(spark, data_dir, "labelled_texts"))


def fit_sentiment_weights(spark, data_dir):
    """kind, word, weight."""
    return S.fit_naive_bayes(_valid_texts(spark, data_dir))


def evaluate_sentiment(spark, data_dir):
    """n_test, n_correct, accuracy on the held-out fifth."""
    return S.evaluate_holdout(_valid_texts(spark, data_dir))


def fragment_sentiment_report(spark, data_dir):
    """The annotation job over fragments of every line.

    Output per fragment: file_id, line_no, fragment_no, text, num_words, the
    seven finished layers, sentiment (first lexicon-labelled sentence, else
    neutral) and model_sentiment (naive Bayes fitted on the labelled texts).
    """
    frags = FR.fragment_word_counts(FR.split_fragments(_lines(spark, data_dir, True), carry=["chunk"]))
    keys = [*PART_KEYS, "fragment_no"]
    labels = S.sentence_labels(frags, _lexicon(spark, data_dir), keys=keys, text_col="text")
    # Read from a table, the weights have a known size, and Spark needn't shuffle the words.
    model = stored(S.fit_naive_bayes(_valid_texts(spark, data_dir)), "sentiment-weights")
    scored = S.score_texts(frags.withColumn("_id", F.struct(*keys)), model, key="_id")
    scored = scored.select(*[F.col("_id")[k].alias(k) for k in keys],
                           F.when(F.col("score") >= 0, "positive").otherwise("negative")
                           .alias("model_sentiment"))
    # Sentiment is joined to the plain texts, which are far smaller than their annotations.
    judged = stored(frags.join(labels, keys, "left").join(scored, keys, "left")
                    .select(*keys, "text", "num_words", S.first_label(F.col("labels")).alias("sentiment"),
                            "model_sentiment"), "judged-fragments")
    annotated = P.annotate(judged, keys, _known(spark, data_dir), _lemmas(spark, data_dir),
                           _tagger(spark, data_dir), part=A.LINE_PARTS)
    return P.finish(annotated).select(*KEYS, "fragment_no", "text", "num_words",
                                      *[f"finished_{l}" for l in P.LAYERS], "sentiment", "model_sentiment")
