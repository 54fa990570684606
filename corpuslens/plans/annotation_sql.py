"""Reference SQL (DuckDB dialect) for annotation, vocabulary, sentiment and
loading jobs in ``corpuslens.plans.annotation`` and ``corpuslens.plans.ingest``.

DuckDB's regular expressions lack look-behind, so jobs that mask sentence
dots have no statement here; the Unicode white-space set is spelled out.
"""

from corpuslens.plans.corpus_sql import CURRENT_LINES_CTE

_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD_RE = r"[\p{L}\p{N}]+(?:'\p{L}+)*"
TOKEN_RE = WORD_RE + r"|[^\p{L}\p{N}" + _WS + "]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _lower(expr: str) -> str:
    """Unicode lower-casing with the final-sigma rule, as Java and Spark apply it."""
    return rf"lower(regexp_replace({expr}, '(\p{{L}})Σ($|[^\p{{L}}])', '\1ς\2', 'g'))"


TOKENS_CTE = CURRENT_LINES_CTE + f""",
toks AS (
  SELECT file_id, line_no, unnest(generate_series(0, len(ts) - 1))::INT AS token_no,
         unnest(ts) AS token
  FROM (SELECT file_id, line_no, regexp_extract_all(raw_line, {_q(TOKEN_RE)}) AS ts
        FROM cur WHERE raw_line IS NOT NULL)
)"""

WORDS_CTE = CURRENT_LINES_CTE + f""",
words AS (
  SELECT file_id, line_no, {_lower('unnest(regexp_extract_all(raw_line, ' + _q(WORD_RE) + '))')} AS word
  FROM cur WHERE raw_line IS NOT NULL
)"""

LEMMAS_CTE = """
lemmas AS (
  SELECT lower(trim(form, ' ')) AS form, min(lower(trim(lemma, ' '))) AS lemma
  FROM lemma_forms GROUP BY 1
)"""

KNOWN_CTE = """
known AS (SELECT lower(trim(word, ' ')) AS word, sum(n) AS n FROM dictionary_words GROUP BY 1)"""

TAGGER_CTE = r"""
tagged AS (SELECT DISTINCT sentence_id, token_no, word, tag FROM tagged_tokens),
tag_rows AS (SELECT lower(word) AS w, upper(trim(tag, ' ')) AS tag FROM tagged WHERE tag IS NOT NULL),
keyed AS (
  SELECT 'word' AS kind, w AS key, tag FROM tag_rows
  UNION ALL
  SELECT 'suffix', right(w, 3), tag FROM tag_rows WHERE regexp_full_match(w, '\p{L}{4,}')
),
tag_counts AS (SELECT kind, key, tag, count(*) AS n FROM keyed GROUP BY ALL),
model AS (
  SELECT kind, key, tag, n::BIGINT AS n, n_total::BIGINT AS n_total FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, key ORDER BY n DESC, tag) AS rn,
           sum(n) OVER (PARTITION BY kind, key) AS n_total
    FROM tag_counts) WHERE rn = 1
)"""

_TAG_OF_T = r"""coalesce(wt.tag,
    CASE WHEN regexp_full_match(t, '\p{Nd}+') THEN 'CD'
         WHEN t IN ('.', '!', '?') THEN '.'
         WHEN t = ',' THEN ','
         WHEN length(t) = 1 AND NOT regexp_matches(t, '[\p{L}\p{N}]') THEN 'SYM' END,
    st.tag, 'NN')"""

_TAG_JOINS = r"""
LEFT JOIN (SELECT key, tag FROM model WHERE kind = 'word') wt ON wt.key = t
LEFT JOIN (SELECT key, tag FROM model WHERE kind = 'suffix') st
  ON st.key = CASE WHEN regexp_full_match(t, '\p{L}{4,}') THEN right(t, 3) END"""

TOKENIZE_SQL = "WITH " + TOKENS_CTE + """
SELECT file_id, line_no, token_no, token FROM toks"""

ANNOTATE_DOCUMENT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_id, line_no, CASE WHEN raw_line IS NULL THEN []
  ELSE [{'begin': 0, 'end': (length(raw_line) - 1)::INT, 'result': raw_line}] END AS document
FROM cur"""

LEMMATIZE_SQL = "WITH " + TOKENS_CTE + "," + LEMMAS_CTE + """
SELECT file_id, line_no, token_no, token, coalesce(lemmas.lemma, lt) AS lemma
FROM (SELECT *, """ + _lower("token") + """ AS lt FROM toks) LEFT JOIN lemmas ON lemmas.form = lt"""

CORRECT_SPELLING_SQL = "WITH " + TOKENS_CTE + "," + KNOWN_CTE + r""",
unknown AS (
  SELECT DISTINCT lower(token) AS t FROM toks
  WHERE regexp_full_match(lower(token), '\p{L}+') AND length(lower(token)) BETWEEN 3 AND 30
    AND lower(token) NOT IN (SELECT word FROM known)
),
ud AS (SELECT t, i, substr(t, 1, i - 1) || substr(t, i + 1) AS k
       FROM unknown, range(1, 32) r(i) WHERE i <= length(t)),
kd AS (SELECT word, n, i, substr(word, 1, i - 1) || substr(word, i + 1) AS k
       FROM known, range(1, 33) r(i) WHERE i <= length(word) AND length(word) BETWEEN 2 AND 31),
cand AS (
  SELECT ud.t, kd.word, kd.n FROM ud JOIN kd ON ud.k = kd.k AND ud.i = kd.i
    WHERE length(kd.word) = length(ud.t) AND kd.word <> ud.t
  UNION ALL SELECT ud.t, known.word, known.n FROM ud JOIN known ON ud.k = known.word
  UNION ALL SELECT unknown.t, kd.word, kd.n FROM unknown JOIN kd ON unknown.t = kd.k
),
best AS (SELECT t, first(word ORDER BY n DESC, word) AS word FROM cand GROUP BY t)
SELECT file_id, line_no, token_no, token, coalesce(best.word, lt) AS corrected
FROM (SELECT *, """ + _lower("token") + """ AS lt FROM toks) LEFT JOIN best ON best.t = lt"""

FIT_POS_TAGGER_SQL = "WITH " + TAGGER_CTE + """
SELECT kind, key, tag, n, n_total FROM model"""

TAG_POS_SQL = "WITH " + TOKENS_CTE + "," + TAGGER_CTE + f""",
lt AS (SELECT *, lower(token) AS t FROM toks)
SELECT file_id, line_no, token_no, token, {_TAG_OF_T} AS tag
FROM lt {_TAG_JOINS}"""

POS_TAG_DISTRIBUTION_SQL = "WITH " + TOKENS_CTE + "," + TAGGER_CTE + f""",
lt AS (SELECT lower(token) AS t FROM toks),
tagged_tokens_out AS (SELECT {_TAG_OF_T} AS tag FROM lt {_TAG_JOINS})
SELECT tag, count(*)::BIGINT AS n_tokens, (count(*) / sum(count(*)) OVER ())::DOUBLE AS share
FROM tagged_tokens_out GROUP BY tag"""

WORD_FREQUENCIES_SQL = "WITH " + WORDS_CTE + """
SELECT word, count(*)::BIGINT AS n, count(DISTINCT (file_id, line_no))::BIGINT AS n_lines,
       count(DISTINCT file_id)::BIGINT AS n_files
FROM words GROUP BY word"""

TOP_WORDS_SQL = "WITH " + WORDS_CTE + """
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM (
  SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
ORDER BY n DESC, word LIMIT 100"""

LEMMA_FREQUENCIES_SQL = "WITH " + WORDS_CTE + "," + LEMMAS_CTE + """
SELECT coalesce(lemmas.lemma, words.word) AS lemma, count(*)::BIGINT AS n,
       count(DISTINCT words.word)::BIGINT AS n_forms
FROM words LEFT JOIN lemmas ON lemmas.form = words.word GROUP BY 1"""

SPELLING_ERROR_RATE_BY_FILE_SQL = "WITH " + WORDS_CTE + "," + KNOWN_CTE + r"""
SELECT file_id, count(*)::BIGINT AS n_checked,
       count(*) FILTER (WHERE word NOT IN (SELECT word FROM known))::BIGINT AS n_unknown,
       (count(*) FILTER (WHERE word NOT IN (SELECT word FROM known)) / count(*))::DOUBLE
         AS unknown_rate
FROM words WHERE regexp_full_match(word, '\p{L}+') AND length(word) BETWEEN 3 AND 30
GROUP BY file_id"""

VALID_TEXTS_CTE = """
valid AS (
  SELECT text_id, text, lower(trim(label, ' ')) AS label FROM labelled_texts
  WHERE text IS NOT NULL AND lower(trim(label, ' ')) IN ('positive', 'negative')
)"""

FIT_SENTIMENT_WEIGHTS_SQL = "WITH " + VALID_TEXTS_CTE + f""",
w AS (SELECT label, lower(unnest(regexp_extract_all(text, {_q(WORD_RE)}))) AS word FROM valid),
pw AS (SELECT word, count(*) FILTER (WHERE label = 'positive') AS c_pos,
              count(*) FILTER (WHERE label = 'negative') AS c_neg FROM w GROUP BY word),
tot AS (SELECT sum(c_pos) AS tp, sum(c_neg) AS tn, count(*) AS v FROM pw)
SELECT 'word' AS kind, word, (ln((c_pos + 1) / (tp + v)) - ln((c_neg + 1) / (tn + v)))::DOUBLE
  AS weight FROM pw, tot
UNION ALL
SELECT 'prior', NULL, ln((count(*) FILTER (WHERE label = 'positive'))
                         / (count(*) FILTER (WHERE label = 'negative')))::DOUBLE FROM valid"""

EVALUATE_SENTIMENT_SQL = "WITH " + VALID_TEXTS_CTE + f""",
train AS (SELECT * FROM valid WHERE text_id % 5 <> 0),
test AS (SELECT * FROM valid WHERE text_id % 5 = 0),
w AS (SELECT label, lower(unnest(regexp_extract_all(text, {_q(WORD_RE)}))) AS word FROM train),
pw AS (SELECT word, count(*) FILTER (WHERE label = 'positive') AS c_pos,
              count(*) FILTER (WHERE label = 'negative') AS c_neg FROM w GROUP BY word),
tot AS (SELECT sum(c_pos) AS tp, sum(c_neg) AS tn, count(*) AS v FROM pw),
weights AS (SELECT word, ln((c_pos + 1) / (tp + v)) - ln((c_neg + 1) / (tn + v)) AS weight
            FROM pw, tot),
prior AS (SELECT ln((count(*) FILTER (WHERE label = 'positive'))
                    / (count(*) FILTER (WHERE label = 'negative'))) AS p FROM train),
occ AS (SELECT text_id, lower(unnest(regexp_extract_all(text, {_q(WORD_RE)}))) AS word FROM test),
scores AS (SELECT test.text_id, test.label,
                  (SELECT p FROM prior) + coalesce(sum(weights.weight), 0) AS score
           FROM test LEFT JOIN occ USING (text_id) LEFT JOIN weights USING (word)
           GROUP BY test.text_id, test.label)
SELECT count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE (CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END) = label)
         ::BIGINT AS n_correct,
       (count(*) FILTER (WHERE (CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END) = label)
         / count(*))::DOUBLE AS accuracy
FROM scores"""

CLEAN_LABELLED_TEXTS_SQL = "WITH " + VALID_TEXTS_CTE + """
SELECT text_id, text, label,
       (count(DISTINCT label) OVER (PARTITION BY text)) > 1 AS conflict
FROM valid"""

QUARANTINE_BAD_LINES_SQL = """
SELECT file_id, line_no, line, loaded_at,
       CASE WHEN file_id NOT IN (SELECT file_id FROM corpus_files) THEN 'unknown_file'
            ELSE 'null_line' END AS reason
FROM corpus_lines
WHERE file_id NOT IN (SELECT file_id FROM corpus_files) OR line IS NULL"""

LOAD_CORPUS_LINES_SQL = """
SELECT file_id, line_no, line, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY loaded_at DESC) AS rn
  FROM corpus_lines WHERE file_id IN (SELECT file_id FROM corpus_files) AND line IS NOT NULL
) WHERE rn = 1"""

REGISTER_CORPUS_FILES_SQL = """
SELECT file_id, trim(path, ' ') AS path, collection, lower(trim(lang, ' ')) AS lang, added_at,
       (row_number() OVER (ORDER BY file_id) - 1)::BIGINT AS read_order
FROM (SELECT DISTINCT * FROM corpus_files)"""
