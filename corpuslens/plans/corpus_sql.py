"""Reference SQL (DuckDB dialect) for the line, book and statistics jobs.

Each constant states, over the tables registered as views under their own
names, what the job of the same name in ``corpuslens.plans.corpus`` returns.
The tests run both and compare.  DuckDB's ``\\b`` is ASCII-only, so these
statements agree with the jobs on text where no non-ASCII letter touches a
publishing phrase.
"""

CURRENT_LINES_CTE = """
cur AS (
  SELECT file_id, line_no, coalesce(line, '') AS line, line AS raw_line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM corpus_lines WHERE file_id IN (SELECT file_id FROM corpus_files)
  ) WHERE rn = 1
)"""

BOOKS_CTE = CURRENT_LINES_CTE + """,
marked AS (
  SELECT *, coalesce(
      max(CASE WHEN contains(line, 'isbn') THEN line_no END)
        OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING),
      min(line_no) OVER (PARTITION BY file_id)) AS start_line
  FROM cur
),
books AS (
  SELECT * FROM (
    SELECT file_id, start_line, string_agg(line, chr(10) ORDER BY line_no) AS text,
           count(*) AS n_lines
    FROM marked GROUP BY file_id, start_line
  ) WHERE text <> ''
)"""

CLEANED_CTE = BOOKS_CTE + r""",
cleaned AS (
  SELECT file_id, start_line, regexp_replace(
      regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'),
      '\b(?:isbn|copyright|all rights reserved|printed in the u\.s\.a)\b', '', 'g') AS text
  FROM books
)"""

STATISTICS_ROWS_CTE = CLEANED_CTE + r""",
sentences AS (
  SELECT file_id, start_line, unnest(string_split(text, '.')) AS sentence FROM cleaned
),
sentence_words AS (
  SELECT file_id, start_line, regexp_split_to_array(sentence, '[ \t\n\x0B\f\r]+') AS words
  FROM sentences
)"""

CORPUS_STATISTICS_SQL = "WITH " + STATISTICS_ROWS_CTE + """
SELECT (SELECT count(*) FROM cleaned)::BIGINT AS num_books,
       count(*)::BIGINT AS num_sentences,
       coalesce(sum(len(words)), 0)::BIGINT AS num_words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(words) AS w FROM sentence_words))::BIGINT
         AS num_unique_words,
       (sum(len(words)) / count(*))::DOUBLE AS mean_words_per_sentence,
       quantile_disc(len(words), 0.5)::DOUBLE AS median_words_per_sentence
FROM sentence_words"""

ASSEMBLE_BOOKS_SQL = "WITH " + BOOKS_CTE + """
SELECT file_id, start_line, text FROM books"""

BUILD_BOOKS_SQL = "WITH " + BOOKS_CTE + """
SELECT file_id, start_line, text, n_lines::BIGINT AS n_lines FROM books"""

CLEAN_BOOKS_SQL = "WITH " + CLEANED_CTE + """
SELECT file_id, start_line, text FROM cleaned"""

READ_LINES_IN_ORDER_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_id, line_no, (row_number() OVER (ORDER BY file_id, line_no) - 1)::BIGINT AS seq, line
FROM cur"""

FLAG_BOOK_STARTS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_id, line_no, coalesce(contains(raw_line, 'isbn'), false) AS is_start FROM cur"""

HEAD_LINES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_id, line_no, line FROM cur ORDER BY file_id, line_no LIMIT 100000"""

CONCAT_LINES_BY_BOOK_SQL = "WITH " + CURRENT_LINES_CTE + """,
numbered AS (
  SELECT *, sum(CASE WHEN contains(line, 'isbn') THEN 1 ELSE 0 END)
      OVER (ORDER BY file_id, line_no ROWS UNBOUNDED PRECEDING)::BIGINT AS book_no
  FROM cur
)
SELECT book_no, string_agg(line, ' ' ORDER BY file_id, line_no) AS text, count(*)::BIGINT AS n_lines
FROM numbered GROUP BY book_no"""

TRIM_TEXT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_id, line_no, trim(raw_line, ' ') AS text FROM cur"""

NORMALIZE_WHITESPACE_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT file_id, line_no, regexp_replace(raw_line, '[ \t\n\x0B\f\r]+', ' ', 'g') AS text FROM cur"""

STRIP_METADATA_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT file_id, line_no, regexp_replace(raw_line,
    '\b(?:isbn|copyright|all rights reserved|printed in the u\.s\.a)\b', '', 'g') AS text FROM cur"""

WORD_COUNT_FIELDS_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT file_id, line_no, len(regexp_split_to_array(raw_line, '[ \t\n\x0B\f\r]+'))::BIGINT
  AS num_words FROM cur"""

WORD_COUNT_JVM_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT file_id, line_no, (CASE
    WHEN raw_line IS NULL THEN NULL
    WHEN raw_line = '' THEN 1
    WHEN regexp_full_match(raw_line, '[ \t\n\x0B\f\r]+') THEN 0
    ELSE len(regexp_split_to_array(regexp_replace(raw_line, '[ \t\n\x0B\f\r]+$', ''),
                                   '[ \t\n\x0B\f\r]+')) END)::BIGINT AS num_words
FROM cur"""

WORD_COUNT_TOKENS_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT file_id, line_no, len(regexp_extract_all(raw_line, '[^ \t\n\x0B\f\r]+'))::BIGINT AS num_words
FROM cur"""

_JVM_LEN = r"""(CASE WHEN text = '' THEN 1
    WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN 0
    ELSE len(regexp_split_to_array(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''),
                                   '[ \t\n\x0B\f\r]+')) END)::BIGINT"""

FILTER_MIN_WORDS_SQL = "WITH " + BOOKS_CTE + f"""
SELECT * FROM (SELECT file_id, start_line, {_JVM_LEN} AS num_words FROM books)
WHERE num_words >= 5000"""

LENGTH_FREQUENCIES_SQL = "WITH " + BOOKS_CTE + f"""
SELECT num_words, count(*)::BIGINT AS n_books
FROM (SELECT {_JVM_LEN} AS num_words FROM books) WHERE num_words >= 5000 GROUP BY num_words"""

_CLEAN_LEN = r"len(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'))::BIGINT"

LENGTH_HISTOGRAM_FIXED_SQL = "WITH " + CLEANED_CTE + f""",
lens AS (SELECT {_CLEAN_LEN} AS v FROM cleaned),
st AS (SELECT min(v) AS lo_v, max(v) AS hi_v, count(*) AS n FROM lens),
bins AS (
  SELECT b::INT AS bin FROM st, range(CASE WHEN hi_v = lo_v THEN 1 ELSE 50 END) t(b) WHERE n > 0
),
counted AS (
  SELECT (CASE WHEN hi_v = lo_v THEN 0
          ELSE least(49, ((v - lo_v) * 50) // (hi_v - lo_v)) END)::INT AS bin, count(*) AS c
  FROM lens, st GROUP BY 1
)
SELECT bin,
       (lo_v + bin * (hi_v - lo_v) / (CASE WHEN hi_v = lo_v THEN 1 ELSE 50 END))::DOUBLE AS lo,
       (CASE WHEN hi_v = lo_v THEN lo_v
             ELSE lo_v + (bin + 1) * (hi_v - lo_v) / 50 END)::DOUBLE AS hi,
       coalesce(c, 0)::BIGINT AS n_books
FROM bins CROSS JOIN st LEFT JOIN counted USING (bin)"""

TOP_BOOKS_SQL = "WITH " + CLEANED_CTE + f"""
SELECT (row_number() OVER (ORDER BY num_words DESC, file_id, start_line) - 1)::INT AS rank,
       file_id, start_line, num_words
FROM (SELECT file_id, start_line, {_CLEAN_LEN} AS num_words FROM cleaned)
ORDER BY num_words DESC, file_id, start_line LIMIT 10"""

SENTENCE_LENGTH_FREQUENCIES_SQL = "WITH " + STATISTICS_ROWS_CTE + """
SELECT len(words)::BIGINT AS num_words, count(*)::BIGINT AS n_sentences
FROM sentence_words GROUP BY 1"""

PER_FILE_STATISTICS_SQL = "WITH " + CLEANED_CTE + f""",
files AS (SELECT DISTINCT file_id FROM corpus_files),
ls AS (SELECT file_id, count(*) AS n_lines,
              count(*) FILTER (WHERE regexp_full_match(line, '[ \t\r]*')) AS n_blank
       FROM cur GROUP BY 1),
bs AS (SELECT file_id, count(*) AS n_books, sum({_CLEAN_LEN}) AS n_words FROM cleaned GROUP BY 1)
SELECT file_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_blank, 0)::BIGINT AS n_blank,
       coalesce(n_books, 0)::BIGINT AS n_books, coalesce(n_words, 0)::BIGINT AS n_words
FROM files LEFT JOIN ls USING (file_id) LEFT JOIN bs USING (file_id)"""

BOOKS_BY_COLLECTION_LANGUAGE_SQL = "WITH " + CLEANED_CTE + f""",
files AS (SELECT file_id, min(collection) AS collection, min(lower(trim(lang))) AS lang
          FROM corpus_files GROUP BY 1),
lens AS (SELECT file_id, {_CLEAN_LEN} AS v FROM cleaned)
SELECT collection, lang, count(v)::BIGINT AS n_books, coalesce(sum(v), 0)::BIGINT AS n_words
FROM files LEFT JOIN lens USING (file_id) GROUP BY ALL"""

COLLECTION_LENGTH_SUMMARY_SQL = "WITH " + BOOKS_CTE + r""",
files AS (SELECT file_id, min(collection) AS collection FROM corpus_files GROUP BY 1),
lens AS (SELECT file_id, len(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS v FROM books)
SELECT collection, count(DISTINCT files.file_id)::BIGINT AS n_files, count(v)::BIGINT AS n_books,
       coalesce(sum(v), 0)::BIGINT AS total_words, avg(v)::DOUBLE AS mean_words,
       max(v)::BIGINT AS max_words
FROM files LEFT JOIN lens USING (file_id) GROUP BY collection"""

DUPLICATE_BOOKS_SQL = "WITH " + CLEANED_CTE + """
SELECT file_id, start_line,
       first_value(file_id) OVER w AS first_file_id,
       first_value(start_line) OVER w AS first_start_line,
       (count(*) OVER (PARTITION BY text))::BIGINT AS n_copies
FROM cleaned
WINDOW w AS (PARTITION BY text ORDER BY file_id, start_line)
QUALIFY count(*) OVER (PARTITION BY text) > 1"""

SAMPLE_BOOKS_SQL = "WITH " + BOOKS_CTE + """
SELECT file_id, start_line, text FROM books
WHERE ('0x' || substr(md5('42:' || file_id || ':' || start_line), 1, 8))::UBIGINT
      < 0.01 * 4294967296"""
