"""Jobs that look things up by their words: keywords, searches, odd lines, completions, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import WORD_PATTERN
from wordmill.operators import counting, ranking, topics
from wordmill.sources.files import readable_files
from wordmill.sources.tables import read_table, spread


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.distinct_lines(spread(read_table(spark, data_dir, "line_feed")))


def file_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each readable landed file apart from the others."""
    files = readable_files(spread(read_table(spark, data_dir, "text_files")))
    return ranking.file_keywords(files.select("file_id", "text"), n)


def line_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rare the words of each feed line are in the stored totals, to find odd messages and faults."""
    return ranking.line_rarity(_lines(spark, data_dir), read_table(spark, data_dir, "word_totals"))


def word_completions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The type-ahead table: the ``n`` most frequent stored words for every beginning."""
    return ranking.word_completions(spread(read_table(spark, data_dir, "word_totals")), n)


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed words that the stored totals don't know, with the known word each may be a slip of."""
    counts = counting.normalized_word_count(_lines(spark, data_dir)).where(F.col("word") != "")
    totals = read_table(spark, data_dir, "word_totals")
    return ranking.spelling_suggestions(counts, totals.where((F.col("word") != "") & ~F.col("word").rlike("[^a-z0-9_]")))


def ranked_search(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best documents for every text of ``benchmark``, taken as a search for its words."""
    documents = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ranking.ranked_search(documents, read_table(spark, data_dir, "benchmark"), n)


def document_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` topics that run through the documents, and each document's share in them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return topics.document_topics(spread(documents.where(F.lower("text").rlike(WORD_PATTERN))), n)  # others have no topics


# -- reference SQL (DuckDB dialect) over the same tables, used by the tests ------------------

def _words(text: str) -> str:
    """SQL for the normalized words of ``text``, in order and without the empty one."""
    return (f"[x FOR x IN string_split(trim(regexp_replace(replace(lower(replace({text}, chr(304), 'i' || chr(775))), "
            "'''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ') IF x <> '']")


LINE_RARITY_SQL = r"""
WITH known AS (SELECT word, cnt FROM word_totals WHERE cnt > 0),
t AS (SELECT feed_file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT feed_file, line_no, line FROM line_feed))
SELECT feed_file, line_no, count(*) AS n_tokens, count(*) FILTER (cnt IS NULL) AS n_unknown,
       avg(ln(((SELECT coalesce(sum(cnt), 0) + count(*) + 1 FROM known)) / (coalesce(cnt, 0) + 1))) AS rarity
FROM t LEFT JOIN known USING (word) GROUP BY feed_file, line_no
"""

WORD_COMPLETIONS_SQL = r"""
SELECT word[:k] AS beginning, CAST(row_number() OVER (PARTITION BY word[:k] ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, cnt, unnest(range(1, length(word) + 1)) AS k FROM word_totals) QUALIFY rank <= 10
"""

SPELLING_SUGGESTIONS_SQL = f"""
WITH known AS (SELECT word, cnt FROM word_totals WHERE regexp_full_match(word, '[a-z0-9_]+')),
c AS (SELECT word, count(*) AS cnt FROM (
        SELECT unnest({_words('line')}) AS word FROM (SELECT DISTINCT feed_file, line_no, line FROM line_feed)) GROUP BY word),
unknown AS (SELECT * FROM c WHERE word NOT IN (SELECT word FROM known)),
near AS (SELECT u.word, k.word AS suggestion, k.cnt FROM unknown u JOIN known k
         ON (u.word[1] = k.word[1] OR u.word[-1] = k.word[-1] OR length(u.word) <= 3)
         AND abs(length(u.word) - length(k.word)) <= 1 AND damerau_levenshtein(u.word, k.word) = 1),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY word ORDER BY cnt DESC, suggestion) = 1)
SELECT u.word, u.cnt, b.suggestion, b.cnt AS suggestion_cnt FROM unknown u LEFT JOIN best b ON u.word = b.word
"""

RANKED_SEARCH_SQL = f"""
WITH d AS (SELECT doc_id, {_words('text')} AS t FROM documents),
w AS (SELECT doc_id, len(t) AS l, unnest(t) AS word FROM d),
f AS (SELECT doc_id, l, word, count(*) AS f FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
a AS (SELECT count(*) AS n_docs, avg(len(t)) AS a FROM d WHERE len(t) > 0),
q AS (SELECT DISTINCT item_id, unnest({_words('text')}) AS word FROM benchmark),
s AS (SELECT item_id, doc_id, sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)) AS score
      FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s QUALIFY rank <= 10
"""
