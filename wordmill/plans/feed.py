"""Jobs over the line feed (``line_feed``): tokens, counts, rankings, estimates, audits.

Every job takes ``(spark, data_dir)`` and returns a DataFrame without collecting it.
Lines repeated with the same ``(feed_file, line_no)`` are copies of one line; jobs
that count distinct lines drop them first, jobs over rows as given keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import normalize, token_count, whitespace_tokens
from wordmill.functions.time import utc_day, utc_hour, whole_seconds_between
from wordmill.operators import counting, estimates, sinks
from wordmill.session import new_run_dir, shared_dir
from wordmill.sources.tables import read_table, spread

CHECKPOINT_EVERY = 10_000  # tokens between vocabulary-size checkpoints of the Heaps fit


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "line_feed"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token of every feed row: ``feed_file, line_no, word``."""
    return counting.tokenize_whitespace(_feed(spark, data_dir), keep=["feed_file", "line_no"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized form of every feed row: ``feed_file, line_no, norm``."""
    return _feed(spark, data_dir).select("feed_file", "line_no", normalize("line").alias("norm"))


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalized token of every feed row: ``feed_file, line_no, word``."""
    return counting.tokenize_normalized(_feed(spark, data_dir), keep=["feed_file", "line_no"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts over all feed rows: ``word, cnt``."""
    return counting.word_count(_feed(spark, data_dir))


def word_count_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's word counts as ``word<TAB>cnt`` lines and parse them back."""
    out = new_run_dir(spark, "tsv")
    sinks.tsv_sink(word_count(spark, data_dir), out)
    return sinks.read_tsv(spark, out)


def word_count_sorted_files(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Write the feed's word counts as ``n`` byte-sorted files, each word in one; parse them back."""
    out = new_run_dir(spark, "sorted-files")
    sinks.partitioned_sorted_output(word_count(spark, data_dir), out, n)
    return sinks.read_tsv(spark, out)


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized-token counts over all feed rows, the empty token included."""
    return counting.normalized_word_count(_feed(spark, data_dir))


def producer_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial counts with the producer as shard: ``producer, word, cnt``."""
    return counting.shard_word_counts(_feed(spark, data_dir), "producer")


def summed_producer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-producer partial counts summed back into totals: ``word, cnt``."""
    return counting.sum_by_key(producer_word_counts(spark, data_dir))


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per UTC landing day over distinct lines: ``day, word, cnt``."""
    lines = counting.distinct_lines(_feed(spark, data_dir)).withColumn("day", utc_day("landed_at"))
    return counting.count_tokens(counting.tokenize_whitespace(lines, keep=["day"]), by=["day"])


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent whitespace tokens of all rows: ``rank, word, cnt``."""
    return counting.top_words(word_count(spark, data_dir), n)


def top_words_per_producer(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens of each producer: ``producer, rank, word, cnt``."""
    return counting.top_words_per_group(producer_word_counts(spark, data_dir), "producer", n)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized word: distinct files, distinct lines, occurrences over distinct lines."""
    return counting.document_frequency(counting.distinct_lines(_feed(spark, data_dir)))


def next_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which normalized word follows which within a line, and how often: ``word, next_word, cnt, share``."""
    return counting.next_word_frequencies(counting.distinct_lines(_feed(spark, data_dir)))


def trending_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each landing day that grew most against the seven days before."""
    lines = counting.distinct_lines(_feed(spark, data_dir)).withColumn("day", utc_day("landed_at"))
    return counting.trending_words(lines, n)


def case_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that differ only in case: ``folded, n_spellings, spellings, cnt``."""
    return counting.case_variant_groups(word_count(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct whitespace tokens of the feed (relative standard error 0.4%)."""
    return estimates.approx_distinct(tokenize_whitespace(spark, data_dir), lg_k=16)


def approx_distinct_words_per_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = counting.tokenize_whitespace(_feed(spark, data_dir), keep=["producer"])
    return estimates.approx_distinct(toks, by=["producer"], lg_k=14)


def approx_distinct_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir).withColumn("day", utc_day("landed_at"))
    toks = counting.tokenize_normalized(feed, keep=["day"])
    return estimates.approx_distinct(toks, by=["day"], lg_k=14)


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts."""
    return estimates.heavy_hitters(word_count(spark, data_dir), share)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99, 0.999 of per-word counts."""
    return estimates.count_quantiles(word_count(spark, data_dir), [0.5, 0.9, 0.99, 0.999])


def sampled_word_count(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                       seed: int | None = None) -> DataFrame:
    """Counts estimated from a ``fraction`` sample of rows, scaled up: ``word, est_cnt``."""
    return estimates.sampled_word_count(_feed(spark, data_dir), fraction, seed=seed)


def zipf_fit(spark: SparkSession, data_dir: str, top: int = 1000) -> DataFrame:
    return estimates.zipf_fit(word_count(spark, data_dir), top)


def heaps_fit(spark: SparkSession, data_dir: str, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Fit ln V(n) = ln k + beta ln n, V(n) the vocabulary of the first n tokens in landing order.

    Token positions come from prefix sums at three levels: hours of landing, files
    within an hour, lines within a file, all computed on token counts rather than text.
    Each word's first position is a grouped minimum, and V at every ``every``-th token
    is a prefix sum over checkpoints. No step orders the whole feed in one task, and
    the line text crosses the network once.
    """
    feed = _feed(spark, data_dir)
    lines = counting.distinct_lines(feed.select("feed_file", "line_no", "landed_at",
                                                token_count("line").alias("n_tok")))
    # One row per file; written to the shared checkpoint folder so the offsets and the
    # token total below do not rerun the line pipeline.
    shared_dir(spark)
    files = (lines.groupBy("landed_at", "feed_file").agg(F.sum("n_tok").alias("f_tok"))
             .withColumn("hour", utc_hour("landed_at"))).checkpoint()
    hours = files.groupBy("hour").agg(F.sum("f_tok").alias("h_tok"))
    hour_off = hours.select("hour", (F.sum("h_tok").over(Window.orderBy("hour")) - F.col("h_tok"))
                            .alias("h_off"))
    in_hour = Window.partitionBy("hour").orderBy("landed_at", "feed_file")
    file_off = (files.join(hour_off, "hour")
                .select("feed_file", (F.col("h_off") + F.sum("f_tok").over(in_hour) - F.col("f_tok"))
                        .alias("f_off")))
    in_file = Window.partitionBy("feed_file").orderBy("line_no")
    line_off = (lines.join(file_off, "feed_file")
                .select("feed_file", "line_no",
                        (F.col("f_off") + F.sum("n_tok").over(in_file) - F.col("n_tok")).alias("l_off")))
    # Copies of a line get the same positions, so they cannot move a word's first position.
    toks = (feed.select("feed_file", "line_no", "line").join(line_off, ["feed_file", "line_no"])
            .select("l_off", F.posexplode(whitespace_tokens("line")).alias("p", "word"))
            .select((F.col("l_off") + F.col("p")).alias("pos"), "word"))
    first = toks.groupBy("word").agg(F.min("pos").alias("first_pos"))
    new_at = (first.groupBy((F.floor(F.col("first_pos") / every) + 1).cast("bigint").alias("k"))
              .agg(F.count(F.lit(1)).alias("n_new")))
    n_total = files.agg(F.sum("f_tok")).first()[0] or 0
    n_points = n_total // every
    grid = spark.range(1, n_points + 1).toDF("k").join(new_at, "k", "left").fillna(0, ["n_new"])
    with_v = estimates.running_total(grid, "k", "n_new", 4096, "v")
    x = F.log((F.col("k") * every).cast("double"))
    y = F.log(F.col("v").cast("double"))
    enough = F.lit(n_points >= 2)
    fit = with_v.agg(F.regr_slope(y, x).alias("beta"), F.regr_intercept(y, x).alias("ln_k"))
    return fit.select(F.when(enough, F.col("beta")).alias("beta"),
                      F.when(enough, F.exp("ln_k")).alias("k"),
                      F.lit(n_points).cast("bigint").alias("n_points"))


def producer_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: files, rows, repeated rows, resent files, tokens, missing clocks, span.

    Tokens are counted before the exchange, so the shuffle to distinct lines moves
    numbers rather than line text.
    """
    feed = _feed(spark, data_dir)
    per_line = (feed.groupBy("producer", "feed_file", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first(token_count("line")).alias("n_tok"),
                     F.sum(F.when(F.col("written_at").isNull(), 1).otherwise(0)).alias("n_null"),
                     F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")))
    return (per_line.groupBy("producer").agg(
        F.countDistinct("feed_file").alias("n_files"),
        F.sum("copies").cast("bigint").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated_rows"),
        F.countDistinct(F.when(F.col("feed_file").endswith("-resent.log"), F.col("feed_file")))
        .alias("n_resent_files"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.sum("n_null").cast("bigint").alias("n_null_written"),
        F.min("first_landed").alias("first_landed_at"),
        F.max("last_landed").alias("last_landed_at")))


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed more than one hour after their last line was written."""
    per_file = (_feed(spark, data_dir).groupBy("feed_file")
                .agg(F.first("producer").alias("producer"),
                     F.countDistinct("line_no").alias("n_lines"),
                     F.max("written_at").alias("last_written_at"),
                     F.max("landed_at").alias("landed_at")))
    late = F.unix_micros("landed_at") - F.unix_micros("last_written_at") > 3_600_000_000
    return (per_file.where(F.col("last_written_at").isNotNull() & late)
            .select("feed_file", "producer", "n_lines", "last_written_at", "landed_at",
                    whole_seconds_between("last_written_at", "landed_at").alias("delay_seconds")))


def ingest_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour and producer: files, rows, tokens and UTF-8 bytes that arrived."""
    feed = _feed(spark, data_dir)
    return (feed.groupBy(utc_hour("landed_at").alias("hour"), "producer")
            .agg(F.countDistinct("feed_file").alias("n_files"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum(token_count("line")).cast("bigint").alias("n_tokens"),
                 F.sum(F.octet_length("line")).cast("bigint").alias("n_bytes")))


def vocabulary_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: new normalized words, vocabulary so far, tokens of the day."""
    toks = counting.tokenize_normalized(_feed(spark, data_dir).withColumn("day", utc_day("landed_at")),
                                        keep=["day"])
    per_word_day = toks.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    first_day = per_word_day.groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    tokens_per_day = per_word_day.groupBy("day").agg(F.sum("n").alias("n_tokens"))
    days = tokens_per_day.join(new_per_day, "day", "left").fillna(0, ["n_new"])
    grow = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", F.col("n_new").cast("bigint").alias("n_new"),
                       F.sum("n_new").over(grow).cast("bigint").alias("vocab_size"),
                       F.col("n_tokens").cast("bigint").alias("n_tokens"))


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files whose content equals that of an earlier-landed file, with the earliest one.

    A content fingerprint (line count and two sums of 64-bit hashes of ``(line_no,
    line)``) groups candidate files without collecting any file's lines. Each file is
    paired only with the earliest file of its group, and the pair is confirmed line by
    line with a join, so equal fingerprints never stand in for equal content.
    """
    feed = _feed(spark, data_dir)
    per_line = (feed.select("feed_file", "line_no", "landed_at",
                            F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("h1"),
                            F.hash("line", "line_no").cast("decimal(38,0)").alias("h2"))
                .dropDuplicates(["feed_file", "line_no"]))
    prints = per_line.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("landed_at").alias("landed_at"),
        F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    order = Window.partitionBy("n_lines", "h1", "h2").orderBy("landed_at", "feed_file")
    ranked = (prints.withColumn("original_file", F.first("feed_file").over(order))
              .withColumn("original_landed", F.first("landed_at").over(order))
              .where(F.col("feed_file") != F.col("original_file")))
    pairs = ranked.select("feed_file", "original_file")
    involved = pairs.select("feed_file").union(pairs.select(F.col("original_file").alias("feed_file")))
    text = (feed.join(involved, "feed_file", "left_semi")
            .select("feed_file", "line_no", "line").dropDuplicates(["feed_file", "line_no"]))
    a = text.withColumnRenamed("line", "l1")
    b = text.select(F.col("feed_file").alias("original_file"), "line_no", F.col("line").alias("l2"))
    matched = (pairs.join(a, "feed_file").join(b, ["original_file", "line_no"])
               .groupBy("feed_file").agg(F.sum((F.col("l1") == F.col("l2")).cast("int")).alias("same")))
    return (ranked.join(matched, "feed_file").where(F.col("same") == F.col("n_lines"))
            .select("feed_file", "original_file", "n_lines",
                    whole_seconds_between("original_landed", "landed_at").alias("delay_seconds")))


# -- reference SQL (DuckDB dialect) over the same tables, used by the tests ------------------
# Whitespace tokens:  regexp_extract_all(line, '[^ \t\n\r\f]+')
# Normalized form:    trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g'))

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
GROUP BY word
"""

TOKENIZE_WHITESPACE_SQL = r"""
SELECT feed_file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed
"""

NORMALIZE_TEXT_SQL = r"""
SELECT feed_file, line_no,
       trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')) AS norm
FROM line_feed
"""

TOKENIZE_NORMALIZED_SQL = r"""
SELECT feed_file, line_no,
       unnest(string_split(trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ')) AS word
FROM line_feed
"""

NORMALIZED_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ')) AS word
  FROM line_feed)
GROUP BY word
"""

PRODUCER_WORD_COUNTS_SQL = r"""
SELECT producer, word, count(*) AS cnt
FROM (SELECT producer, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
GROUP BY producer, word
"""

DAILY_WORD_COUNTS_SQL = r"""
SELECT day, word, count(*) AS cnt FROM (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
         unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM (SELECT DISTINCT feed_file, line_no, line, landed_at FROM line_feed))
GROUP BY day, word
"""

TOP_WORDS_SQL = r"""
WITH wc AS (SELECT word, count(*) AS cnt
            FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
            GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM wc ORDER BY cnt DESC, word LIMIT 100
"""

TOP_WORDS_PER_PRODUCER_SQL = r"""
WITH wc AS (SELECT producer, word, count(*) AS cnt
            FROM (SELECT producer, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
            GROUP BY producer, word)
SELECT producer, CAST(row_number() OVER (PARTITION BY producer ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM wc
QUALIFY row_number() OVER (PARTITION BY producer ORDER BY cnt DESC, word) <= 10
"""

DOCUMENT_FREQUENCY_SQL = r"""
WITH toks AS (
  SELECT feed_file, line_no,
         unnest(string_split(trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ')) AS word
  FROM (SELECT DISTINCT feed_file, line_no, line FROM line_feed))
SELECT word, count(DISTINCT feed_file) AS n_files,
       count(DISTINCT [feed_file, CAST(line_no AS VARCHAR)]) AS n_lines, count(*) AS cnt
FROM toks WHERE word <> '' GROUP BY word
"""

# Normalized tokens of each distinct line, in order and without the empty one.
_LINE_TOKENS = r"""
WITH lines AS (
  SELECT feed_file, line_no, landed_at, [x FOR x IN string_split(trim(regexp_replace(replace(lower(
           replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ') IF x <> ''] AS t
  FROM (SELECT DISTINCT feed_file, line_no, landed_at, line FROM line_feed))
"""

NEXT_WORD_FREQUENCIES_SQL = _LINE_TOKENS + r"""
, pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word FROM (SELECT t, unnest(range(1, len(t))) AS i FROM lines))
SELECT word, next_word, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM pairs GROUP BY word, next_word
"""

TRENDING_WORDS_SQL = _LINE_TOKENS + r"""
, c AS (SELECT CAST(landed_at AS DATE) AS day, word, count(*) AS cnt
        FROM (SELECT landed_at, unnest(t) AS word FROM lines) GROUP BY ALL),
g AS (SELECT a.day, a.word, a.cnt, CAST(coalesce(sum(b.cnt), 0) AS BIGINT) AS cnt_week_before
      FROM c a LEFT JOIN c b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day, a.word, a.cnt),
r AS (SELECT day, word, cnt, cnt_week_before, (7 * cnt + 7) / (cnt_week_before + 7) AS growth FROM g
      WHERE day >= (SELECT CAST(min(landed_at) AS DATE) + 7 FROM line_feed))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY growth DESC, word) AS INTEGER) AS rank, word, cnt, cnt_week_before, growth
FROM r QUALIFY rank <= 10
"""

CASE_VARIANT_GROUPS_SQL = r"""
WITH wc AS (SELECT word, count(*) AS cnt
            FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
            GROUP BY word)
SELECT lower(word) AS folded, count(*) AS n_spellings, list_sort(list(word)) AS spellings,
       CAST(sum(cnt) AS BIGINT) AS cnt
FROM wc GROUP BY lower(word) HAVING count(*) >= 2
"""

ZIPF_FIT_SQL = r"""
WITH wc AS (SELECT word, count(*) AS cnt
            FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM line_feed)
            GROUP BY word),
top AS (SELECT row_number() OVER (ORDER BY cnt DESC) AS rank, cnt FROM wc ORDER BY cnt DESC LIMIT 1000)
SELECT -regr_slope(ln(cnt), ln(rank)) AS s, regr_intercept(ln(cnt), ln(rank)) AS a,
       count(*) AS n_points, regr_r2(ln(cnt), ln(rank)) AS r2
FROM top
"""

HEAPS_FIT_SQL = r"""
WITH lines AS (SELECT DISTINCT feed_file, line_no, line, landed_at FROM line_feed),
toks AS (
  SELECT landed_at, feed_file, line_no, generate_subscripts(t, 1) AS i, unnest(t) AS word
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines)),
pos AS (SELECT word, row_number() OVER (ORDER BY landed_at, feed_file, line_no, i) AS p FROM toks),
firsts AS (SELECT word, min(p) AS fp FROM pos GROUP BY word),
cp AS (SELECT k * 10000 AS n FROM range(1, (SELECT count(*) FROM toks) // 10000 + 1) t(k)),
v AS (SELECT n, (SELECT count(*) FROM firsts WHERE fp <= n) AS v FROM cp)
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(ln(v), ln(n)) END AS beta,
       CASE WHEN count(*) >= 2 THEN exp(regr_intercept(ln(v), ln(n))) END AS k,
       count(*) AS n_points
FROM v
"""

PRODUCER_INGEST_SUMMARY_SQL = r"""
WITH lines AS (SELECT DISTINCT feed_file, line_no, producer, line FROM line_feed),
tok AS (SELECT producer, sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS n_tokens FROM lines GROUP BY producer),
agg AS (SELECT producer, count(DISTINCT feed_file) AS n_files, count(*) AS n_rows,
               count(*) - count(DISTINCT [feed_file, CAST(line_no AS VARCHAR)]) AS n_repeated_rows,
               count(DISTINCT feed_file) FILTER (WHERE feed_file LIKE '%-resent.log') AS n_resent_files,
               count(*) FILTER (WHERE written_at IS NULL) AS n_null_written,
               min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
        FROM line_feed GROUP BY producer)
SELECT agg.producer, n_files, n_rows, n_repeated_rows, n_resent_files, CAST(n_tokens AS BIGINT) AS n_tokens,
       n_null_written, first_landed_at, last_landed_at
FROM agg JOIN tok USING (producer)
"""

LATE_FEED_FILES_SQL = r"""
SELECT feed_file, any_value(producer) AS producer, count(DISTINCT line_no) AS n_lines,
       max(written_at) AS last_written_at, max(landed_at) AS landed_at,
       (epoch_us(max(landed_at)) - epoch_us(max(written_at))) // 1000000 AS delay_seconds
FROM line_feed GROUP BY feed_file
HAVING max(written_at) IS NOT NULL AND epoch_us(max(landed_at)) - epoch_us(max(written_at)) > 3600000000
"""

INGEST_RATE_BY_HOUR_SQL = r"""
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS hour, producer,
       count(DISTINCT feed_file) AS n_files, count(*) AS n_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS n_tokens,
       CAST(sum(octet_length(encode(line))) AS BIGINT) AS n_bytes
FROM line_feed GROUP BY ALL
"""

VOCABULARY_GROWTH_BY_DAY_SQL = r"""
WITH toks AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
         unnest(string_split(trim(regexp_replace(replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[^a-z0-9_]+', ' ', 'g')), ' ')) AS word
  FROM line_feed),
firsts AS (SELECT word, min(day) AS day FROM toks GROUP BY word),
days AS (SELECT day, count(*) AS n_tokens FROM toks GROUP BY day),
news AS (SELECT day, count(*) AS n_new FROM firsts GROUP BY day)
SELECT day, coalesce(n_new, 0) AS n_new,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY day) AS BIGINT) AS vocab_size, n_tokens
FROM days LEFT JOIN news USING (day)
"""

RESENT_FEED_FILES_SQL = r"""
WITH l AS (SELECT DISTINCT feed_file, line_no, line, landed_at FROM line_feed),
f AS (SELECT feed_file, max(landed_at) AS landed_at, count(*) AS n_lines,
             list(line_no ORDER BY line_no) AS nos, list(line ORDER BY line_no) AS txt
      FROM l GROUP BY feed_file),
r AS (SELECT *, first_value(feed_file) OVER w AS original_file, first_value(landed_at) OVER w AS original_landed
      FROM f WINDOW w AS (PARTITION BY nos, txt ORDER BY landed_at, feed_file))
SELECT feed_file, original_file, n_lines,
       (epoch_us(landed_at) - epoch_us(original_landed)) // 1000000 AS delay_seconds
FROM r WHERE feed_file <> original_file
"""
