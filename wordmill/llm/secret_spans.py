"""Secret scan: keyword, access-key and hex patterns plus sliding-window entropy.

Everything runs as SQL functions. Pattern positions come from the text between matches,
so offsets are exact code points. For entropy, each candidate string is walked once per
character class: counts of the characters inside the window are updated as one enters
and one leaves, and with them the sum of c*log2(c) that gives the Shannon entropy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")
MARK = "[secret]"


@dataclass(frozen=True)
class CharClass:
    """Candidate strings of one alphabet and the entropy that makes them suspicious.

    ``pattern`` finds whole candidates of at least ``window`` characters; a candidate is
    reported when any ``window`` characters in a row reach ``bits`` per character.
    """

    alphabet: str
    pattern: str
    window: int
    bits: float


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
CLASSES = (
    # mixed hex in either case, with at least one digit
    CharClass(DIGITS + "abcdefABCDEF", r"(?<![A-Za-z0-9+/_=-])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])",
              20, 2.9),
    # base64 and URL-safe base64, with a digit and both cases
    CharClass(DIGITS + UPPER + UPPER.lower() + "+/_=-",
              r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
              r"[A-Za-z0-9+/_=-]{20,}", 20, 3.7),
)
#: A word of a path: letters in a natural mix of cases with a short number behind, or a number.
PATH_WORD = r"^(?:(?:[A-Za-z][a-z]{0,19}(?:[A-Z][a-z]{2,14}){0,15}|[A-Z]{1,6})[0-9]{0,4}|[0-9]+)$"
#: Candidates that look random but are public by nature, besides paths of words: UUIDs, subresource hashes, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxx|0123456789",
)


def _spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """start, end and kind of every match, from the lengths of matches and of what lies between."""
    parts = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("len")))
    none = F.lit(None).cast("array<struct<start int, end int, kind int>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).alias("spans"))

    def add(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + part["len"]
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    walked = F.aggregate(parts, start, add)["spans"]
    return F.when(F.size(found) > 0, walked).otherwise(start["spans"])


def peak_entropy(candidate: Column, kind: CharClass) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of the candidate.

    One walk over the characters: the count of the one that leaves the window goes down,
    the count of the one that enters goes up, and the sum of c*log2(c) follows.
    """
    w = kind.window
    term = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(w + 1)))
    codes = F.transform(F.split(candidate, ""), lambda c: F.position(c, F.lit(kind.alphabet)))

    def walk(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet) + 1).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))

        def step(acc: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - w), F.lit(-1))
            out = F.get(acc["counts"], leaves)
            less = F.when(leaves >= 0, F.get(term, out - 1) - F.get(term, out)).otherwise(0.0)
            held = F.get(acc["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
            total = acc["total"] + less + F.get(term, held + 1) - F.get(term, held)
            counts = F.transform(acc["counts"], lambda c, k: c + F.when(k == enters, 1).otherwise(0)
                                 - F.when(k == leaves, 1).otherwise(0))
            bits = F.when(i >= w - 1, F.lit(math.log2(w)) - total / w).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(acc["peak"], bits).alias("peak"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step)["peak"]

    return F.element_at(F.transform(F.array(codes), walk), 1)


def _plain_path(value: Column) -> Column:
    """Whether slashes, hyphens and underscores part the value into words only.

    The words are matched one by one: a single pattern for all of them would need a stack as
    deep as the path is long.
    """
    path = F.regexp_replace(value, "^/", "")
    words = F.split(F.regexp_replace(path, "/$", ""), "[/_-]")
    return F.contains(path, F.lit("/")) & F.forall(words, lambda word: word.rlike(PATH_WORD))


def _allowed(value: Column, patterns: tuple[str, ...]) -> Column:
    hit = _plain_path(value)
    for pattern in patterns:
        hit = hit | F.rlike(value, F.lit(pattern))
    return hit


def _suspicious(kind: CharClass, allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    return lambda s: ~_allowed(s["value"], allowed) & (peak_entropy(s["value"], kind) >= kind.bits)


def _values(text: Column, spans: Column) -> Column:
    """The spans with the text that each covers."""
    return F.transform(spans, lambda s: s.withField("value", F.substring(text, s["start"] + 1, s["end"] - s["start"])))


def secret_spans(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED,
                 classes: tuple[CharClass, ...] = CLASSES) -> DataFrame:
    """Add ``secrets``: array of (start, end, kind) in code points, end exclusive.

    Kind indexes KINDS. Pattern matches are the leftmost non-overlapping ones of each
    kind; an assigned value counts from six characters. Entropy spans are added where no
    pattern matched and the allow-list does not know the string. Spans are ordered by
    start, then kind. Null and empty texts have none. Other columns of ``docs`` stay; one
    named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {"assign": F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)),
             "access": F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
             "hex": F.regexp_extract_all(text, F.lit(HEX), F.lit(0))}
    held = F.struct(*(c.alias(k) for k, c in found.items()),
                    *(F.regexp_extract_all(text, F.lit(c.pattern), F.lit(0)).alias(f"random{i}")
                      for i, c in enumerate(classes)))
    df = docs.withColumn("secrets", held)
    held = F.col("secrets")

    named = F.when(F.size(held["assign"]) > 0, F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)))
    assign = F.filter(F.zip_with(_spans(text, held["assign"], ASSIGN, "assign"), F.coalesce(named, F.array()),
                                 lambda s, value: F.struct(s.alias("span"), F.length(value).alias("size"))),
                      lambda x: x["size"] >= 6)
    base = F.concat(F.transform(assign, lambda x: x["span"]), _spans(text, held["access"], ACCESS, "access"),
                    _spans(text, held["hex"], HEX, "hex"))
    random = []
    for i, c in enumerate(classes):
        spans = _values(text, _spans(text, held[f"random{i}"], c.pattern, "entropy"))
        random.append(F.filter(spans, _suspicious(c, allowed)))
    random = F.transform(F.array_distinct(F.concat(*random)), lambda s: s.dropFields("value"))

    df = df.withColumn("secrets", F.struct(base.alias("base"), random.alias("random")))
    base, random = F.col("secrets")["base"], F.col("secrets")["random"]
    fresh = F.filter(random, lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    order = F.transform(F.concat(base, fresh), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                                  s["end"].alias("end")))
    return df.withColumn("secrets", F.transform(F.array_sort(order), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def masked(text: Column, secrets: Column) -> Column:
    """The text with every stretch covered by spans replaced by one mark; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], between, F.lit(MARK))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    def rest(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, all spans."""
    docs = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:3])]
    base = F.filter(spans, lambda s: s["kind"] < 3)
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
