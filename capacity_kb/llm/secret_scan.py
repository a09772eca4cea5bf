"""Find credentials in texts by their form and by the entropy of their characters, in Spark SQL alone."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.sources import read_table

#: Kinds in the order that breaks ties between spans with equal starts.
KINDS = ("assign", "access", "hex", "entropy")

#: A secret's usual name, a separator and the value (group 2).
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 8
#: A run that is too short matches nowhere within itself either, so the least length can be part of these two.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Strings that may be keys: unbroken runs of key characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
#: Windows are looked at in pieces of so many starts, since finding a character takes time by its place in a string.
PIECE = 256
#: Least bits per character of some window, by the first form that a candidate has: hexadecimal, base32, and digits with
#: letters of one case. About 99 in 100 random windows of the last two alphabets have as many. MIXED_BITS is for all others.
LEAST_BITS = (("^[0-9a-fA-F]+$", 3.2), ("[A-Z2-7]{24}|[a-z2-7]{24}", 3.54), ("[A-Z0-9]{24}|[a-z0-9]{24}", 3.6))
MIXED_BITS = 4.0
#: Candidates that are no secrets: words and paths without digits, numbers, UUIDs, published digests, placeholders.
ALLOWED = (
    r"^[A-Za-z/_=+-]+$",
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(sha256|sha384|sha512)-",
    r"(?i)example|placeholder|xxxx|0000000",
)


def _starts(text: Column, pattern: str, found: Column) -> Column:
    """Where each match begins: the matches and the gaps between them, added up."""
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("hit")))
    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(pairs, first, lambda at, x: F.struct(
        (at["end"] + x["gap"] + x["hit"]).alias("end"), F.array_append(at["starts"], at["end"] + x["gap"]).alias("starts")),
        lambda at: at["starts"])


def _spans(text: Column, pattern: str, kind: int, found: Column, keep: Column | None = None) -> Column:
    """Spans (start, kind, end) of the matches, of those that ``keep`` marks if given."""
    starts = _starts(text, pattern, found)
    spans = F.zip_with(starts, found, lambda start, hit: F.struct(
        start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(hit)).alias("end")))
    if keep is not None:
        marked = F.zip_with(spans, keep, lambda span, ok: F.struct(span.alias("span"), ok.alias("ok")))
        spans = F.transform(F.filter(marked, lambda x: x["ok"]), lambda x: x["span"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string; 0 if it is shorter.

    Pieces overlap, so that every window lies within one, and the time grows with the string's length alone.
    """
    piece = F.lit(f"(?s)(.{{1,{PIECE}}})(?=(.{{0,{window - 1}}}))")
    pieces = F.zip_with(F.regexp_extract_all(candidate, piece, F.lit(1)), F.regexp_extract_all(candidate, piece, F.lit(2)), lambda a, b: F.concat(a, b))
    return F.coalesce(F.array_max(F.transform(pieces, lambda x: _piece_entropy(x, window))), F.lit(0.0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _piece_entropy(piece: Column, window: int) -> Column:
    """The highest entropy of any window of a short string.

    The counts of a window's characters are one string with a place for each ASCII code. Moving on by a character
    changes two counts and two terms of sum(n * log2(n)).
    """
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    gains = F.array(*[F.lit(after - before) for before, after in zip(terms, terms[1:])])  # by count before

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code, F.lit(1))) - 32

    def changed(at: Column, code: Column, by: int) -> Column:
        """The state with one more or one less of a character; null is none."""
        return F.when(code.isNull(), at).otherwise(_with(count(at["counts"], code), lambda n: F.struct(
            F.overlay(at["counts"], F.char(n + 32 + by), code, F.lit(1)).alias("counts"),
            (at["total"] + by * F.element_at(gains, n + (1 if by > 0 else 0))).alias("total"))))

    def moved(at: Column, codes: Column) -> Column:
        # A character that leaves shows that the window before this step was whole.
        least = F.when(codes["old"].isNull(), at["least"]).otherwise(F.least(at["least"], at["total"]))
        left = changed(F.struct(at["counts"].alias("counts"), at["total"].alias("total")), codes["old"], -1)
        now = _with(left, lambda x: changed(x, codes["new"], 1))
        return _with(now, lambda x: F.struct(x["counts"].alias("counts"), x["total"].alias("total"), least.alias("least")))

    def lowest(codes: Column) -> Column:
        none = F.array_repeat(F.lit(None).cast("int"), window)
        steps = F.zip_with(codes, F.concat(none, codes), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
        first = F.struct(F.repeat(F.lit(" "), F.lit(128)).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
        return F.aggregate(F.slice(steps, 1, F.size(codes) + 1), first, moved, lambda at: at["least"])

    codes = F.transform(F.regexp_extract_all(piece, F.lit("(?s)."), F.lit(0)), lambda x: F.ascii(x))
    return F.when(F.length(piece) >= window, F.log2(F.lit(float(window))) - _with(codes, lowest) / window).otherwise(0.0)


def _high_entropy(candidate: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    least = F.lit(MIXED_BITS)
    for pattern, bits in reversed(LEAST_BITS):
        least = F.when(candidate.rlike(pattern), bits).otherwise(least)
    return F.when(allowed, False).otherwise(window_entropy(candidate) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``found``: the spans (start, kind, end) of all secrets of a text, in order.

    Spans count code points, their end is exclusive, and ``kind`` is a place in KINDS. Each kind's spans are its
    leftmost matches that don't overlap; spans of different kinds may. A null text has none. A column of the
    name ``found`` is replaced.
    """
    kept = F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = docs.select(kept.alias("doc"), text.alias("text"), F.struct(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)).alias("assign"),
        F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)).alias("access"),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0)).alias("hex"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("entropy")).alias("hits"))
    hit = {k: F.col("hits")[k] for k in KINDS}
    text = F.col("text")
    long_value = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda x: F.length(x) >= ASSIGN_VALUE_CHARS)
    found = F.concat(
        _spans(text, ASSIGN, 0, hit["assign"], long_value), _spans(text, ACCESS, 1, hit["access"]),
        _spans(text, HEX, 2, hit["hex"]), _spans(text, CANDIDATE, 3, hit["entropy"], F.transform(hit["entropy"], _high_entropy)))
    return hits.select(*[F.col(f"doc.c{i}").alias(c) for i, c in enumerate(docs.columns) if c != "found"], F.array_sort(found).alias("found"))


def _written(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name[x["kind"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of secrets of each form, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def n(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    by_form = F.filter("found", lambda x: x["kind"] < 3)
    return found.select("doc_id", n(0).alias("n_assign"), n(1).alias("n_access"), n(2).alias("n_hex"),
                        F.sha2(_written(by_form).cast("binary"), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"),
                        n(3).alias("n_entropy"))
