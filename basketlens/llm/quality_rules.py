"""Rules on single texts, and removal of lines that many documents of a host share.

Menus, notices and footers are lines that recur on one host.  Lines are
normalised and hashed; a line above the limits of distinct documents on its host
is removed, and a document that loses most of its words that way is rejected.
Lines without letters, such as numbers, rules and closing braces, always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.mixing import WORD
from basketlens.session import materialize


def text_figures(rows: DataFrame) -> DataFrame:
    """Replaces ``text`` by figures of it.

    For ``n_repeat_words``, the words in three-word windows found more than
    once, a window's hash and its place share one number, so that plain sorting
    brings equal windows together; each start then covers its words up to the
    next one.  Two windows of a text with n words look equal by chance with a
    probability of about n / 2^63.
    """
    rows = rows.withColumn("_words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    rows = rows.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(WORD))))
    rows = rows.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("_words").cast("long"))).alias("_bits"),
    ).drop("text", "_lines")
    window = "shiftleft(xxhash64(x, get(_words, i + 1), get(_words, i + 2)), _bits) | i"
    rows = rows.withColumn("_found", F.expr(f"sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (x, i) -> {window}))")).drop("_words")
    same = "coalesce(shiftrightunsigned(x ^ get(_found, i {} 1), _bits) = 0, false)"
    twice = f"filter(_found, (x, i) -> {same.format('-')} or {same.format('+')})"
    rows = rows.withColumn("_starts", F.expr(f"sort_array(transform({twice}, x -> x & (shiftleft(1L, _bits) - 1)))")).drop("_found")
    covered = "aggregate(transform(_starts, (x, i) -> coalesce(least(3L, get(_starts, i + 1) - x), 3L)), 0L, (total, x) -> total + x)"
    return rows.withColumn("n_repeat_words", F.expr(covered)).drop("_starts", "_bits")


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits, punctuation and white space; null if it has no letters."""
    return F.when(F.rlike(line, F.lit(r"\p{L}")), F.xxhash64(F.lower(F.regexp_replace(line, r"[\d\p{Punct}\s]+", ""))))


def _lines(rows: DataFrame) -> DataFrame:
    """(id, version, host, line, host_line, chars) of every line with a word; the host as a hash, no ``line`` and ``host_line`` without letters."""
    lines = F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(WORD))),
        lambda x: F.struct(line_key(x).alias("line"), F.length(x).alias("chars")),
    )
    rows = rows.select("id", "version", "host", F.inline(lines))
    host_line = F.when(F.col("line").isNotNull(), F.xxhash64("host", "line"))
    return rows.select("id", "version", F.xxhash64("host").alias("host"), "line", host_line.alias("host_line"), "chars")


def _common(lines: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """(host_line) of the lines that more documents of their host have than both limits allow."""
    counts = lines.filter("line IS NOT NULL").select("host", "host_line", "version").distinct().groupBy("host", "host_line").count()
    sizes = lines.select("host", "version").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    found = counts.filter(F.col("count") > max_documents).join(sizes, "host")
    return found.filter(F.col("count") > max_share * F.col("documents")).select("host_line")


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = 20,
    max_share: float = 0.05,
    min_left: float = 0.3,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Figures and verdict of every row, by ``id`` and ``version`` (a hash of the text).

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of
    them in repeated three-word windows.  ``removed``: hashes of the row's lines
    that more than ``max_documents`` distinct documents of its host have, and
    more than ``max_share`` of them, as ordinary short lines recur by chance on a
    large host.  Exact copies of a text count as one document.
    ``kept`` is false if ``base_failed`` or if less than ``min_left`` of the
    text is left without those lines.

    A null or blank text has no words and fails.  Null hosts form one host.
    Repeated rows stay and get the same verdict.  Other columns are not read.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    lines = materialize(_lines(rows))
    common = _common(lines, max_documents, max_share)
    lost = lines.join(common, "host_line").groupBy("id", "version", "line").agg(F.sum("chars").alias("chars"))
    lost = lost.groupBy("id", "version").agg(F.sum("chars").alias("lost_chars"), F.collect_set("line").alias("removed"))
    copies = lines.groupBy("id", "version").agg(F.sum("chars").alias("all_chars"))  # repeated rows add up here as they do in lost_chars
    lost = lost.join(copies, ["id", "version"]).select("id", "version", "removed", (F.col("lost_chars") / F.col("all_chars")).alias("lost"))
    figures = materialize(text_figures(rows.drop("host")))  # else a filter on them is moved into their lambdas and slows them
    judged = figures.join(lost, ["id", "version"], "left").withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    )
    left = 1 - F.coalesce("lost", F.lit(0.0))
    return judged.withColumn("kept", ~F.col("base_failed") & (left >= min_left)).drop("lost")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are in ``removed``; unchanged if that is null."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(removed, line_key(x)), F.lit(False)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))
