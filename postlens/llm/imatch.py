"""I-Match fingerprints: a text is known by its telling words.

Words that occur in nearly all texts say nothing, and words that occur in hardly any
are often slips; only the band between is kept.  The words in this band, the
lexicon, are dealt at random into ``SUBSETS`` subsets.  For every subset, the text's
distinct words in it are sorted and hashed.  An edit changes only the hashes of subsets
that hold a changed word, so the share of equal hashes tells how alike two texts are.

Where many texts are copies of each other, all their words are common and none is in the
band.  A text with few words in it is known by its own rarest common words as well.

All work is done with built-in column functions.  The lexicon can be given to every task
at any scale: words that occur in a share ``least`` of the texts can number at most the mean
of distinct words in a text divided by ``least``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import run_dir

SUBSETS = 32
#: Words by which a text should be known at least, if it has that many.
FEWEST = 24


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, lower-cased and split at white space."""
    return F.transform(F.split(F.lower(text), r"\s+"), lambda word: F.xxhash64(word))


def lexicon(texts: DataFrame, least: float = 0.005, most: float = 0.2) -> DataFrame:
    """(terms, common): one row with the hashes of all words that occur in a share of
    ``least`` to ``most`` of the rows of column ``text``, and of those in more, rarest first."""
    n = texts.count()
    terms = texts.select(F.explode(F.array_distinct(word_hashes(F.col("text")))).alias("term"))
    kept = terms.groupBy("term").count().where(F.col("count") >= math.ceil(least * n))
    banded = F.col("count") <= max(1, math.floor(most * n))
    common = F.sort_array(F.collect_list(F.when(~banded, F.struct("count", "term"))))
    return _stored(kept.agg(F.collect_list(F.when(banded, F.col("term"))).alias("terms"),
                            F.transform(common, lambda c: c["term"]).alias("common")))


def _place(bounds: list[int], value: Column) -> Column:
    """How many of the ascending bounds are at most ``value``, in two short steps."""
    width = max(1, math.isqrt(len(bounds)))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    firsts = F.array(*(F.lit(g[0]).cast("long") for g in groups))
    group = F.size(F.filter(firsts, lambda b: b <= value))
    inside = F.array(*(F.array(*(F.lit(b).cast("long") for b in g)) for g in groups))
    return F.when(value.isNull() | (group == 0), 0).otherwise(
        (group - 1) * width + F.size(F.filter(F.get(inside, group - 1), lambda b: b <= value)))


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the values that the next row by id has: {new column: column}.

    After the last row comes the first.  Rows with a null id come first; rows that
    repeat an id follow each other in any order.  Ids are cut into ranges that are
    worked on apart; the first row of each range also visits the range before.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx(id_col, [i / parts for i in range(1, parts)], 100 * parts)
    lowest, found, nulls = rows.agg(F.min(id_col), cuts, F.count(F.when(F.col(id_col).isNull(), 1))).first()
    bounds = sorted({b for b in found or [] if b > lowest})
    own = _place(bounds, F.col(id_col)) if bounds else F.lit(0)
    visit = F.struct((own - 1).alias("range"), F.lit(True).alias("visits"), F.lit(False).alias("last"))
    first = F.col(id_col).isNull() if nulls else F.col(id_col) == (lowest if lowest is not None else 0)
    places = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("visits"), F.lit(False).alias("last")),
        F.when(F.col(id_col).isin(bounds), visit) if bounds else F.lit(None),
        F.when(first, F.struct(F.lit(len(bounds)).alias("range"), F.lit(True).alias("visits"), F.lit(True).alias("last")))))
    order = Window.partitionBy("_range").orderBy("_last", F.col(id_col).asc_nulls_first(), "_visits")
    placed = rows.select("*", F.explode(places).alias("_at")).select(
        *rows.columns, F.col("_at.range").alias("_range"), F.col("_at.visits").alias("_visits"), F.col("_at.last").alias("_last"))
    return placed.withColumns({new: F.lead(c).over(order) for new, c in columns.items()}).where("not _visits").drop(
        "_range", "_visits", "_last")


def _subset_hashes(terms: Column, text_hash: Column) -> Column:
    """One 32-bit hash per subset, 0 for a subset without words of the text.  A text
    without any word of the band is known by its whole content instead.

    One expression walks the subsets; spelled out one by one they took far more of an
    executor's memory.
    """
    subsets = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.filter(
        terms, lambda term: F.pmod(term, F.lit(SUBSETS)) == k))
    hashes = F.transform(subsets, lambda part: F.when(F.size(part) == 0, 0).otherwise(F.hash(F.sort_array(part))))
    whole = F.concat(F.array(text_hash), F.array_repeat(F.lit(0), SUBSETS - 1))
    return F.when(F.size(terms) == 0, whole).otherwise(hashes)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets in which either text has words."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    some = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
    return F.when(some == 0, 1.0).otherwise(same / some)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hex digits, eight for each subset."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def fingerprints(rows: DataFrame, text_cols: list[str], band: DataFrame) -> DataFrame:
    """``rows`` with a fingerprint ``<column>_print`` in place of each text.

    ``band`` is the lexicon; every task gets it as two arrays, so no word is shuffled.
    """
    kept = [c for c in rows.columns if c not in text_cols]
    terms, common = band.select("terms").scalar(), band.select("common").scalar()

    def filled(words: Column, own: Column) -> Column:
        # The common words of the text, in the order of the lexicon.
        more = F.slice(F.array_intersect(common, words), F.lit(1), F.lit(FEWEST) - F.size(own))
        return F.when(F.size(own) < FEWEST, F.concat(own, more)).otherwise(own)

    # The terms are found in a step of their own, once for all subsets.
    found = rows.select(
        *kept, *text_cols, *(F.array_intersect(word_hashes(F.col(c)), terms).alias(f"_{c}_terms") for c in text_cols))
    found = found.select(
        *kept, *(filled(word_hashes(F.col(c)), F.col(f"_{c}_terms")).alias(f"_{c}_terms") for c in text_cols),
        *(F.hash(F.lower(F.col(c))).alias(f"_{c}_hash") for c in text_cols))
    return found.select(*kept, *(_subset_hashes(F.col(f"_{c}_terms"), F.col(f"_{c}_hash")).alias(f"{c}_print")
                                 for c in text_cols))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each text stands up to an edit.

    The edited text keeps the first half and continues with the beginning of the next
    document.  Returns (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next): both fingerprints, and the likeness of
    the text to its edited form and to the next document.  A null text counts as
    empty; texts without words are alike.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(texts, "doc_id", {"next_text": "text"}).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    pairs = pairs.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    prints = fingerprints(pairs, ["text", "edited"], lexicon(texts))
    return with_next(_stored(prints), "doc_id", {"next_print": "text_print"}).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text_print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("text_print"), F.col("next_print")).alias("near_next"))


def _stored(prints: DataFrame) -> DataFrame:
    path = run_dir(prints.sparkSession, "imatch")
    prints.write.parquet(path)
    return prints.sparkSession.read.parquet(path)
