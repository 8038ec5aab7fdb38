"""Near-duplicate posts: pairs whose word sets have Jaccard similarity at or
above a threshold, found exactly.

Posts with equal word sets are compared as one.  The words of a set are ordered
rarest first, and two sets become candidates only if they share three of their
rarest words.  No pair is missed: sets that are alike enough leave at most d words of
either set unmatched, so their three rarest common words are among the first d + 3 of
both.  Three rare words in common are seldom chance, so the candidates grow with the
pairs that are reported, not with the square of the posts.

The ways to choose three words grow fast with the length of a text.  Pairs of long
sets share a run of neighbours in that order instead: their union, cut into runs, has
more runs than differing words, so one run holds common words only.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import broadcast_if_small

#: Sets of more words than this are compared by runs of neighbours.
LONG_SET = 40


def _shared_keys(num: int, den: int, min_words: int) -> Column:
    """Keys of a set (``w``: its words, rarest first; ``len``: their number), of which any two
    sets with at least ``num / den`` of their words in common share one."""
    chosen = min(3, -(-min_words * num // den))
    most = LONG_SET * den // num * (den - num) // den
    # Ordered by their last word, so that the choices from a shorter start come first.
    choices = sorted(combinations(range(1, most + chosen + 1), chosen), key=lambda c: c[-1])
    counts = [comb(d + chosen, chosen) for d in range(most + 1)]
    unmatched = F.least(F.floor(F.col("len") * (den - num) / den).cast("int"), F.lit(most))
    rarest = F.transform(F.slice(F.lit([list(c) for c in choices]), 1, F.element_at(F.lit(counts), unmatched + 1)),
                         lambda c: F.xxhash64(*(F.element_at("w", c[i]) for i in range(chosen))))
    # Two sets of n words each at least make 2n / (1 + t) words together, of which 2n (1 - t) / (1 + t) differ.
    both = 2 * (LONG_SET + 1)
    run = max(1, both * den // (both * (den - num) + den + num))
    differ = F.floor(F.col("len") * (den - num) / num).cast("int")
    starts = F.sequence(F.lit(1), F.least(run * differ + 1, F.col("len") - run + 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice("w", i, run)))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(F.col("len") * num <= LONG_SET * den, rarest).otherwise(none),
                    F.when(F.col("len") > LONG_SET, runs).otherwise(none))


def word_sets(posts: DataFrame, min_words: int) -> DataFrame:
    """(tweet_id, words, text): the distinct words of each post that has ``min_words`` of them,
    and a digest that tells the sets apart.  Null ids and null words are ignored."""
    words = F.sort_array(F.array_distinct(F.array_compact("tweet_tokenize")))
    return posts.select("tweet_id", words.alias("words")) \
        .where(F.col("tweet_id").isNotNull() & (F.size("words") >= min_words)) \
        .withColumn("text", F.substring(F.unhex(F.sha2(F.to_json("words"), 256)), 1, 16))


def candidates(sets: DataFrame, threshold: float, min_words: int, max_broadcast_words: int = 2_000_000) -> DataFrame:
    """(text_a, text_b): the pairs of different word sets that may be alike enough, each once."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    texts = sets.groupBy("text").agg(F.any_value("words").alias("words"))
    tokens = texts.select("text", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = tokens.join(broadcast_if_small(freq, max_broadcast_words), "word").groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("df", "word")))["word"].alias("w")).withColumn("len", F.size("w"))
    keys = ranked.select("text", "len", F.explode(_shared_keys(num, den, min_words)).alias("key"))
    a, b = keys.alias("a"), keys.alias("b")
    alike = ((F.col("a.text") < F.col("b.text")) & (F.col("b.len") * den >= F.col("a.len") * num)
             & (F.col("a.len") * den >= F.col("b.len") * num))
    return a.join(b, (F.col("a.key") == F.col("b.key")) & alike) \
        .select(F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b")).distinct()


def near_duplicate_posts(posts: DataFrame, threshold: float = 0.8, min_words: int = 5,
                         max_broadcast_words: int = 2_000_000) -> DataFrame:
    """(tweet_id_a, tweet_id_b, similarity) for every pair of posts with at
    least ``min_words`` distinct words and Jaccard similarity >= ``threshold``.

    Null ids and null words are ignored.  A threshold too low for such small
    sets raises an error: ``min_words`` must be at least 2 / (2 * threshold - 1).
    """
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    if min_words * (2 * num - den) < 2 * den:
        raise ValueError(f"threshold {threshold} needs larger word sets than {min_words} words")
    sets = word_sets(posts, min_words)
    texts = sets.groupBy("text").agg(F.any_value("words").alias("words"))
    cand = candidates(sets, threshold, min_words, max_broadcast_words)
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - F.col("inter")
    pairs = (cand.join(texts.select(F.col("text").alias("text_a"), F.col("words").alias("wa")), "text_a")
             .join(texts.select(F.col("text").alias("text_b"), F.col("words").alias("wb")), "text_b")
             .withColumn("inter", inter).withColumn("union", union)
             .where(F.col("inter") * den >= F.col("union") * num)
             .select("text_a", "text_b", (F.col("inter") / F.col("union")).alias("similarity")))
    id_a = sets.select(F.col("text").alias("text_a"), F.col("tweet_id").alias("a"))
    id_b = sets.select(F.col("text").alias("text_b"), F.col("tweet_id").alias("b"))
    between = pairs.join(id_a, "text_a").join(id_b, "text_b").select(
        F.least("a", "b").alias("tweet_id_a"), F.greatest("a", "b").alias("tweet_id_b"), "similarity")
    within = id_a.join(id_b, (F.col("text_a") == F.col("text_b")) & (F.col("a") < F.col("b"))).select(
        F.col("a").alias("tweet_id_a"), F.col("b").alias("tweet_id_b"), F.lit(1.0).alias("similarity"))
    return between.unionByName(within)
