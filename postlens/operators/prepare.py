"""Cleaning: merge hashtag exports, keep the first copy of each post, tokenize
texts and bios, and project the 18-column clean post table.

Merge order is the export's ``feed_rank``, then its ``file_path``, then the
line number inside the file.  Keep-first is a ``row_number`` filter, planned
with a partial ``WindowGroupLimit`` before the shuffle on ``tweet_id``, so a
post id (or the group of missing ids) holding a third of all lines leaves at
most one line per map partition.  Tokenizing runs after that shuffle, on one
line per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import tokenize
from postlens.schema import CLEAN_COLUMNS, RAW_COLUMNS
from postlens.session import broadcast_if_small

MERGE_ORDER = ["feed_rank", "file_path", "line_no"]


def merge_order(ascending: bool = True) -> list[Column]:
    """The merge order of export lines, missing ranks last."""
    if ascending:
        return [F.col(c).asc_nulls_last() for c in MERGE_ORDER]
    return [F.col(c).desc_nulls_first() for c in MERGE_ORDER]


def with_feed_rank(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach ``feed_rank`` and ``file_path`` of each line's export.

    The export list is broadcast after a size check; lines of an unknown
    export keep null rank and sort last.
    """
    dim = broadcast_if_small(feeds.select("feed_id", "feed_rank", "file_path"))
    return lines.join(dim, "feed_id", "left")


def merge_feeds(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """All export lines, repeats kept (UNION ALL), with their export's rank."""
    ranked = with_feed_rank(lines, feeds.select("feed_id", "feed_rank", "file_path"))
    return ranked.select(*RAW_COLUMNS, "feed_rank")


def union_exports(*exports: DataFrame) -> DataFrame:
    """Concatenate exports read separately, binding columns by name."""
    out = exports[0]
    for other in exports[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def keep_first(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order``; null keys form one group."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_posts(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """One raw line per ``tweet_id``: the first in merge order, columns unchanged."""
    ranked = with_feed_rank(lines, feeds)
    first = keep_first(ranked, "tweet_id", merge_order())
    return first.select(*RAW_COLUMNS)


def first_lines(lines: DataFrame, feeds: DataFrame, columns: list[str]) -> DataFrame:
    """For every non-null ``tweet_id``, the requested columns of its first line."""
    keep = list(dict.fromkeys(["tweet_id", *columns]))
    ranked = with_feed_rank(lines.where(F.col("tweet_id").isNotNull())
                            .select(*dict.fromkeys(keep + ["feed_id", "line_no"])), feeds)
    return keep_first(ranked, "tweet_id", merge_order()).select(*keep)


# ---------------------------------------------------------------- stop words and tokens

def stop_word_list(stop_words: DataFrame, lang: str = "en") -> list[str]:
    """The exact stop words of one language.

    They become part of the query plan as a set; a list has at most as many words
    as the language has, whatever the number of posts.
    """
    words = stop_words.where((F.col("lang") == lang) & F.col("word").isNotNull()).select("word").distinct()
    return sorted(r.word for r in words.collect())


def add_tokens(df: DataFrame, columns: dict[str, str], stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """Add token-list columns ``{out_col: text_col}`` under the tokenizer rules."""
    words = stop_word_list(stop_words, lang)
    return df.withColumns({out_col: tokenize(text_col, words) for out_col, text_col in columns.items()})


def tokenize_lines(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens of every distinct export line's post text and author bio."""
    distinct = lines.select("feed_id", "line_no", "tweet", "user_description") \
        .dropDuplicates(["feed_id", "line_no"])
    out = add_tokens(distinct, {"tweet_tokens": "tweet", "bio_tokens": "user_description"},
                     stop_words)
    return out.select("feed_id", "line_no", "tweet_tokens", "bio_tokens")


def project_clean_columns(df: DataFrame) -> DataFrame:
    """The 18 clean columns, in the clean table's order."""
    return df.select(*CLEAN_COLUMNS)


def prepare_posts(lines: DataFrame, feeds: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The clean post table from raw export lines: merge, keep the first copy
    of each post, tokenize post text and bio, project 18 columns."""
    first = dedup_posts(lines, feeds)
    tokens = add_tokens(first, {"tweet_tokenize": "tweet", "user_tokenize": "user_description"},
                        stop_words)
    return project_clean_columns(tokens)


def prepare_exported_posts(lines: DataFrame, feeds: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The clean post table from lines of CSV exports, with ``raw_id``, the id as printed.

    Posts are told apart by that text, so those whose ids are no numbers stay apart; lines
    without an id are one group.
    """
    first = keep_first(with_feed_rank(lines, feeds), "raw_id", merge_order())
    tokens = add_tokens(first, {"tweet_tokenize": "tweet", "user_tokenize": "user_description"}, stop_words)
    return tokens.select("raw_id", *CLEAN_COLUMNS)


def attach_post_text(top: DataFrame, lines: DataFrame, feeds: DataFrame,
                     max_rows: int = 100_000) -> DataFrame:
    """Attach the text of each ranked post's first export line.

    ``top`` is a ranking of at most k rows; its ids are broadcast (after a
    size check) into a semi-join so only the matching export lines are
    shuffled, and keep-first ensures repeated lines never add rows.
    """
    ids = broadcast_if_small(top.select("tweet_id").distinct(), max_rows)
    matching = lines.select("tweet_id", "tweet", "feed_id", "line_no").join(ids, "tweet_id", "left_semi")
    texts = keep_first(with_feed_rank(matching, feeds), "tweet_id", merge_order()) \
        .select("tweet_id", "tweet")
    return top.join(texts, "tweet_id", "left")


def word_counts_by_feed(lines: DataFrame, feeds: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Post-text word occurrences per export, each distinct line counted once."""
    tokens = tokenize_lines(lines, stop_words).select("feed_id", F.explode("tweet_tokens").alias("word"))
    per_feed = tokens.groupBy("feed_id", "word").agg(F.count(F.lit(1)).alias("n"))
    tags = broadcast_if_small(feeds.select("feed_id", "hashtag"))
    return per_feed.join(tags, "feed_id").groupBy("hashtag", "word").agg(F.sum("n").alias("n"))
