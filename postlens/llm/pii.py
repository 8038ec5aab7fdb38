"""Personal data in texts: exact patterns, and weak labels for what they miss.

Four kinds are found by patterns alone: e-mail and IP addresses, payment card and
phone numbers.  Besides these, every run of digits or word with an at sign that could
be an address or phone number is a candidate.  Three labelers vote on each candidate:
its form, a gazetteer of mail providers and number prefixes, and the words before it.
None is reliable by itself.  Where a candidate overlaps a pattern's span, the pattern
tells what it is; for the others, expectation maximisation estimates from all votes of
the corpus how often each labeler errs and how likely each voting pattern is personal
data.  A naive Bayes classifier over the candidates' features is trained on both and
decides on the candidates apart from the patterns' spans.

All work on texts is done with built-in column functions.  Only the counts of voting
patterns and features, of which there are a fixed number, reach the Spark driver.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import run_dir

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers give the same matches without recursion, so that long runs
# of digits or letters are safe; where a match may only begin at the edge of such a
# run, the look-behind saves trying every other place in it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character has no match, which is quick to see.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9]|)"
#: Candidates of the labelers: spelt-out addresses, and numbers written in groups.
CANDIDATE = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]++"
             r"|(?<![0-9A-Za-z])[(]?[0-9]{2,4}[)]?(?:[\x20./-][0-9]{2,4}){2,4}(?![0-9A-Za-z])")
MAIL_PROVIDERS = "gmail|googlemail|yahoo|hotmail|outlook|icloud|gmx|aol|proton|mail"
NUMBER_PREFIXES = "0[1-9]|1-?800|555"
CUES = "mail|contact|phone|tel|call|fax|mobile|cell|ssn|passport|reach|write to"
#: Matches whose places are added up at once.
STRETCH = 100
#: Characters before a candidate in which the context labeler looks for cues.
CONTEXT_CHARS = 30
LABELERS = ("form", "gazetteer", "context")
#: What the classifier sees: votes, kind, a third of the number of digits, length of the last run of digits.
FEATURES = (*LABELERS, "kind", "digits", "last")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _placed(docs: DataFrame, text: Column, found: dict[str, str]) -> DataFrame:
    """``docs`` with the matches in each column of ``found``, {column: pattern}, as
    (start, end, value) in code points; null if there are none.

    The texts between matches give their places.  A text may have very many matches, so
    places are added up for short stretches first: growing one long array match by match
    takes a time that grows with its square.  Each step is a column that the next one
    uses more than once, which keeps Spark from working it out again for every match.
    """
    def pairs(name: str, pattern: str) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.length)
        both = F.arrays_zip(between.alias("gap"), F.col(name).alias("value"))
        return F.when(F.size(name) > 0, F.filter(both, lambda p: p["value"].isNotNull()))

    def stretches(name: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(name), F.lit(STRETCH)), lambda i: F.slice(name, i, STRETCH))

    def begun(name: str) -> Column:
        def step(state, part):
            length = F.aggregate(part, F.lit(0), lambda n, p: n + p["gap"] + F.length(p["value"]))
            return F.struct((state["at"] + length).alias("at"), F.concat(state["begin"], F.array(state["at"])).alias("begin"))
        return F.aggregate(name, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begin")), step)["begin"]

    def spans(name: str) -> Column:
        def within(part, begin):
            start = F.struct(begin.alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

            def step(state, pair):
                first = state["at"] + pair["gap"]
                end = first + F.length(pair["value"])
                return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
                    first.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))
            return F.aggregate(part, start, step)["spans"]
        return F.when(F.col(name).isNotNull(), F.flatten(F.zip_with(name, f"{name}_begin", within)))

    docs = docs.withColumns({name: pairs(name, pattern) for name, pattern in found.items()})
    docs = docs.withColumns({name: F.when(F.col(name).isNotNull(), stretches(name)) for name in found})
    docs = docs.withColumns({f"{name}_begin": begun(name) for name in found})
    return docs.withColumns({name: spans(name) for name in found}).drop(*(f"{name}_begin" for name in found))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every
    second digit is doubled and the digits of the result are added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    spread = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(spread, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str, found: Column) -> Column:
    """Placed matches of a kind that pass its check, as spans."""
    return F.transform(F.filter(found, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def base_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with an array of (kind, start, end) from the patterns, by kind and start,
    in column ``base``.  Matches of a kind never overlap; a match that fails its
    check (address parts, number of digits, Luhn) is dropped whole."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    some = {k: text.contains(NEEDS[k]) if k in NEEDS else F.lit(True) for k in KINDS}
    out = docs.withColumns({f"_{k}": F.when(some[k], _matches(text, PATTERNS[k])) for k in KINDS})
    out = _placed(out, text, {f"_{k}": PATTERNS[k] for k in KINDS})
    kept = [F.coalesce(_checked(k, F.col(f"_{k}")), F.array().cast(SPANS)) for k in KINDS]
    return out.withColumn("base", F.concat(*kept)).drop(*(f"_{k}" for k in KINDS))


def _cover(spans: Column) -> Column:
    """Bytes as long as the text up to the last of some ordered spans, ``x`` where one lies."""
    def piece(s: Column, before: Column) -> Column:
        return F.when(s.isNotNull(), F.concat(F.repeat(F.lit(" "), s["start"] - before),
                                              F.repeat(F.lit("x"), s["end"] - s["start"])))

    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    return F.array_join(F.zip_with(spans, ends, piece), "").cast("binary")


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, which have ``base`` spans, with column ``candidates``: spans with the
    labelers' votes and their features.  ``known`` is null for spans apart from the base
    spans; else it says whether one that they overlap is of the same kind."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.withColumn("_found", _matches(text, CANDIDATE))
    found = _placed(found, text, {"_found": CANDIDATE})
    # Cutting bytes takes the same time anywhere in a text, however many spans it has.
    found = found.withColumns({f"_on_{k}": F.when(F.col("_found").isNotNull(), _cover(of_kind(F.col("base"), k)))
                               for k in KINDS})

    def on(kind: str, s: Column) -> Column:
        return F.substring(F.col(f"_on_{kind}"), s["start"] + 1, s["end"] - s["start"]).cast("string").contains("x")

    def judged(s: Column) -> Column:
        value, digits = F.lower(s["value"]), F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
        mail = value.rlike("@|[(\\[]at[)\\]]")
        first = F.greatest(F.lit(1), s["start"] + 1 - CONTEXT_CHARS)
        before = F.lower(F.substring(text, first, s["start"] + 1 - first))
        kind = F.when(mail, "email").otherwise("phone")
        same = F.when(mail, on("email", s)).otherwise(on("phone", s))
        other = F.when(mail, on("phone", s)).otherwise(on("email", s)) | on("ip", s) | on("card", s)
        return F.struct(
            F.when(same, True).when(other, False).alias("known"), kind.alias("kind"),
            s["start"].alias("start"), s["end"].alias("end"),
            F.when(mail, value.rlike("[a-z0-9-]\\.[a-z]{2,}$")).otherwise(digits.between(9, 12)).alias("form"),
            F.when(mail, value.rlike(f"(?:{MAIL_PROVIDERS})[0-9]*\\.")).otherwise(
                value.rlike(f"^[(]?(?:{NUMBER_PREFIXES})|[^0-9]555[^0-9]")).alias("gazetteer"),
            before.rlike(f"(?:^|[^a-z])(?:e-?)?(?:{CUES})[^a-z]").alias("context"),
            F.least(F.floor(digits / 3), F.lit(5)).cast("int").alias("digits"),
            F.length(F.regexp_extract(value, "[0-9]*+$", 0)).alias("last"))

    return found.withColumn("candidates", F.when(F.col("_found").isNotNull(), F.transform("_found", judged))).drop(
        "_found", *(f"_on_{k}" for k in KINDS))


def estimate(votes: dict[tuple[bool, ...], int], prior: float = 0.1, steps: int = 100,
             known: dict[tuple[bool, ...], tuple[int, int]] | None = None) -> dict[tuple[bool, ...], float]:
    """The likelihood that a candidate is personal data, for each voting pattern.

    Expectation maximisation over one class and one hit and false-alarm rate per
    labeler, which err independently given the class.  Pseudo-counts keep the
    rates off 0 and 1, and a vote for personal data stays evidence for it.  ``known``
    holds the votes on candidates of known class, as numbers of personal and other
    ones; they count for the labelers' rates.
    """
    n, known = len(LABELERS), known or {}
    sure = [sum(c[k] for c in known.values()) for k in (0, 1)]
    sure_votes = [[sum(c[k] for p, c in known.items() if p[i]) for i in range(n)] for k in (0, 1)]
    hit, alarm = [0.8] * n, [0.1] * n
    patterns = list(product((False, True), repeat=n))

    def likelihood(pattern):
        yes, no = prior, 1 - prior
        for vote, h, a in zip(pattern, hit, alarm):
            yes, no = yes * (h if vote else 1 - h), no * (a if vote else 1 - a)
        return yes / (yes + no)

    for _ in range(steps):
        belief = {p: likelihood(p) for p in patterns}
        yes = sum(c * belief[p] for p, c in votes.items())
        no = sum(votes.values()) - yes
        prior = min(0.5, (yes + 1) / (yes + no + 10))
        for i in range(n):
            hit[i] = (sum(c * belief[p] for p, c in votes.items() if p[i]) + sure_votes[0][i] + 8) / (yes + sure[0] + 10)
            alarm[i] = min(hit[i], (sum(c * (1 - belief[p]) for p, c in votes.items() if p[i])
                                    + sure_votes[1][i] + 1) / (no + sure[1] + 10))
    return {p: likelihood(p) for p in patterns}


def train(counts: list[dict]) -> dict[str, dict]:
    """Log-odds weights of a naive Bayes classifier by feature and value.

    ``counts`` holds rows of votes, features, ``known`` and ``n``, their number.  The
    labelers' pseudo-counts are those of ``estimate``, so that few candidates suffice;
    how common personal data is follows from the candidates of unknown class alone."""
    votes: dict[tuple[bool, ...], int] = {}
    known: dict[tuple[bool, ...], tuple[int, int]] = {}
    for row in counts:
        key = tuple(row[x] for x in LABELERS)
        if row["known"] is None:
            votes[key] = votes.get(key, 0) + row["n"]
        else:
            yes, no = known.get(key, (0, 0))
            known[key] = (yes + row["n"], no) if row["known"] else (yes, no + row["n"])
    belief = estimate(votes, known=known)
    new = sum(n * belief[p] for p, n in votes.items())
    weights: dict[str, dict] = {"": {None: math.log((new + 1) / (sum(votes.values()) - new + 9))}}
    for name in FEATURES:
        voter = name in LABELERS
        seen: dict = {True: (8.0, 1.0), False: (2.0, 9.0)} if voter else {row[name]: (1.0, 1.0) for row in counts}
        for row in counts:
            p = belief[tuple(row[x] for x in LABELERS)] if row["known"] is None else float(row["known"])
            a, b = seen[row[name]]
            seen[row[name]] = (a + row["n"] * p, b + row["n"] * (1 - p))
        yes, no = (sum(v[k] for v in seen.values()) for k in (0, 1))
        odds = {v: math.log(a / yes * no / b) for v, (a, b) in seen.items()}
        weights[name] = {v: max(w, 0.0) if v else min(w, 0.0) for v, w in odds.items()} if voter else odds
    return weights


def train_on(found: DataFrame) -> dict[str, dict]:
    """Classifier weights from all ``candidates`` of the corpus."""
    counts = (found.select(F.explode("candidates").alias("c")).groupBy(*(F.col(f"c.{x}").alias(x) for x in ("known", *FEATURES)))
              .agg(F.count(F.lit(1)).alias("n")))
    return train([r.asDict() for r in counts.collect()])


def all_spans(weights: dict[str, dict], min_probability: float) -> Column:
    """The ``base`` spans and those ``candidates`` that the classifier takes for
    personal data with at least ``min_probability``, by kind and start."""

    def odds(c: Column) -> Column:
        total = F.lit(weights[""][None])
        for name in FEATURES:
            for value, weight in weights[name].items():
                total = total + F.when(c[name] == value, weight).otherwise(0.0)
        return total

    floor = math.log(min_probability / (1 - min_probability))
    added = F.transform(F.filter("candidates", lambda c: c["known"].isNull() & (odds(c) >= floor)),
                        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    both = F.concat("base", F.coalesce(added, F.array().cast(SPANS)))
    return F.concat(*(F.array_sort(of_kind(both, k)) for k in KINDS))


def find_personal_data(docs: DataFrame, min_probability: float = 0.9, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) for every row: arrays of (kind, start, end) in code points,
    end exclusive, by kind and start.

    ``base`` holds what the patterns find; ``spans`` adds candidates that the trained
    classifier takes for personal data with at least ``min_probability``.  A null
    text counts as empty and has no spans; repeated rows are returned each.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    path = run_dir(spark, "personal_data")
    candidates(base_spans(source)).drop("text").write.parquet(path)
    found = spark.read.parquet(path)
    return found.select("doc_id", "base", all_spans(train_on(found), min_probability).alias("spans"))


def mask_documents(docs: DataFrame, min_probability: float = 0.9, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in their texts masked; null texts stay null.

    The rows are stored together with what was found in them, so that each text is
    searched once, to train on and to mask.
    """
    source = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).cast("string").alias("text"))
    path = run_dir(docs.sparkSession, "masked_documents")
    candidates(base_spans(source)).drop("text").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    text = F.col("row")[text_col].cast("string")
    spans = found.withColumn("spans", all_spans(train_on(found), min_probability))
    return spans.select(*(masked(text, F.col("spans")).alias(c) if c == text_col else F.col("row")[c].alias(c)
                          for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans the first stands for what they cover together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state, s):
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] < state["at"], state["text"]).otherwise(F.concat(
                state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda end: F.concat(end["text"], F.substring(text, end["at"] + 1, F.length(text)))))
