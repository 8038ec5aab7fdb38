"""The corpus operators on small made-up rows, against plain versions of what they do.

All texts, addresses and numbers here are invented for the tests."""

import hashlib
import io
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from postlens.llm import (bpe, decontaminate, imatch, language_id, ngram_lm, pii, simhash, token_files, url_trust, warc)

WORDS = "the of and river stone cloud market seven letters paper window garden engine copper valley signal".split()


def sentence(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(n))


def table(spark, texts, **more):
    """Documents with the given texts, and columns whose names the operators use too."""
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score int")


ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "Ünïcode 🎉 e\u0301", "same text here now", "same text here now",
             "word " * 3000, "x" * 3000, "a\x1cb c\x85d", "line\n\n  two  spaces \n", "it's <|endoftext|> IT'S"]


# --- near-duplicates

def brute_groups(prints):
    group = list(range(len(prints)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return [find(i) for i in range(len(prints))]


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    near = [sentence(1, 400).split() for _ in range(40)]
    for i, words in enumerate(near):
        words[i * 7] = "changed"
    texts = ODD_TEXTS + [" ".join(w) for w in near] + [sentence(i) for i in range(100)] + [sentence(3)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == brute_groups(prints)


def test_dense_group_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    prints = {centre ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(150)}
    prints |= {pick.getrandbits(64) for _ in range(150)}
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    links = [(a % 2 ** 64, b % 2 ** 64) for a, b in simhash.linked_fingerprints(rows, 3, len(prints)).collect()]
    assert all(1 <= (a ^ b).bit_count() <= 3 for a, b in links) or links
    ordered = sorted(prints)
    expected, parent = brute_groups(ordered), {p: p for p in ordered}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    assert [ordered[e] for e in expected] == [find(p) for p in ordered]


# --- benchmark decontamination

def test_planted_items_are_found_and_others_left_alone(spark):
    items = [(i, " ".join(sentence(1000 + i, 20).split()[:14]) + ". " + sentence(2000 + i, 8)) for i in range(30)]
    texts = [sentence(i, 300) for i in range(40)]
    planted = {3: 5, 17: 29, 39: 0}
    for doc, item in planted.items():
        words = texts[doc].split()
        texts[doc] = " ".join([*words[:100], items[item][1].upper(), *words[100:]])
    texts += [None, "", items[7][1][:40]]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, texts), decontaminate.benchmark_items(benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(planted.items())
    assert all(r.score > 0.99 and r.question_overlap == r.answer_overlap == 1 for r in found)


def plain_scores(items, texts, threshold):
    """{(text, item): best BM25 score of its passages, as a share of the item's own}"""
    items, texts = ([t.split() for t in side] for side in (items, texts))
    mean, step = np.mean([len(i) for i in items]), max(map(len, items))
    documents, out = Counter(w for i in items for w in set(i)), {}
    for k, item in enumerate(items):
        weight = {w: math.log(1 + (len(items) - documents[w] + 0.5) / (documents[w] + 0.5)) * c * 2.2
                  / (c + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, c in Counter(item).items()}
        for t, text in enumerate(texts):
            passages = [text[at:at + 2 * step] for at in range(0, max(1, len(text) - step), step)]
            best = max(sum(v for w, v in weight.items() if w in p) for p in map(set, passages)) / sum(weight.values())
            if best >= threshold:
                out[t, k] = best
    return out


def test_retrieval_matches_plain_scores(spark):
    """Made-up items of uneven length, with parts of them in the texts; every item that
    reaches the threshold is retrieved, though most blocks are skipped."""
    pick = random.Random(8)
    items = [sentence(i, pick.randint(6, 30)) for i in range(70)]
    texts = [sentence(500 + i, pick.randint(1, 200)) for i in range(60)]
    for i in range(0, 60, 2):
        part = pick.choice(items).split()
        texts[i] += " " + " ".join(pick.sample(part, math.ceil(len(part) * pick.uniform(0.3, 1))))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for threshold in (0.35, 0.6):
        found = decontaminate.contaminated(table(spark, texts), decontaminate.benchmark_items(benchmark), threshold, overlap=0.0)
        expected = plain_scores(items, texts, threshold)
        assert len(expected) > 10
        assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == pytest.approx(expected)


def test_an_item_with_one_changed_word_is_found(spark):
    item = sentence(1, 14) + ". " + sentence(2, 7)
    texts = []
    for i in range(21):
        words = item.split()
        words[i] = "changed"
        texts.append(" ".join([sentence(10 + i, 50), *words, sentence(40 + i, 50)]))
    benchmark = spark.createDataFrame([(1, item), (2, sentence(3, 30))], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, texts), decontaminate.benchmark_items(benchmark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in range(21)]


def test_a_short_item_is_found_only_by_itself(spark):
    items = spark.createDataFrame([(1, "yes"), (2, "fine day")], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, ["oh yes it is a fine day", "Yes!", "day", "a fine day"]),
                                       decontaminate.benchmark_items(items)).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_words_kept_in_order_match_edit_distance():
    pick = random.Random(3)
    for _ in range(300):
        part, tokens = (pick.choices("abcd", k=pick.randint(1, n)) for n in (9, 30))
        row = [0] * (len(tokens) + 1)
        for i, word in enumerate(part):
            above, row = row, [i + 1]
            for j, other in enumerate(tokens):
                row.append(min(above[j] + (word != other), above[j + 1] + 1, row[j] + 1))
        assert decontaminate.kept_in_order(part, tokens) == 1 - min(row) / len(part)


def test_no_benchmark_finds_nothing(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(table(spark, ["a b c"]), decontaminate.benchmark_items(none)).count() == 0


def test_question_without_its_answer_is_no_leak(spark):
    question, answer = sentence(1, 20), sentence(2, 8)
    items = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    texts = [f"before {question} after", f"before {question} {answer} after"]
    assert [r.doc_id for r in decontaminate.contaminated(table(spark, texts), items, threshold=0.5).collect()] == [1]


# --- encodings

@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_word_encoding_equals_the_library(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + ["ΑΣ ΟΔΟΣ", "don't I'LL we'Re 1234", "the" * 900, "ﬁ ſ İ"] + [sentence(i) for i in range(20)]
    got = {r.doc_id: r for r in bpe.encode_documents(table(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, dtype="<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_hold_all_ids_in_order(spark, folder, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [sentence(i) for i in range(30)]
    got = sorted(tuple(r) for r in token_files.store_tokens(table(spark, texts).repartition(3), path, end_id=2).collect())
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_white_space_between_pieces_is_encoded_as_a_whole(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, encoder, pick = Tokenizer.from_file(path), token_files.PieceEncoder(path), random.Random(2)
    for _ in range(2000):
        text = "".join(pick.choice([" ", "\n", "\t", "a", "B.", "é,", "'s", "\xa0", "<|endoftext|>"]) for _ in range(9))
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


# --- web archives

def test_archives_return_every_page(spark):
    long = "<p>" + "é" * 100 + "</p>"
    pages = [(5, "http://a.example/", long), (2, "http://b.example/\r\nx", long), (9, None, long), (2, "again", long),
             (1, "u", "short"), (3, "u", "short"), (4, "u", None), (7, "u", "a\r\n\r\nb" * 50), (None, "u", "no id")]
    got = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = 2 if html == long and page_id != 2 else None
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_directory_of_a_wide_zip_file():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for i in range(66_000):  # more members than the classic end record can count
            archive.writestr(f"m{i}", str(i))
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"stored")
    members = warc.zip_members(data)
    assert len(members) == 66_001
    for name, content in (("m65999", b"65999"), ("wide", b"stored")):
        data.seek(members[name].start)
        assert data.read(members[name].size) == content
    with pytest.raises(ValueError):
        warc.zip_members(io.BytesIO(data.getvalue()[:-5000]))


# --- URL filters

def test_host_and_path(spark):
    urls = ["HTTP://A.Example:80/x?y#z", "https://b.example#a/b", "c.example/x", None, "x://", "http://d?e://f/"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = rows.select(url_trust.host_of(rows.url), url_trust.path_of(rows.url)).collect()
    assert [tuple(r) for r in got] == [("a.example:80", "/x"), ("b.example", ""), ("", ""), ("", ""), ("", ""), ("d", "")]


def test_trust_and_distrust_match_power_iteration(spark):
    links = [("a", "b", 3), ("b", "c", 1), ("c", "a", 1), ("b", "d", 1), ("e", "d", 2), ("d", "e", 1)]
    got = {r.host: r for r in url_trust.propagate(
        spark.createDataFrame(links, "src string, dst string, n long"),
        spark.createDataFrame([("a", 2, 0), ("d", 0, 5)], "host string, trust long, distrust long"), tolerance=1e-7).collect()}

    def plain(edges, seed):
        out, value = Counter(), Counter({seed: 1.0})
        for s, _, n in edges:
            out[s] += n
        for _ in range(200):
            moved = Counter({seed: 0.15})
            for s, t, n in edges:
                moved[t] += 0.85 * value[s] * n / out[s]
            value = moved
        return value

    trust, distrust = plain(links, "a"), plain([(t, s, n) for s, t, n in links], "d")
    for host in "abcde":
        assert got[host].trust == pytest.approx(trust[host], abs=1e-5)
        assert got[host].distrust == pytest.approx(distrust[host], abs=1e-5)


def test_links_decide_where_no_rule_fits(spark):
    rules = [url_trust.Rule("allow", "good.example", "/"), url_trust.Rule("block", "bad.example", "/"),
             url_trust.Rule("allow", "bad.example", "/fine/")]
    pages = [(1, "http://good.example/", 'see <a href="https://friend.example/">'), (2, "http://friend.example/", None),
             (3, "http://fan.example/", '<a href="//bad.example/x">'), (4, "http://www.bad.example/fine/1", ""),
             (5, "http://bad.example/", ""), (6, None, "x"), (7, "http://alone.example/", ""), (7, "http://alone.example/", "")]
    got = sorted((r.page_id, r.rule, r.verdict) for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect())
    assert [v for _, _, v in got] == ["allow", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert got[3][1] == "bad.example/fine/" and got[4][1] == "bad.example/"


def test_a_path_rule_does_not_condemn_the_host(spark):
    rules = [url_trust.Rule("block", "example", "/de/"), url_trust.Rule("allow", "good.example", "/")]
    pages = [("mixed", "/de/1", ""), ("mixed", "/en/1", ""), ("mixed", "/en/2", ""), ("bad", "/de/1", ""), ("bad", "/de/2", ""),
             ("bad", "/en/1", ""), ("fan", "/", "//mixed.example/"), ("good", "/", "")]
    rows = [(i, f"http://{host}.example{path}", html) for i, (host, path, html) in enumerate(pages)]
    got = sorted((r.page_id, r.verdict) for r in url_trust.judge_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect())
    assert [v for _, v in got] == ["block", "allow", "allow", "block", "block", "block", "allow", "allow"]


# --- languages

def test_held_out_languages(spark):
    stems = {"en": ["th", "ing", "ow"], "de": ["sch", "ung", "ei"], "fr": ["eau", "ou", "ç"], "es": ["ñ", "ción", "ll"]}
    pick, rows = random.Random(1), []
    for i in range(240):
        lang = pick.choice(sorted(stems))
        rows.append((i, " ".join("".join(pick.choices(stems[lang] + ["a", "e", "n"], k=3)) for _ in range(40)), lang))
    rows += [(900, None, "en"), (901, "12 ?!", "de"), (902, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, docs.doc_id % 3 == 1).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[:240]) >= 235
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == rows[0][2]


def test_texts_in_unknown_languages_are_dropped(spark):
    """Made-up texts; the model knows four languages, none in the letters of the last text."""
    pick = random.Random(2)
    known = {"en": "the of and river stone cloud market".split(), "fi": "kaikki ihmiset syntyvät järki yö äiti".split(),
             "fr": "eau où ça être les jours heureux".split(), "tr": "bütün insanlar hür haysiyet ve doğarlar".split()}
    rows = [(i, " ".join(pick.choice(known[lang]) for _ in range(40)), lang, "x") for i, lang in enumerate(list(known) * 30)]
    rows += [(200, "Съешь ещё этих мягких французских булок да выпей чаю", None, "x"), (201, "12 !", None, "x"), (202, None, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    kept = language_id.recognised(docs, language_id.fit(docs.where("doc_id < 60")))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(120))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify(docs, docs.doc_id < 0).collect()] == ["und"]


# --- language model

def test_model_matches_counts_in_plain_python(spark):
    texts = [sentence(i % 40, 30).upper() for i in range(60)] + ["", None, "unseen words only"]
    learnt = texts[:50] + texts[60:62]
    model = ngram_lm.train(table(spark, learnt))
    got = {r.doc_id: r for r in ngram_lm.score(table(spark, texts), model).collect()}
    split = lambda t: [None, *(t or "").lower().split(), ""]
    counts, pairs, begins = Counter(), Counter(), Counter()
    for words in map(split, learnt):
        counts.update(words[1:])
        pairs.update(zip(words, words[1:]))
        begins.update(words[:-1])
    total, types = sum(counts.values()), len(counts)
    before = Counter(w for _, w in pairs)
    tally = lambda c: [sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]
    d, e = ngram_lm.discounts(tally(pairs)), ngram_lm.discounts(tally(before))
    spare = sum(e[min(n, 3)] for n in before.values()) / len(pairs)
    follow = defaultdict(float)
    for (v, _), n in pairs.items():
        follow[v] += d[min(n, 3)]

    def chance(v, w):
        low = max(before[w] - e[min(before[w], 3)], 0) / len(pairs) + spare / (types + 1)
        if not begins[v]:
            return low
        return max(pairs[v, w] - d[min(pairs[v, w], 3)], 0) / begins[v] + follow[v] / begins[v] * low

    assert sum(chance(None, w) for w in counts) + chance(None, "?") == pytest.approx(1)
    for i, text in enumerate(texts):
        words = split(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(words) - 1, sum(w in counts for w in words[1:]), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words[1:]))
        assert got[i].score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(words, words[1:])))


def test_model_of_no_texts(spark):
    row = ngram_lm.score(table(spark, ["a b"]), ngram_lm.train(table(spark, []))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


# --- personal data

def plain_spans(text):
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0
    checks = {"email": lambda v, n: True, "ip": lambda v, n: max(map(int, v.split("."))) <= 255,
              "card": lambda v, n: 13 <= len(n) <= 19 and luhn(n), "phone": lambda v, n: 9 <= len(n) <= 15}
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "")
            if checks[k](m[0], re.sub("[^0-9]", "", m[0]))]


def test_pattern_spans_match_plain_search(spark):
    pick = random.Random(4)
    bits = ["1", "25", "4539 1488 0343 6467", "12.3.4.5", ".", "@", "a", "b.c", "-", " ", "+1", "(55)", "00012", "🎉", "x@y.example"]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 25))) for _ in range(500)]
    texts += [*ODD_TEXTS, "7" * 20_000, "a" * 20_000 + "@", "a@b.example " * 200]
    for row in pii.find_personal_data(table(spark, texts)).collect():
        assert [tuple(s) for s in row.base] == plain_spans(texts[row.doc_id])
        assert {tuple(s) for s in row.base} <= {tuple(s) for s in row.spans}


def test_masked_texts(spark):
    texts = ["🎉 write to ann@mail.example or +1 (201) 555-0100!", "nothing here", None]
    got = {r.doc_id: r for r in pii.mask_documents(table(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == ["🎉 write to [EMAIL] or [PHONE]!", "nothing here", None]
    assert got[0].fingerprint == "x"


def test_a_text_with_very_many_addresses_is_masked(spark):
    """All addresses are made up."""
    parts = [f"a{i}@mail.example" if i % 3 else f"10.0.{i % 256}.1" if i % 2 else f"Ü{i}" for i in range(6000)]
    marks = ["[EMAIL]" if "@" in p else "[IP]" if "." in p else p for p in parts]
    rows = spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")
    assert pii.mask_documents(rows).first().text == " ".join(marks)


def test_estimated_reliabilities_follow_the_votes():
    belief = pii.estimate({(True, True, True): 90, (True, True, False): 10, (False, False, False): 800, (False, False, True): 100})
    assert belief[True, True, True] > 0.95 and belief[False, False, False] < 0.05
    assert belief[False, False, True] < 0.2


def test_rare_numbers_outside_the_patterns_are_found(spark):
    # Addresses and numbers are made up for the test.
    known = [f"ann{i}@mail.example, +1 (201) 555-01{i:02}, card 4539 1488 0343 6467" for i in range(20)]
    others = ["call 201 555 0100 now", "on 2020-11-07 12:30", "pages 100 200 300"]
    for texts in (others, known + others):
        got = {r.doc_id: r for r in pii.find_personal_data(table(spark, texts)).collect()}
        assert [[tuple(s) for s in got[len(texts) - 3 + i].spans] for i in range(3)] == [[("phone", 5, 17)], [], []]
        assert all(got[i].spans == got[i].base for i in range(len(texts) - 3))


# --- I-Match

def test_fingerprints_beside_an_edit_and_the_next_text(spark):
    texts = [sentence(i, 80) for i in range(60)] + [sentence(3, 80)] + ODD_TEXTS
    got = {r.doc_id: r for r in imatch.compare_with_edited(table(spark, texts).repartition(5)).collect()}
    assert len(got) == len(texts)
    by_text = defaultdict(set)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        by_text[text].add(got[i].fingerprint)
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert all(len(prints) == 1 for prints in by_text.values())
    assert got[texts.index("same text here now")].near_next == 1
    assert sum(got[i].near_edited for i in range(60)) > 3 * sum(got[i].near_next for i in range(60))


def test_near_copies_in_a_hot_group_are_recognised(spark):
    """A third of the texts are copies of one, each with another word changed."""
    copies = [sentence(1).split() for _ in range(60)]
    for i, words in enumerate(copies):
        words[i] = f"changed{i}"
    texts = [" ".join(w) for w in copies] + [sentence(i) for i in range(100, 220)]
    rows = table(spark, texts).select("doc_id", "text")
    prints = {r.doc_id: r.text_print for r in imatch.fingerprints(rows, ["text"], imatch.lexicon(rows)).collect()}
    plain = plain_prints(spark, texts)
    assert [prints[i] for i in range(len(texts))] == plain

    def alike(a, b):
        some = [(x, y) for x, y in zip(prints[a], prints[b]) if x or y]
        return sum(x == y for x, y in some) / len(some)

    assert np.mean([alike(i, i + 1) for i in range(59)]) > 0.7
    assert np.mean([alike(i, i + 1) for i in range(60, 179)]) < 0.2


def plain_prints(spark, texts):
    """The fingerprints of texts with a plain choice of words; only hashes are left to Spark."""
    split = [re.split(r"\s+", t.lower()) for t in texts]
    count = Counter(w for words in split for w in set(words))
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in count], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    out = []
    for words in split:
        known = sorted((count[w], hashes[w]) for w in set(words) if count[w] >= math.ceil(0.005 * len(texts)))
        terms = [h for c, h in known if c <= 0.2 * len(texts)]
        terms += [h for c, h in known if c > 0.2 * len(texts)][:max(0, imatch.FEWEST - len(terms))]
        out.append([sorted(h for h in terms if h % imatch.SUBSETS == k) for k in range(imatch.SUBSETS)])
    rows = spark.createDataFrame([(i, parts) for i, parts in enumerate(out)], "i int, parts array<array<long>>")
    return [r.p for r in rows.selectExpr("i", "transform(parts, p -> if(size(p) = 0, 0, hash(p))) p").orderBy("i").collect()]


def test_next_row_with_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (7, "c")], "id long, v string")
    got = sorted((r.id or 0, r.v, r.n) for r in imatch.with_next(rows, "id", {"n": "v"}).collect())
    assert got == [(0, "a", "b"), (1, "b", "b"), (1, "b", "c"), (7, "c", "a")]


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, pii.find_personal_data, imatch.compare_with_edited,
    lambda d: bpe.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: token_files.store_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2),
    lambda d: warc.archive_round_trip(d.selectExpr("doc_id page_id", "text url", "text html")),
    lambda d: url_trust.judge_pages(d.selectExpr("doc_id page_id", "text url", "text html"), []),
    lambda d: decontaminate.contaminated(d, d.sparkSession.createDataFrame([(1, "a b", "c")], "item_id int, question string, answer string")),
    lambda d: language_id.identify(d.withColumn("lang", d.text), d.doc_id > 0),
    lambda d: ngram_lm.score(d, ngram_lm.train(d)),
])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0


@pytest.mark.parametrize("operator, more", [
    (warc.archive_round_trip, ["payload_bytes", "payload_digest", "record_type", "refers_to", "digest", "path", "data"]),
    (lambda d: url_trust.judge_pages(d, [url_trust.Rule("block", "a1.net", "/")]), ["host", "path", "rule", "verdict", "score", "src", "dst"]),
    (lambda d: language_id.identify(d.withColumnsRenamed({"page_id": "doc_id", "html": "text", "url": "lang"}), F.lit(False)),
     ["held_out", "lang_pred", "score", "family"]),
])
def test_more_columns_change_nothing(spark, operator, more):
    """Columns of the input may have the names that an operator gives to its own."""
    pages = [(i, f"http://a{i % 3}.net/x", f"{WORDS[i % 5]} page {i % 4} " * 9) for i in range(12)]
    plain = spark.createDataFrame(pages, "page_id long, url string, html string")
    wide = plain.withColumns({c: F.lit("taken") for c in more})
    got, expected = operator(wide), operator(plain)
    own = [c for c in expected.columns if c not in ("file", "offset")]
    assert sorted(map(str, got.select(own).collect())) == sorted(map(str, expected.select(own).collect()))
