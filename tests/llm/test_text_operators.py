"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts are made up for the tests: random words, invented insults and fake credentials.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlens.llm.backoff_model import score_texts as score_by_model
from dispatchlens.llm.benchmark_leaks import find_leaks
from dispatchlens.llm.components import connected_components
from dispatchlens.llm.credential_links import redacted, scan_documents
from dispatchlens.llm.jaccard_join import jaccard_components
from dispatchlens.llm.language_id import predict_languages, train_language_model
from dispatchlens.llm.packing import best_two_fit, pack_documents
from dispatchlens.llm.repeated_passages import repeated_passages
from dispatchlens.llm.toxicity import score_texts, train_toxicity_model
from dispatchlens.llm.url_filter import GlobSet, HostRule, filter_urls, rules_from_table
from dispatchlens.llm.vector_search import top_products

SCHEMA = "doc_id long, text string, key string, id string, set_id int"  # the last three clash with inner names
ODD = [None, "", " \n\t ", "one", "Ünï çødé ñ", "a b c", "a b c"]


def _docs(spark, texts: list[str | None], first: int = 0):
    rows = [(first + i, t, "k", "i", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)  # the last row comes twice


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _random_texts(seed: int, n: int) -> list[str]:
    pick, words = random.Random(seed), [f"w{i}" for i in range(200)]
    texts: list[str] = []
    for _ in range(n):
        text = pick.choices(words, k=pick.choice([2, 4, 6, 9, 15, 40, 120]))
        if texts and pick.random() < 0.6:
            text = pick.choice(texts).split()
            for _ in range(pick.randint(0, 2)):
                text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(" ".join(text))
    return texts


def test_near_duplicates_equal_all_pairs(spark):
    texts = [*_random_texts(1, 600), *ODD]
    sets = [{tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if (w := _words(t)) else set() for t in texts]
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(_docs(spark, texts), 4, 85).collect()}
    assert got == {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_long_chains_are_one_component(spark):
    chain = [0, *range(400, 0, -1)]  # the smallest id is at the end where the others are largest
    links = spark.createDataFrame([*zip(chain, chain[1:]), (1001, 1000)], "a long, b long")
    got = {r.id: r.label for r in connected_components(links).collect()}
    assert got == {i: 0 for i in chain} | {1000: 1000, 1001: 1000}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [" ".join(f"q{i}x{j}" for j in range(n)) for i, n in enumerate((3, 15, 30, 60))]
    edited = items[3].replace("q3x30", "other")
    texts = ["some words " + items[1].upper() + " more words", items[2], f"x {edited} y", " ".join(items[3].split()[:30]), items[0], *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): texts[r.doc_id][r.start:r.end] for r in find_leaks(_docs(spark, texts), benchmark).collect()}
    assert got == {(0, 1): items[1].upper(), (1, 2): items[2], (2, 3): edited, (4, 0): items[0]}


def test_leaks_at_the_ends_of_texts_are_found(spark):
    items = [[f"q{i}x{j}" for j in range(n)] for i, n in enumerate((50, 2))]
    texts = [items[0][:25] + items[0][26:], ["x"] * 30 + items[0][:42], items[0][8:] + ["x"] * 30, ["x"] * 30 + items[1]]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert got == {(0, 0), (1, 0), (2, 0), (3, 1)}


def test_leaks_with_a_replaced_sentence_are_found(spark):
    items = [[f"q{i}x{j}" for j in range(n)] for i, n in enumerate((200, 500))]
    texts = [(i, item[:at] + [f"other{j}" for j in range(n)] + item[at + n:]) for i, (item, n) in enumerate(zip(items, (17, 45), strict=True))
             for at in range(10, len(item) - n - 5, 20)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, [" ".join(t) for _, t in texts]), benchmark).collect()}
    assert got == {(row, i) for row, (i, _) in enumerate(texts)}


def test_passages_shared_by_texts(spark):
    def own(tag: str, n: int) -> str:
        return " ".join(f"{tag}{i}" for i in range(n))

    passage, short = own("p", 70), own("s", 30)
    texts = [f"{own('a', 40)} {passage} {own('b', 90)}", f"{own('c', 5)} {passage}", f"{short} {own('d', 60)}", f"{own('e', 60)} {short}", *ODD]
    got = sorted((r.doc_id, r.start_word, r.end_word) for r in repeated_passages(_docs(spark, texts)).collect())
    assert got == [(0, 40, 110), (1, 5, 75)]


def test_passages_around_a_frequent_line_equal_all_windows(spark):
    def own(tag: str, n: int) -> list[str]:
        return [f"{tag}{i}" for i in range(n)]

    line = own("line", 42)
    texts = [[*own(f"o{i}x", 20), *line, *own(f"p{i}x", 20)] for i in range(60)]
    for i in range(20):
        side, parts = own(f"side{i}x", 8), (own(f"u{i}x", 35), own(f"v{i}x", 35))
        texts += [[*own(f"q{i}x{j}x", 20), *line, *side, *own(f"r{i}x{j}x", 20)] for j in range(2)]
        texts += [[*own(f"s{i}x{j}x", 20), *side, *line, *own(f"t{i}x{j}x", 20)] for j in range(2)]
        texts += [[*parts[0], *parts[1]], [*own(f"y{i}x", 30), *parts[0]], [*parts[1], *own(f"z{i}x", 30)]]  # no 50 words in common
    owners = defaultdict(set)
    for i, t in enumerate(texts):
        for start in range(len(t) - 49):
            owners[tuple(t[start:start + 50])].add(i)
    want = {(i, start, start + 50) for i, t in enumerate(texts) for start in range(len(t) - 49) if len(owners[tuple(t[start:start + 50])]) > 1}
    got = {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(_docs(spark, [" ".join(t) for t in texts])).collect()}
    assert got == want and len(want) == 80


def test_model_scores_known_counts_and_prefers_seen_order(spark):
    texts = ["the cat sat on the mat"] * 20 + ["mat the on sat cat the", "unseen words only", *ODD]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in score_by_model(docs, F.col("doc_id") < 20).collect()}
    counts = Counter(w for t in texts[:20] for w in [*_words(t), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*_words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 0
    assert got[0].score > got[20].score > got[21].score - 20 and got[0].score > got[0].base_score


def test_scores_equal_a_walk_through_the_automaton(spark):
    texts = [*_random_texts(4, 80), "the cat sat on the mat", "the cat sat on the hat", "the cat sat", *ODD]
    learned = range(60, len(texts) - 4)
    got = {r.doc_id: r.score for r in score_by_model(_docs(spark, texts[:-1]), F.col("doc_id").between(learned[0], learned[-1])).collect()}
    counts: dict[tuple, Counter] = defaultdict(Counter)  # what followed each state; None stands for an end
    for i in learned:
        state = (None, None)
        for word in [*_words(texts[i]), None]:
            for cut in range(3):
                counts[state[cut:]][word] += 1
            state = (*state, word)[-2:]
    words = counts[()]
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)

    def weight(state: tuple, word) -> float:
        """Weight of the arc for a word, or of the failure arcs up to a state that has one."""
        if not state:
            return (words[word] - discount if words[word] else discount * len([w for w in words if words[w]])) / words.total()
        half, total = {1: 100.0, 2: 10.0}[len(state)], counts[state].total() if state in counts else 0
        fail = half / (total + half)
        return (counts[state][word] / (total + half) if total else 0) + fail * weight(state[1:], word)

    for i, text in enumerate(texts[:-1]):
        state, total = (None, None), 0.0
        for word in [*_words(text), None]:
            total += math.log10(weight(state, word))
            state = (*state, word)[-2:]
        assert got[i] == pytest.approx(total)


def _first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        place = next((i for i, r in enumerate(room) if r >= n), None)
        if place is None:
            room.append(capacity)
            place = -1
        room[place] -= n
    return len(room)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*_random_texts(2, 60), "long " * 700, "don't STOP, café <|endoftext|> 12", *ODD]
    rows = pack_documents(_docs(spark, texts), path, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    encoder = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert sum((pieces[i][s] for s in sorted(pieces[i])), []) == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= _first_fit_decreasing([r.length for r in rows], 256)


def test_best_two_fit_swaps_the_shortest_piece():
    assert [sorted(b) for b in best_two_fit(np.array([6, 3, 2, 2]), 10)] == [[0, 2, 3], [1]]


def test_globs_and_host_rules(spark):
    globs = ["*.example.com/a*", "exact", "x?z*end", "*" + "long" * 40 + "*"]
    texts = ["www.example.com/abc", "example.com/a", "exact", "exactly", "xyz--end", "xz end", "ab" + "long" * 40, ""]
    wanted = [re.compile("(?s)" + "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in g) + r"\Z") for g in globs]
    assert GlobSet(globs).match([t.encode() for t in texts]).tolist() == [[bool(w.match(t)) for w in wanted] for t in texts]
    urls = ["http://A.net/x", "https://www.example.net/en/1?q#f", "http://notnet/x", None, "no scheme", "http://ads-1.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, [HostRule("net/", "block"), HostRule("example.net/en/", "allow")]).orderBy("page_id").collect()]
    assert got == [("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"), ("notnet", "/x", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("ads-1.example.org", "/", None, "block")]


def test_host_rules_ignore_other_hosts_in_the_path(spark):
    urls = ["https://example.com/go/www.shop.net/x", "https://bad.net/go/www.example.net/en/", "https://example.com/www.ads.example.org/", "https://porn/a.b/c",
            "https://example.com/x.porn.org/", "https://www.ads.example.com/a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.rule, r.verdict) for r in filter_urls(pages, [HostRule("net/", "block"), HostRule("example.net/en/", "allow")]).orderBy("page_id").collect()]
    assert got == [(None, "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]


def test_hosts_that_say_what_they_are_for(spark):
    hosts = ["ads.shop.example", "big-casino-club.example", "essex.example", "www.bet-now.example", "better.example", "cheap.pills.example", "casinos.example", "uploads.example"]
    pages = spark.createDataFrame([(i, f"https://{host}/casino/ads") for i, host in enumerate(hosts)], "page_id long, url string")
    got = [r.category for r in filter_urls(pages, []).orderBy("page_id").collect()]
    assert got == ["adverts", "gambling", None, "gambling", None, "spam", None, None]
    table = spark.createDataFrame([("*^pills^*", "health"), ("*/casino/*", None), (None, "x")], "glob string, category string")
    rows = filter_urls(pages, [HostRule("essex.example/", "allow")], rules_from_table(table)).orderBy("page_id").collect()
    assert [(r.verdict, r.category) for r in rows] == [("allow", None) if i == 2 else ("block", "health" if i == 5 else "listed") for i in range(8)]
    assert all(r.verdict == "allow" for r in filter_urls(pages, [], []).collect())
    with pytest.raises(ValueError):
        rules_from_table(table, most=1)


def test_weak_credential_parts_need_a_partner(spark):
    key = "Ab3" * 14  # made up, like every value below
    texts = [f"é user: someone {key}", f"nothing but {key}", "password = 'hunter22' at https://db.example.com/x", "see https://example.com/x", "token: abc", *ODD]
    found = scan_documents(_docs(spark, texts)).withColumn("safe", redacted(F.col("text"), F.col("spans")))
    got = {r.doc_id: ([(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans], r.safe) for r in found.collect()}
    assert got[0] == ([("user", "user: someone"), ("blob", key)], "é [REDACTED] [REDACTED]")
    assert got[2][0] == [("assign", "password = 'hunter22"), ("endpoint", "https://db.example.com/x")]
    assert all(got[i] == ([], texts[i] or "") for i in (1, 3, *range(4, len(texts))))


def test_long_addresses_and_paths_are_no_secrets(spark):
    texts = ["https://example.com/articles/technology/programming/languages/python", "see /usr/share/applications/configuration/defaults/system/network",
             "https://example.com/Articles/2024/Technology/Programming/Languages/Python3", "user: someone read /home/someone/documents/reports/quarterly/finance/summary"]
    assert [r.spans for r in scan_documents(_docs(spark, texts)).collect()] == [[]] * (len(texts) + 1)


def test_top_products_equal_brute_force(spark):
    random_rows = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_rows.integers(-9, 9, (300, 6)) * random_rows.integers(0, 20, (300, 1)))]
    odd = [(900, None), (901, []), (902, [1, None, 2, 3, 4, 5]), (903, [5, 5])]
    df = spark.createDataFrame([*vectors, *odd], "id long, vector array<long>")
    got = defaultdict(list)
    for r in top_products(df.where("id % 20 = 0 or id = 903"), df, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    for query, vector in vectors[::20]:
        scores = [(i, int(np.dot(vector, v))) for i, v in vectors if i != query]
        assert got.pop(query) == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]
    assert not got


def test_languages_and_toxicity_on_held_out_texts(spark):
    pick = random.Random(3)
    sounds = {"aa": ["lo", "mi", "ra"], "bb": ["zk", "vrt", "ush"]}
    insults = ["gronkwad", "blorfhead"]
    rows = []
    for i in range(400):
        lang = pick.choice(["aa", "bb"])
        words = ["".join(pick.choices(sounds[lang], k=3)) for _ in range(30)]
        toxic = int(i % 4 == 0)
        if toxic:
            words[5:5] = [pick.choice(insults) + ("" if i < 200 else "z")] * 2  # held-out rows misspell them
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", "aa", None)], "doc_id long, text string, lang string, toxic int")
    learned, truth = docs.where("doc_id < 200"), {r[0]: r for r in rows}
    languages = {r.doc_id: r for r in predict_languages(docs, train_language_model(learned)).collect()}
    assert sum(languages[i].lang_pred == truth[i][2] for i in range(200, 400)) >= 195
    assert all((languages[i].lang_pred, languages[i].score) == ("und", 0.0) for i in (900, 901))
    toxicity = {r.doc_id: r.score for r in score_texts(docs, train_toxicity_model(learned)).collect()}
    assert sum((toxicity[i] >= 0.7) == bool(truth[i][3]) for i in range(200, 400)) >= 190 and 0 <= toxicity[900] < 0.7


def test_rare_languages_are_learned(spark):
    pick = random.Random(5)
    sounds = {"aa": ["lo", "mi", "ra"], "bb": ["zk", "vrt", "ush"], "cc": ["qee", "xoo", "yuu"], "dd": ["pb", "dg", "kt"]}

    def text(lang: str) -> str:
        return " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(30))

    repeated = text("aa")
    rows = [(text("aa"), "aa") for _ in range(2000)] + [(repeated, "aa")] * 1000 + [(text(lang), lang) for lang in ("bb", "cc", "dd") for _ in range(6)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    docs = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 10)]
    got = {r.doc_id: r.lang_pred for r in predict_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"), model).collect()}
    assert got == {i: lang for i, _, lang in docs}


def test_toxicity_labels_may_be_in_their_own_table(spark):
    docs = _docs(spark, [f"{'vile awful' if i % 3 == 0 else 'kind calm'} words {i % 40}" for i in range(120)] + [None, "", "kind"]).select("doc_id", "text")
    labels = spark.createDataFrame([*((i, int(i % 3 == 0)) for i in range(120)), (3, 1), (120, 1), (121, 0), (122, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    joined, apart = train_toxicity_model(docs.join(labels, "doc_id"), 30), train_toxicity_model(docs, 30, labels=labels)
    assert apart.bias == joined.bias and (apart.grams == joined.grams).all() and joined.grams.any()


def test_empty_tables(spark):
    empty = _docs(spark, ["x"]).limit(0)
    assert jaccard_components(empty).count() == repeated_passages(empty).count() == scan_documents(empty).count() == 0
    assert score_by_model(empty, F.lit(True)).count() == find_leaks(empty, empty.withColumn("item_id", F.col("doc_id"))).count() == 0
    assert predict_languages(empty, train_language_model(empty.withColumn("lang", F.lit("aa")))).count() == 0
    assert score_texts(empty, train_toxicity_model(empty.withColumn("toxic", F.lit(1)))).count() == 0
