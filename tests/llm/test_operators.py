"""Training-data operators on small rows built here, against brute force, round trips or exact answers."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import line_duplicates
from kestrel.llm import near_duplicates as near
from kestrel.llm.byte_pairs import PATTERN, BytePairs, encode_texts, read_ranks, round_trip_digests
from kestrel.llm.components import connected_components
from kestrel.llm.language_model import score_texts, words_of
from kestrel.llm.line_duplicates import drop_repeated_lines, repeated_lines
from kestrel.llm.near_duplicates import keep_one_of_each, near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality_classifier import QualityModel, fit_quality, keep_quality, score_quality
from kestrel.llm.quality_rules import BASE_RULES, STYLE_RULES, cascade, keep_good, quality_measures
from kestrel.llm.shingles import parity_map, parity_map_of, places_apart
from kestrel.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, score_toxicity
from kestrel.llm.top_k import top_k, whole_vectors
from kestrel.llm.url_filters import judge, page_links

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "ve", "dra", "po", "ni", "shi", "ro", "gal"]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """A table of texts; ``label`` is a further column whose name clashes with one used inside."""
    return spark.createDataFrame([(i, t, None, "s", None, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "word", "same text", "same text", prose(1, 30000), "\x00 nul", "日本語 ñandú 👩‍👩‍👧"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(100, 101), (7, 7), (200, 200), (None, 3)]
    found = dict(rows(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")))
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 130)}, 200: 200}
    assert rows(connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")) == []


def test_near_duplicates_equal_brute_force(spark):
    texts, r = list(ODD[:-3]), random.Random(5)
    for family in range(4):
        words = prose(family, 60 + 40 * family).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(r.randint(0, 9)):
                copy[r.randrange(len(copy))] = prose(r.random(), 1)
            texts.append(" ".join(copy))
    found = {d: c for d, _, c, _ in rows(near_duplicates(documents(spark, texts), width=2))}
    sets = [shingles(t, 2) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    assert found == dict(enumerate(root))
    kept = keep_one_of_each(documents(spark, ODD))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 8] and len(kept.columns) == 6
    assert rows(near_duplicates(documents(spark, []))) == []


def test_parity_maps_differ_in_no_more_places_than_the_sets():
    r = np.random.default_rng(1)
    for size, changed in ((0, 0), (0, 3), (5, 1), (200, 30), (200, 0), (5000, 900)):
        a = r.integers(0, 2**63 - 1, size)
        b = np.concatenate([a[changed:], r.integers(0, 2**63 - 1, changed)])
        apart = int(np.bitwise_count((parity_map(a) ^ parity_map(b)).view(np.uint64)).sum())
        assert apart <= len({*a.tolist()} ^ {*b.tolist()}) and (apart > 0 or changed == 0)


def test_aggregated_parity_maps_differ_in_no_more_places_than_the_sets(spark):
    r = random.Random(2)
    sets = [{r.getrandbits(64) - 2**63 for _ in range(300)}]
    sets += [set(sorted(sets[0])[changed:]) | {r.getrandbits(64) - 2**63 for _ in range(changed)} for changed in (0, 1, 30, 300)]
    table = spark.createDataFrame([(i, h) for i, hashes in enumerate(sets) for h in hashes], "node long, s long")
    maps = table.groupBy("node").agg(parity_map_of("s", 1024).alias("m"))
    x, y = (maps.select(F.col("node").alias(n), F.col("m").alias(f"m{n}")) for n in "xy")
    apart = {r.y: r.apart for r in x.where("x = 0").join(y).select("y", F.expr(places_apart("mx", "my", 1024)).alias("apart")).collect()}
    assert apart[0] == apart[1] == 0
    assert all(0 < apart[i] <= len(sets[0] ^ sets[i]) for i in (2, 3, 4)) and apart[4] > 300


def test_pairs_are_ruled_out_in_methods_that_the_jvm_compiles(spark, capsys):
    docs = documents(spark, [f"{prose(1, 40)} {i}" for i in range(4)])
    lists = spark.createDataFrame([(1, i) for i in range(4)], "list long, doc_id long")
    groups = spark.createDataFrame([(0, 0), (1, 0)], "node long, component long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without it the plan, and so its code, is final before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        near._outside_pairs(lists, groups, docs, 2, 0.8).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_repeated_lines_exact_and_edited(spark):
    line = prose(3, 40)
    texts = [f"{line}\n\nown {prose(4, 20)}", f"other {prose(5, 20)}\n {line} ", line, line.replace(" ", " x", 1), None, "", "\n \n"]
    found = sorted(rows(repeated_lines(documents(spark, texts))))
    assert found == [(1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    left = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert left == {0: texts[0], 1: texts[1].split("\n")[0], 4: None, 5: "", 6: "\n \n"}
    assert rows(repeated_lines(documents(spark, []))) == []


def lines_left(lines: list[str]) -> int:
    """Components of different lines by brute force."""
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    parent = list(range(len(lines)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) > 0:
                parent[root(i)] = root(j)
    return sum(parent[i] == i for i in range(len(lines)))


def test_lines_of_long_bands_equal_brute_force(spark):
    r, notice = random.Random(4), prose(8, 16).split(" ")
    lines = set()
    for _ in range(250):
        words = list(notice)
        for place in (5, 11):
            words[place] = "".join(r.choices("abcdefgh", k=3))
        lines.add(" ".join(words))
    lines = sorted(lines)
    assert len(lines) - repeated_lines(documents(spark, lines)).count() == lines_left(lines) == 2


def test_lines_that_share_most_shingles_meet_once(spark):
    words = prose(21, 60).split()
    # Every line has words of its own in three places.
    lines = [" ".join(prose(99 * i + j, 1) if j % 20 == i else w for j, w in enumerate(words)) for i in range(8)]
    texts = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    groups = spark.createDataFrame([], "node long, component long")
    met = rows(line_duplicates._met(line_duplicates._listed(texts, groups, 0.7), 0.7).select("node_a", "node_b"))
    assert len(set(met)) == 28 and len(met) < 2 * 28


def test_lines_of_unlike_length_do_not_meet(spark):
    words = prose(21, 60).split()
    # Beginnings of one text, and the whole text again with another last word.
    lines = [" ".join(words[:n]) for n in (10, 20, 35, 60)] + [" ".join([*words[:59], "otherwise"])]
    texts = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    groups = spark.createDataFrame([], "node long, component long")
    listed = line_duplicates._listed(texts, groups, 0.8)
    larger, smaller = (side.select("s", "class", F.col("node").alias(x)) for x, side in zip("ab", line_duplicates._sides(listed, 0.8)))
    met = {tuple(sorted(r)) for r in rows(larger.join(smaller, ["s", "class"]).where("a <> b").select("a", "b"))}
    assert (3, 4) in met and not met & {(0, 1), (0, 2), (0, 3), (0, 4), (1, 3), (1, 4)}
    assert {tuple(sorted(r)) for r in rows(line_duplicates._met(listed, 0.8).select("node_a", "node_b"))} == {(3, 4)}


def test_long_lines_with_many_edits_are_found(spark):
    def shingles_of(line):
        return {line[i : i + 5] for i in range(len(line) - 4)}

    r, texts = random.Random(12), []
    for i in range(200):
        line = edited = prose(1000 + i, 60)
        while True:
            place = r.randrange(len(edited))
            further = edited[:place] + r.choice("bcfjqwxyz") + edited[place + 1 :]
            a, b = shingles_of(line), shingles_of(further)
            if len(a & b) < 0.8 * len(a | b):
                break
            edited = further
        # As many changed characters as the threshold allows.
        texts += [line, edited]
    found = rows(repeated_lines(documents(spark, texts)).select("doc_id", "first_doc_id"))
    assert all(b == a - 1 and a % 2 for a, b in found) and len(found) >= 195


def test_short_lines_and_lines_without_blanks_equal_brute_force(spark):
    r, lines = random.Random(6), {"Terms of service", "Terms of service."}
    for i in range(60):
        line = prose(100 + i, r.randint(1, 6))
        lines |= {line, line + ".", "X" + line[1:]}
    for i in range(20):
        line = "".join(chr(r.randint(0x4E00, 0x9FA5)) for _ in range(60))
        lines |= {line, line[:20] + "日" + line[21:], "https://example.org/" + prose(i, 9).replace(" ", "/")}
    lines = sorted(lines)
    assert len(lines) - repeated_lines(documents(spark, lines)).count() == lines_left(lines)


def test_quality_measures_and_order_free_cascade(spark):
    texts = [*ODD, prose(1, 50), "a b c d e " * 10, "x### " * 40 + prose(2, 40), "a\nb\na\n\n" + prose(3, 20)]
    found = {r.doc_id: r for r in quality_measures(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = {i for i, r in found.items() if r.kept}
    assert kept == {6, 9, 12}
    rules = (*BASE_RULES, *STYLE_RULES)
    for order in (rules, rules[::-1]):
        assert {r.doc_id for r in cascade(documents(spark, texts), order).collect()} == kept
    assert rows(keep_good(documents(spark, []))) == []


def test_encoding_equals_a_reference_encoder_and_decodes_to_the_text(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, r = BytePairs(ranks), random.Random(2)
    texts = ["".join(r.choices("aeithn so'ré\n\t 12²日本—👩", k=r.randint(0, 80))) for _ in range(500)]
    for text in [*texts, "a" * 20000, " " * 3000 + "x", prose(1, 3000)]:
        ids = pairs.encode(text)
        assert ids == reference.encode_ordinary(text) and pairs.decode(ids).decode() == text
    found = rows(round_trip_digests(documents(spark, ODD), ranks))
    assert len(found) == len(ODD) and found[0][1:] == found[1][1:] and found[0][1] == 0


def test_language_model_equals_its_definition(spark):
    texts = [*ODD[:6], *(prose(i % 7, 30) for i in range(30)), "unseen words only"]
    learned = [i % 5 != 2 for i in range(len(texts))]
    found = {r.doc_id: r for r in score_texts(documents(spark, texts), "doc_id % 5 <> 2").collect()}
    tokens = [[*words_of(t), b""] for t in texts]
    counts, pairs, before = Counter(), Counter(), Counter()
    for words, k in zip(tokens, learned):
        if k:
            counts.update(words)
            pairs.update(zip([b"", *words], words))
    followers = Counter(a for a, _ in pairs)
    for (a, _), n in pairs.items():
        before[a] += n
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        single = [(counts[w] + 1) / (n + v + 1) for w in words]
        score = 0.0
        for a, w, p in zip([b"", *words], words, single):
            score += math.log10((max(pairs[a, w] - 0.75, 0) + 0.75 * followers[a] * p) / before[a] if before[a] else p)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, single))) and r.score == pytest.approx(score)
    assert rows(score_texts(documents(spark, []), "true")) == []


def test_ids_beside_a_missing_one_keep_their_value(spark):
    large = 2**60 + 1
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(large, prose(1, 30), None, None, None), (None, prose(2, 30), None, None, None)], schema).coalesce(1)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    results = (
        score_texts(docs, "true"), encode_texts(docs, ranks), round_trip_digests(docs, ranks), score_toxicity(docs, ToxicityModel({})),
        pack_documents(docs), score_quality(docs, QualityModel()), near_duplicates(docs),
    )
    for found in results:
        assert {r.doc_id for r in found.collect()} == {large, None}


def test_maximal_segments_equal_their_definition():
    def best_first(scores, at=0):
        sums = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, _, i, j = max(sums, default=(0, 0, 0, 0))
        return [*best_first(scores[:i], at), (at + i, at + j), *best_first(scores[j:], at + j)] if total > 0 else []

    r = random.Random(4)
    for _ in range(300):
        scores = [r.uniform(-2, 2) for _ in range(r.randint(0, 10))]
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == best_first(scores)


def test_segments_of_long_texts_take_linear_time():
    # One toxic word in 40 leaves as many candidates; a scan of them all would take minutes.
    began = time.process_time()
    assert len(maximal_segments(([3.0] + [-0.1] * 39) * 50_000)) == 50_000
    assert time.process_time() - began < 30


def test_toxic_passages_are_found_in_held_out_texts(spark):
    def text(i):
        words = prose(i, 80).split()
        if i % 4 == 0:  # Invented insults with changing endings.
            words[20:20] = [f"grobnik{random.Random(i + k).choice(SYLLABLES)}" for k in range(3)]
        return " ".join(words)

    docs = documents(spark, [text(i) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all((found[i].score >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert all(p.first <= 22 and p.end >= 21 for i in range(300, 400, 4) for p in found[i].passages)
    odd = rows(score_toxicity(documents(spark, ODD), model))
    assert all(0 <= r[1] < 0.5 for r in odd)
    assert isinstance(fit_toxicity(docs, labels.where("false")), ToxicityModel)


def test_quality_views_agree_on_held_out_texts(spark):
    texts = [prose(i, 60) if i % 3 else " | ".join(prose(i, 40).split()) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    assert {r.doc_id for r in keep_quality(docs, model).collect() if r.doc_id >= 300} == {i for i in range(300, 400) if i % 3}
    assert len(rows(score_quality(documents(spark, ODD), model))) == len(ODD)
    assert keep_quality(documents(spark, ODD), fit_quality(docs, labels.where("false"))).count() == len(ODD)
    assert fit_quality(documents(spark, []), labels).views is None
    # With a label for every document, no view has anything to hand on.
    assert fit_quality(docs.join(labels, "doc_id", "left_semi"), labels).views is not None


def test_blocks_reach_aliases_and_allows_take_precedence(spark):
    blocked, allowed = "http://x.example.com/en/1", "https://www.example.com/en/2"
    pages = [
        (1, "HTTP://A.org/p?q", f'<link rel="canonical" href="{blocked}">'),
        (2, "http://b.org/", '<META http-equiv="refresh" content="0; url=http://a.ORG/p?q">'.replace("http://a.ORG", "HTTP://A.org")),
        (3, allowed, f'<link href="{blocked}" rel=canonical>'),
        (4, "http://net/es/x", ""), (5, "http://planet/es/x", None), (6, None, None), (7, "no scheme/es/", ""), (8, "http://sub.NET/fr/#a", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge(pages, page_links(pages)).collect()}
    assert found[3] == ("www.example.com/en/", "allow") and found[4] == ("net/es/", "block") and found[8] == ("net/fr/", "block")
    assert found[5] == found[6] == found[7] == (None, "allow")
    # 3 is allowed and links to the same blocked address as 1, which frees neither 1 nor its alias 2.
    assert found[1] == found[2] == (None, "block")
    links = spark.createDataFrame([("http://c.org/", allowed), (allowed, blocked)], "url string, target string")
    found = judge(spark.createDataFrame([(1, "http://c.org/")], "page_id long, url string"), links).collect()
    assert found[0].verdict == "allow"


def test_relative_targets_and_escaped_ampersands_are_resolved(spark):
    page = "http://a.org/x/y/z.html?q=1#f"
    want = {
        "page.html": "http://a.org/x/y/page.html", "../w": "http://a.org/x/w", "../../../w?a=/../b": "http://a.org/w?a=/../b", "./": "http://a.org/x/y/",
        "..": "http://a.org/x/", "?p=2&amp;r=3": "http://a.org/x/y/z.html?p=2&r=3", "/v/./u": "http://a.org/v/u", "//b.org/c": "http://b.org/c",
        "https://b.org/?a&amp;b": "https://b.org/?a&b", "go?to=http://b.org": "http://a.org/x/y/go?to=http://b.org",
    }
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{t}">') for t in want], "url string, html string")
    assert sorted(r.target for r in page_links(pages).collect()) == sorted(want.values())


def test_repeated_query_ids_are_answered_in_full(spark):
    table = [(i, [float(i), 1.0]) for i in range(30)]
    vectors = whole_vectors(spark.createDataFrame(table, "id long, e array<double>"), "id", "e")
    asked = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (200, [1.0, 0.0]), (200, [-1.0, 0.0])]
    queries = whole_vectors(spark.createDataFrame(asked, "id long, e array<double>"), "id", "e")
    found = [(q, rank, v) for q, rank, v, _ in rows(top_k(vectors, queries))]
    best, worst = [(k + 1, 29 - k) for k in range(10)], [(k + 1, k) for k in range(10)]
    assert sorted(found) == sorted([(100, *x) for x in best] + [(200, *x) for x in best + worst])


def test_search_equals_brute_force_with_ties_and_unusable_vectors(spark):
    r = np.random.default_rng(3)
    x = np.repeat(r.normal(size=(150, 6)), 4, axis=0)[:500].round(2)
    table = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    table += [(1000, None), (1100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1200, [float("nan")] * 6), (1300, [float("inf")] * 6), (1400, [])]
    table += [(-i, [9.0] * 7) for i in range(1, 40)]
    vectors = whole_vectors(spark.createDataFrame(table, "id long, e array<double>"), "id", "e")
    found = sorted(rows(top_k(vectors, vectors.where("id % 100 = 0"))))
    whole = np.floor(x * 1024).astype(int)
    want = []
    for q in range(0, 500, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(500) if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == want
    assert rows(top_k(vectors.where("false"), vectors)) == []
    assert [r[2] for r in sorted(rows(top_k(vectors.where("id BETWEEN 0 AND 2"), vectors.where("id = 0"))))] == [1, 2]


def test_packing_covers_every_token_once_without_padding(spark):
    docs = documents(spark, [*ODD, *(prose(i, 10 + 37 * i % 900) for i in range(80))]).repartition(3)
    found = pack_documents(docs).toPandas()
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {r.doc_id: np.array([*coder.encode_ordinary(r.text or ""), 1], "<u4") for r in docs.collect()}
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        assert [*pieces["start"]] == [0, *np.cumsum(pieces["length"])[:-1]] and pieces["length"].sum() == len(ids[doc_id])
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in found.itertuples())
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        total = int(pieces["length"].sum())
        assert [*pieces["offset"]] == [0, *np.cumsum(pieces["length"])[:-1]] and total <= 2048 and total & (total - 1) == 0
    assert set(found["doc_id"]) == set(ids) and rows(pack_documents(documents(spark, []))) == []


def test_pipeline_keeps_clean_documents_and_packs_them(spark, workdir):
    clean = [prose(i, 120) for i in range(60)]
    texts = [*clean, clean[0], "### " * 50, "too short"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], schema)
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(workdir, "labels.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, workdir).select("doc_id").collect()} == set(range(60))
