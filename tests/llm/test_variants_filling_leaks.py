"""Spelling variants, texts cut for filling in the middle, and benchmark passages, on small rows built here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from kestrel.llm import benchmark_leaks, middle_filling
from kestrel.llm.benchmark_leaks import contamination, drop_contaminated, find_passages
from kestrel.llm.middle_filling import FRAME, Frames, fill_in_middle, original, output_digests
from kestrel.llm.spelling_variants import count_words, letter_runs, near_words, spelling_variants
from tests.llm.test_operators import ODD, documents, prose, rows


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` of ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture
def many_tasks(spark):
    """Every shuffle partition, however small, gets a task of its own."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_neighbours_forms_and_roots_equal_all_pairs(spark, many_tasks):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.randint(1, 7))): r.choice([1, 2, 30, 400, 5000]) for _ in range(250)}
    words |= {"aab": 7, "ab": 7, "aaab": 70, "𝒳a": 2, "𝒳b": 2, "𝒳": 20, "x" * 3000: 5, "x" * 2999: 60}
    words |= {f"{start}{i}ending": i + 1 for start in ("abc", "abcd", "abcde") for i in range(40)}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    want = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    table = spark.createDataFrame([*words.items(), (None, 5), ("", 9)], "word string, n long")
    got = rows(spelling_variants(table.repartition(5)))
    assert set(got) == want and len(got) == len(want)
    assert any(form[w] and form[form[w]] for w in words)


def test_variants_of_nothing_and_of_single_words(spark):
    assert rows(spelling_variants(spark.createDataFrame([], "word string, n long"))) == []
    assert rows(spelling_variants(spark.createDataFrame([("lonely", 3)], "word string, n int"))) == [("lonely", None, "lonely", 3, 0, None)]
    assert sorted(rows(near_words(spark.createDataFrame([(5, "a"), (9, "")], "place long, word string")))) == [(5, 1, 9), (9, 1, 5)]


def test_words_are_runs_of_latin_letters(spark):
    texts = [*ODD, "Été-ÉTÉ don't x2y ÑANDÚ×÷", "été"]
    want = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert dict(rows(count_words(documents(spark, texts)))) == want
    assert dict(rows(count_words(documents(spark, texts), shortest=5, fewest=2))) == {w: n for w, n in want.items() if len(w) >= 5 and n >= 2}
    assert letter_runs(None) == []


def test_texts_are_edited_in_the_process_that_counts_their_words(spark):
    # Texts invented for the test.
    counted = count_words(documents(spark, ["one two", None, "two"]), edit=lambda doc_id, text: f"{text} {'abc'[doc_id]}")
    assert dict(rows(counted)) == {"one": 1, "two": 2, "a": 1, "c": 1}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def _plainly_filled(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    drawn = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [3, FRAME])
def test_filled_texts_equal_a_plain_cut_and_can_be_restored(spark, monkeypatch, frame):
    long = "\n".join(prose(i, 9) for i in range(2500))
    texts = [*ODD, "a\nb\n\nc", "\n", "\n\n\n", "no break", "é\n" * 40, "ends\n", "has <M> inside", "<<P", "S>\n<", long if frame == FRAME else "x"]
    texts = [t[:200] if t and frame == 3 else t for t in texts]
    monkeypatch.setattr(middle_filling, "FRAME", frame)
    for doc_id, text in enumerate(texts):
        stored = Frames(text or "")
        form, prefix, middle, output = middle_filling.rearrange(stored, doc_id, 7, 100, 50)
        want = _plainly_filled(doc_id, text)
        assert (doc_id, stored.units, form, prefix, middle) == want[:5]
        assert output.sha256() == hashlib.sha256(want[5].encode()).hexdigest()
        assert output.sha256(*original(output, form)) == hashlib.sha256((text or "").encode()).hexdigest()
    filled = fill_in_middle(documents(spark, texts))
    back = {r.doc_id: b"".join(map(Frames.of_rows(f := [x.asDict() for x in r.output]).bytes_of, range(len(f)))).decode() for r in filled.collect()}
    assert back == {i: _plainly_filled(i, t)[5] for i, t in enumerate(texts)}
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in output_digests(filled).collect()}
    assert digests == {i: tuple(hashlib.sha256(x.encode()).hexdigest() for x in (back[i], t or "")) for i, t in enumerate(texts)}


def test_filling_keeps_large_ids_beside_null_and_repeated_ones(spark):
    ids = [2**60 + 1, None, 5, 5]
    docs = spark.createDataFrame([(i, "a\nb") for i in ids], "doc_id long, text string").coalesce(1)
    assert [r[0] for r in rows(output_digests(fill_in_middle(docs)))] == ids
    assert [r[2] for r in rows(fill_in_middle(docs, share=0))] == ["plain"] * 4
    assert rows(output_digests(fill_in_middle(docs.limit(0)))) == []


def _plain_contamination(texts, items, width):
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    cut = lambda t: split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows[tuple(w[i : i + width])].add(str(item))
    found = []
    for i, text in enumerate(texts):
        w, hit, ids = cut(text), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if tuple(w[p : p + n]) in windows:
                    hit.update(range(p, p + n))
                    ids |= windows[tuple(w[p : p + n])]
        found.append((i, len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return found


@pytest.mark.parametrize("blocks", [1, 3])
def test_leaks_equal_a_search_for_every_window(spark, monkeypatch, blocks):
    r = random.Random(9)
    speak = lambda n: " ".join(r.choices(["a", "b", "Né", "x1"], k=n))
    items = [(i, speak(r.randint(6, 30))) for i in range(12)] + [(100, "b a"), (101, None), (102, "?!"), (9, "same words"), (10, "same words"), (7, "a " * 40)]
    texts = [*ODD, *(speak(r.randint(0, 60)) for _ in range(40)), items[3][1].upper() + " and " + items[3][1], "a " * 300, "b-A"]
    if blocks > 1:
        monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", sum(len((t or "").encode()) for _, t in items) // (blocks - 1) - 1)
        monkeypatch.setattr(benchmark_leaks, "SHARD_BYTES", 100)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = rows(contamination(find_passages(documents(spark, texts), table, width=6)))
    assert sorted(got) == _plain_contamination(texts, items, 6)


def test_the_longest_passages_are_found_with_their_places(spark):
    items = spark.createDataFrame([("q", "one two three four five six seven"), ("r", "three four five")], "item_id string, text string")
    docs = documents(spark, ["zero Two, three four FIVE six; eight", "one two four", None])
    found = {r.doc_id: sorted(tuple(m) for m in r.matches) for r in find_passages(docs, items, width=4).collect()}
    assert found == {0: [("q", 1, 1, 5), ("r", 0, 2, 3)], 1: [], 2: []}
    assert [r.doc_id for r in drop_contaminated(docs, items, 4).orderBy("doc_id").collect()] == [1, 2]
    assert drop_contaminated(docs, items, 4).columns == docs.columns
    assert drop_contaminated(docs, items.limit(0)).count() == 3
