"""Each operator on small made-up rows, against a brute-force version or a round trip."""

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest

from tideline.llm import (
    bpe,
    decontamination,
    embeddings,
    near_duplicates,
    packing,
    resharding,
    surrogates,
    token_counts,
    toxicity,
    url_rules,
)
from tideline.llm.shingles import shingle_set, similar

TEXTS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def invented(seed, words=60):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))


def roots(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("held", [3, 1000])
def test_near_duplicates_equal_all_pairs(spark, held):
    texts = {}
    for group in range(4):
        base = invented(group, 80).split()
        for copy in range(8):
            own = list(base)
            for k in range(copy % 5):
                own[(copy * 7 + k * 9) % 80] = f"x{copy}{k}"
            texts[group * 10 + copy] = " ".join(own)
    texts |= {50: None, 51: "", 52: " \n", 53: "one two", 54: "ONE  two", 55: texts[0]}
    sets = {i: shingle_set(t and t.encode()) for i, t in texts.items()}
    want = roots(list(texts), lambda a, b: similar(sets[a], sets[b], 75))
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], TEXTS)
    found = near_duplicates.near_duplicates(docs, held=held).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_near_duplicates_without_id_or_rows(spark):
    rows = [(None, "a b c d e f", "s"), (1, "a b c d e f", "s"), (1, "a b c d e f", "s")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, True), (1, True), (1, True)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


def test_benchmark_passages_are_found_and_cut(spark):
    passage, short = invented(1, 14), "tiny Item"
    items = spark.createDataFrame([(7, passage), (8, short), (9, None), (None, "!!")], "item_id long, text string")
    texts = ["start, " + passage.upper() + "! end", "a tiny-item b", "tiny", None, ""]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXTS)
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [(found[i].n_words, [tuple(s) for s in found[i]["spans"]], found[i]["items"]) for i in range(5)] == [
        (16, [(1, 15)], [7]), (4, [(1, 3)], [8]), (1, [], []), (0, [], []), (0, [], [])]
    clean = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert (clean[0], clean[1], clean[2], clean[3], clean[4]) == ("start, ! end", "a  b", "tiny", None, "")


def test_benchmark_search_equals_window_lookup():
    pick = random.Random(5)
    docs = [[pick.choice("abcd").encode() for _ in range(pick.randrange(90))] for _ in range(40)]
    phrases = decontamination.Phrases({tuple(d[3:13]): {n} for n, d in enumerate(docs) if len(d) > 13 and n % 3})
    windows = {p: set(i) for p, i in zip((tuple(r) for r in phrases.ids.tolist()), phrases.items, strict=True)}
    numbers = [np.array([phrases.vocabulary[w] for w in d], np.int64) for d in docs]
    for own, (spans, items) in zip(numbers, decontamination.find_hits(numbers, phrases), strict=True):
        at = [k for k in range(len(own) - 9) if tuple(own[k:k + 10].tolist()) in windows]
        assert {w for a, b in spans for w in range(a, b)} == {w for k in at for w in range(k, k + 10)}
        assert set(items) == set().union(*(windows[tuple(own[k:k + 10].tolist())] for k in at))


def test_bpe_equals_tiktoken_and_comes_back(spark, vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    theirs = tiktoken.Encoding("own", pat_str=bpe.PATTERN.removeprefix("(?U)"), special_tokens={},
                               mergeable_ranks={piece: rank for rank, piece in enumerate(vocabulary.pieces)})
    texts = ["It's  a test \n\n x ", "äöü 中文字 \U0001f600​", "a" * 3000, " " * 50, "", None, "1,234.5 we'll"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXTS)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert row.token_ids == theirs.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_packing_keeps_every_id(spark):
    pick = random.Random(2)
    docs = {i: [pick.randrange(50_000) for _ in range(pick.choice([0, 1, 7, 8, 9, 30]))] for i in range(60)}
    rows = packing.pack(spark.createDataFrame(list(docs.items()), "doc_id long, token_ids array<int>"), 8).collect()
    pieces = {}
    for row in rows:
        ids = np.frombuffer(row.tokens, "<i4")
        assert len(ids) == 8 and row.position_resets == row.cu_seqlens[:-1]
        for a, b, doc, at in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets, strict=False):
            pieces[doc, at] = ids[a:b].tolist()
    assert {i: sum((p for (d, _), p in sorted(pieces.items()) if d == i), []) for i in docs} == docs


def test_near_vectors_equal_all_pairs(spark):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + pick.normal(size=8) * 0.06).tolist(), i % 2) for i in range(150)]
    rows += [(200, [0.0] * 8, 0), (201, None, 0), (202, rows[0][1], None), (203, [float("nan")] * 8, 0),
             (204, [None] * 8, 0), (205, rows[0][1], 0)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 200 or i == 205}

    def linked(a, b):
        return a in good and b in good and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98

    want = roots([r[0] for r in rows], linked)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for row in embeddings.near_vectors(vectors, cell=20, held=10).collect():
        links = sum(linked(row.vec_id, i) for i in good if i != row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (links, want[row.vec_id], want[row.vec_id] == row.vec_id)


def test_url_rules(spark):
    cases = {
        "https://a.Example.org/es/x": ("example.org/es/", "block"), "http://example.org/en/12?q": ("example.org/en/1", "block"),
        "http://b.org/x": ("org/", "allow"), "http://b.org": (None, "allow"), "http://forg/": (None, "allow"),
        "http://x.com/de/": ("com/de/", "block"), "http://free-bets.example.net/en": (None, "block"),
        "http://alphabets.example.net/": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    found = url_rules.judge_urls(urls, (*url_rules.SITES, *url_rules.UNWANTED)).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == cases
    assert {r.url: (r.host, r.path) for r in found}["http://example.org/en/12?q"] == ("example.org", "/en/12")


def test_maximal_passages_equal_recursive_definition():
    def recursive(w, start, stop):
        spans = [(sum(w[a:b]), -(b - a), a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*recursive(w, start, a), (a, b, best[0]), *recursive(w, b, stop)]

    pick = random.Random(4)
    for _ in range(200):
        weights = [pick.choice([-5, -3, -2, 1, 2, 4, 7]) + pick.random() / 8 for _ in range(pick.randrange(14))]
        found = toxicity.maximal_passages(np.array(weights))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in recursive(weights, 0, len(weights))]


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for toxic ones.
    bad = [f"vile{k}" for k in range(6)]
    pick = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        words = invented(i).split()
        if i % 5 == 0:
            for _ in range(6):
                words[pick.randrange(60)] = pick.choice(bad)
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(900, None, "s"), (901, "", "s")]
    docs = spark.createDataFrame(rows, TEXTS)
    known = spark.createDataFrame(labels[:250] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit(docs, known)).collect()}
    right = sum((scored[i] >= toxicity.THRESHOLD) == bool(toxic) for i, toxic in labels[250:])
    assert right >= 145 and scored[900] == scored[901] < 0.5


def test_words_are_weighed_once_and_clean_texts_not_searched(monkeypatch):
    calls = []
    features, search = toxicity.features, toxicity.maximal_passages
    monkeypatch.setattr(toxicity, "features", lambda word: calls.append("word") or features(word))
    monkeypatch.setattr(toxicity, "maximal_passages", lambda weights: calls.append("search") or search(weights))
    weights = np.full(toxicity.BUCKETS, -0.05, np.float32)
    weights[features("vile")[0]] = 4.0
    model = toxicity.ToxicityModel(weights)
    many = " ".join(f"{k:x}" for k in range(150_000))
    assert model.evidence(many) == model.evidence(many) == (0.0, [])
    assert calls.count("word") == 150_000 and "search" not in calls
    spent, found = model.evidence("so (Vile) and vile!")
    assert "search" in calls and [(a, b) for a, b, _ in found] == [(1, 4)] and spent > 3


def test_features_of_a_text_count_once(spark):
    texts = ["Élan élan, élans étoile étoiles", "étoile", "...", "", None]
    names = [{"=élan", "élan", "=élans", "élans", "=étoile", "étoi", "étoil", "étoile", "=étoiles"},
             {"=étoile", "étoi", "étoil", "étoile"}]
    expected = np.zeros(toxicity.BUCKETS, int)
    for found in names:
        expected[[crc32(name.encode()) % toxicity.BUCKETS for name in found]] += 1
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, kind int")
    clean, toxic = toxicity._counts(docs, 2)
    assert not clean.any() and (toxic == expected).all()


def test_transfers_move_the_fewest_bytes():
    flow = resharding.transfers([10, 0, 5], [4, 6, 5])
    assert flow == [[4, 6, 0], [0, 0, 0], [0, 0, 5]]
    dear = resharding.transfers([3, 3], [3, 3], [[2, 0], [0, 2]])
    assert dear == [[0, 3], [3, 0]]


def test_shards_are_even_and_numbered(spark):
    rows = [(i, None if i == 3 else "é" * (i % 37), "hot" if i % 3 else f"s{i}") for i in range(600)]
    found = resharding.balanced_shards(spark.createDataFrame(rows, TEXTS), 4).collect()
    bytes_of, slots = {}, {}
    for row in found:
        bytes_of[row.shard] = bytes_of.get(row.shard, 0) + row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 600 and max(bytes_of.values()) - min(bytes_of.values()) <= 80
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rewritten_shards_keep_documents_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(None if i % 5 == 0 else i // 3, f"text {i}", 10 + i % 7, 0 if i < 150 else 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, old_shard int")
    path = str(tmp_path / "shards")
    assert resharding.rewrite_shards(resharding.reshard(docs, 3), path) == [0, 1, 2]
    written = spark.read.parquet(path).select("doc_id", "text", "size").collect()
    assert sorted(map(repr, map(tuple, written))) == sorted(repr(r[:3]) for r in rows)


def test_surrogates_keep_form_and_stay_distinct(spark):
    # All addresses, numbers and names are made up for this test.
    text = "Mr. John Doe, jo.doe@mail.example.com or +1 (972) 555-0145, 10.1.2.3, card 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text, "s"), (2, "again JO.doe@mail.example.com", "s"), (3, None, "s")], TEXTS)
    found = {r.doc_id: r for r in surrogates.pseudonymize(docs, b"key").collect()}
    assert [s.kind for s in found[1].surrogates] == ["name", "email", "phone", "address", "card"]
    assert found[1].surrogates[1].value == found[2].surrogates[0].value.lower()
    assert not any(x in found[1].text for x in ("John", "Doe", "jo.doe", "0145", "10.1.2.3", "4111 1111"))
    card = found[1].surrogates[4].value.replace(" ", "")
    assert surrogates._luhn(card[:-1]) == int(card[-1]) and found[3].text is None
    rows = {tuple(surrogates.permute(b"k", "x", [a, b, c], [3, 10, 7])) for a in range(3) for b in range(10) for c in range(7)}
    assert len(rows) == 210


@pytest.mark.parametrize("text, names", [
    ("Dr. Helen Miller came. Miller said: MILLER's", "Helen Miller MILLER"),
    ("Dr. Anna Maria Schmidt and the Schmidts", "Anna Maria Schmidt Schmidts"),
    ("Mr. J. Smith met Frau Müller-Lang. Lang left", "J Smith Müller Lang"),
    ("Earlier, Lopez sang. Jennifer Lopez left with Ludwig", "Jennifer Lopez"),
    ("Herr Prof. Dr. von der Leyen saw Patrick O'Neill", "Leyen Patrick Neill"),
    ("Miss the bus. Mark the date. St. Louis Cardinals", ""),
])
def test_names_are_replaced_wherever_they_stand(text, names):
    # All names are made up for this test.
    new, _ = surrogates.replace_personal(text, b"key")
    words = zip(re.findall(r"\w+", text), re.findall(r"\w+", new), strict=True)
    assert all((word != other) == (word in names.split()) for word, other in words)


def test_a_name_keeps_its_surrogate_in_a_text():
    new, _ = surrogates.replace_personal("Dr. Helen Miller came. Miller said", b"key")
    assert new.split()[2] == new.split()[4]


@pytest.mark.parametrize("value, kind", [
    ("+14155550123", "phone"), ("+1 (415) 555-0123", "phone"), ("415-555-0123", "phone"), ("06 12 34 56 78", "phone"),
    ("06.12.34.56.78", "phone"), ("+33 6 12 34 56 78", "phone"), ("+33 (0)6 12 34 56 78", "phone"),
    ("+4915112345678", "phone"), ("0475 12 34 56", "phone"), ("612 34 56 78", "phone"), ("044 668 18 00", "phone"),
    ("123-45-6789", "social"), ("2001:db8::8a2e:370:7334", "address"), ("fe80::1", "address"),
    ("2001:0db8:85a3:0000:0000:8a2e:0370:7334", "address"), ("10.1.2.3", "address"),
])
def test_each_form_of_a_number_is_replaced_whole(value, kind):
    # All numbers and addresses are made up for this test.
    new, found = surrogates.replace_personal(f"so {value}, or", b"key")
    assert [k for k, _ in found] == [kind] and new == f"so {found[0][1]}, or" and found[0][1] != value


@pytest.mark.parametrize("text", ["on 01-02-2024 at 12:30:45", "x[1::2] and std::add(a::b)", "01 02 03 04 05 06", "10 + 12345678"])
def test_other_numbers_stay(text):
    assert surrogates.replace_personal(text, b"key") == (text, [])


def test_spellings_of_an_address_share_a_surrogate():
    # The address is made up for this test.
    assert len({surrogates.surrogate(b"key", "address", a) for a in ("2001:db8::1", "2001:0DB8:0:0:0:0:0:1")}) == 1


def test_every_name_is_replaced_by_one_of_its_own():
    # One of these shares its form with the given names Ann and Ana, which stand for given names only.
    names = [a + b + c for a in "AEIOU" for b in "bcdfghjklmnpqrstvwxyz" for c in "an"]
    names += [n for pool in surrogates.GIVEN_NAMES for n in pool if n not in names]
    for key in (b"key", b"other"):
        new = [surrogates.surrogate(key, "name", n) for n in names]
        assert len(set(new)) == len(names) and not [n for n, m in zip(names, new, strict=True) if n == m]


def test_counts_after_edits_equal_counting_anew(vocabulary):
    def counts(words):
        raw = [w.encode() for w in words]
        return vocabulary.encode_words(np.frombuffer(b"".join(raw), np.uint8), np.array([len(w) for w in raw], np.int64))[1]

    pick = random.Random(3)
    for _ in range(400):
        text = "".join(pick.choice(["a", "the", " ", "  ", "\n", "'", "s", "!", "12", " x", "é"]) for _ in range(30))
        edits, at = [], 0
        while at < len(text) and len(edits) < 4:
            start = pick.randint(at, len(text))
            at = min(len(text), start + pick.randint(1, 5))
            edits.append((start, at, pick.choice(["", " ", "q", "'s", "\n"])))
        words = token_counts._SPLIT.findall(text)
        tree = token_counts.CountTree(text, words, counts(words), counts)
        assert tree.total == counts(words).sum()
        after = tree.edit(edits)
        assert tree.total == counts(token_counts._SPLIT.findall(after)).sum()


def test_digest_of_no_items_is_that_of_nothing(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(F.sha2(F.concat_ws(",", F.array().cast("array<string>")), 256).alias("x")).first()
    assert row.x == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("text", ["ISBN 978-3-16-148410-0", "pages 100-200 300-4000", "2019 2020 2021 2022"])
def test_other_rows_of_digits_are_no_cards(text):
    assert surrogates.replace_personal(text, b"key") == (text, [])


def test_tokens_and_whole_mail_names_are_replaced():
    # Invented credentials.
    token, bearer = "ghp_" + "a1B2" * 9, "abcDEF123.456-ghiJKL"
    new, found = surrogates.replace_personal(f"mail jürgen@example.de, {token}, Bearer {bearer}", b"key")
    assert [kind for kind, _ in found] == ["email", "key", "bearer"]
    assert not any(x in new for x in ("jü", "rgen", token, bearer))


def test_a_phone_number_has_one_surrogate_with_and_without_its_country():
    one, other = (surrogates.surrogate(b"key", "phone", n) for n in ("+1 415-555-0123", "415-555-0123"))
    assert one == "+1 " + other and "555-0123" not in one


def test_runs_without_a_key_differ(monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert surrogates.secret_key() != surrogates.secret_key()
    monkeypatch.setenv("SURROGATE_KEY", "own")
    assert surrogates.secret_key() == b"own"


@pytest.mark.parametrize("text", ["4111 1111 1111 1111 27", "12 4111111111111111", "4111-1111-1111-1111"])
def test_a_card_is_found_beside_other_numbers(text):
    new, found = surrogates.replace_personal(text, b"key")
    assert [kind for kind, _ in found] == ["card"] and "1111" not in new
    assert new.endswith(" 27") == text.endswith(" 27") and new.startswith("12 ") == text.startswith("12 ")
