"""Phrases, token alignment and fingerprints on small made-up rows, against plain versions of each."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tideline.llm import alignment, collocations, fingerprints, packing
from tideline.llm.ranked import RankedVocabulary

TEXTS = "doc_id long, lang string, text string, source string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


# ------------------------------------------------------------- phrases

def plain_collocations(texts, minimum, best=2000):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= minimum}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= phrases[q]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, k, p.decode(), -a, left, right, total[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("slots", [1, 1 << 12])  # with one slot, nearly all phrases look proposed
def test_collocations_equal_plain_counts(spark, slots):
    pick = random.Random(2)
    words = ["New", "york", "city", "of", "the", "é", "x\x0b", "a.b", "Ü!", "bus\t"]
    texts = [(i, pick.choice(["en", "de", None]), " ".join(pick.choices(words, k=pick.randint(0, 40))), "s") for i in range(120)]
    texts += [(200, "en", None, "s"), (201, "en", "", "s"), (202, "fr", "one two", "s"), (203, "en", "w " * 5000, "s")]
    docs = spark.createDataFrame(texts, TEXTS)
    want = plain_collocations([(lang, text) for _, lang, text, _ in texts], 10)
    assert rows_of(collocations.collocations(docs, slots=slots)) == want != []
    assert rows_of(collocations.collocations(docs, best=2)) == [r for r in want if r[1] <= 2]


def test_long_text_is_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TOGETHER", 50)
    data = b"big apple pie. " * 40
    parts = [part for _, part in collocations._together(iter([spark.createDataFrame(
        [("en", data)], "lang string, text binary").toArrow().to_batches()[0]]))]
    assert b"".join(parts) == data and len(parts) > 5 and all(p.rstrip().endswith(b".") for p in parts[:-1])


def test_collocations_of_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).collect() == []


# ------------------------------------------------------------- alignment

@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (alignment.ByteLevelTokens(os.path.join(folder, alignment.FIRST)),
            alignment.SentencePieces(os.path.join(folder, alignment.SECOND)))


def plain_links(texts, first, second):
    """Every pair of overlapping tokens, found by comparing all byte ranges."""
    documents, counts = [], Counter()
    for doc, text in texts:
        sides = []
        for tokenizer in (first, second):
            ids = tokenizer.encode([text])[0].tolist() if text else []
            edges = [0]
            for i in ids:
                edges.append(edges[-1] + len(tokenizer.pieces[i]))
            sides.append((ids, edges, b"".join(tokenizer.pieces[i] for i in ids)))
        if not text or any(side[2] != b" " + text.encode() for side in sides):
            sides = [([], [0], b"")] * 2
        (a, ends_a, _), (b, ends_b, _) = sides
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [",".join(str(x) for k, x in enumerate(a) if low <= ends_a[k] < high) + "|"
                  + ",".join(str(x) for k, x in enumerate(b) if low <= ends_b[k] < high)
                  for low, high in zip(cuts, cuts[1:])]
        counts.update(links)
        documents.append((doc, len(a), len(b), groups, links))
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [(doc, a, b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links)) for doc, a, b, groups, links in documents]


@pytest.mark.parametrize("common", [1, 20, alignment.COMMON])  # how many pairs are looked up, not joined
def test_alignment_equals_all_pairs_of_tokens(spark, tokenizers, common):
    texts = [(1, "The tokenizers disagree unbelievably."), (2, "aaaaaaa aaaa aaa"), (3, "Größe 漢字 🙂 naïve"), (4, None),
             (5, ""), (6, "  two  spaces\n\tand <s> <|endoftext|> "), (7, "a ▁ mark"), (None, "The tokenizers agree."),
             (1, "The tokenizers disagree unbelievably."), (8, "counterrevolutionary " * 50)]
    docs = spark.createDataFrame([(i, "en", t, "s") for i, t in texts], TEXTS)
    found = rows_of(alignment.link_totals(docs, *tokenizers, common=common))
    want = plain_links(texts, *tokenizers)
    assert found == sorted(want, key=lambda r: tuple((x is None, x) for x in r))
    assert {r[0] for r in found if not r[1]} == {4, 5, 7}


def test_alignment_of_no_texts(spark, tokenizers):
    assert alignment.link_totals(spark.createDataFrame([], TEXTS), *tokenizers).collect() == []


def test_long_white_space_is_encoded_as_one_word(tokenizers):
    vocabulary, pick = tokenizers[0].ranked, random.Random(4)
    for _ in range(500):
        text = "".join(pick.choice(["a", "é ", "  ", "\n\n", " \t", "\x1c", "'s", "."]) for _ in range(pick.randint(0, 12)))
        assert vocabulary.encode(text).tolist() == vocabulary.encode_by_runs(text, 2).tolist()
    assert len(vocabulary.encode(" " * 1_000_000 + "x")) > 0


def test_texts_are_packed_as_their_ids_are(spark):
    vocabulary = RankedVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = [(1, "one two three"), (2, None), (3, "x" * 99), (3, "again"), (None, "no id")]
    ids = [(i, vocabulary.encode(t or "").tolist()) for i, t in texts]
    docs = spark.createDataFrame([(i, "en", t, "s") for i, t in texts], TEXTS).coalesce(1)
    encoded = spark.createDataFrame(ids, "doc_id long, token_ids array<int>").coalesce(1)
    assert packing.pack_texts(docs, vocabulary, 8).collect() == packing.pack(encoded, 8).collect() != []
    assert packing.pack_texts(docs.limit(0), vocabulary, 8).collect() == []


# ------------------------------------------------------------- fingerprints

def test_fingerprints_differ_as_texts_do(spark):
    parts = ["One line.", "\n", "\n\n", " \t", "Two; lines!", "x" * 60, "é", " ", ""]
    pick = random.Random(7)
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 7))) for _ in range(400))]
    docs = spark.createDataFrame([(i, "en", t, "s") for i, t in enumerate(texts)], TEXTS)
    found = docs.select("text", fingerprints.fingerprint(fingerprints.tree(F.col("text"))).alias("mark")).collect()
    assert len({r.mark for r in found}) == len({r.text or "" for r in found})
    pieces = docs.where("text is not null").select("text", *(F.array_join(F.regexp_extract_all(
        "text", F.lit(p), F.lit(0)), "").alias(f"p{k}") for k, p in enumerate(
            (fingerprints.SECTIONS, fingerprints.PARAGRAPHS, fingerprints.SENTENCES % 5)))).collect()
    assert all(len(set(r)) == 1 for r in pieces)  # no pattern leaves a character out


def test_likeness_is_the_share_of_common_leaves(spark):
    rows = [("A b. C d.", "A b. C d."), ("A b. C d.", "A b. X y."), ("A b.", "X y."), (None, ""), ("", "A b.")]
    tree = {c: fingerprints.leaves(fingerprints.tree(F.col(c))) for c in "ab"}
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(tree["a"], tree["b"]).alias("x"))
    assert [r.x for r in found.collect()] == [1.0, 0.5, 0.0, 1.0, 0.0]


def test_edits_are_located_by_paragraph(spark):
    old = "Intro.\nFirst.\n\nSecond part.\nIts end.\n"
    rows = [(1, old), (2, "same"), (4, None), (None, "left out")]
    new = [(1, old.replace("Its end", "Its new end")), (2, "same"), (3, "all new"), (4, None), (None, "changed")]
    frames = [spark.createDataFrame(x, "doc_id long, text string") for x in (rows, new)]
    found = fingerprints.edited_paragraphs(*frames).drop("leaves")
    assert rows_of(found) == [(1, 1, 1), (3, 0, 0)]
    assert fingerprints.edited_paragraphs(frames[0], frames[0].limit(0)).collect() == []
