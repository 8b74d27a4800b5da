"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerlens.llm import language_model as lm
from ledgerlens.llm.decontamination import contamination
from ledgerlens.llm.lines import drop_repeated_lines, within_one_edit
from ledgerlens.llm.near_duplicates import BANDS, joining_links, near_duplicates
from ledgerlens.llm.neighbours import nearest
from ledgerlens.llm.packing import pack_documents, tokenizer_file
from ledgerlens.llm.passages import repeated_passages
from ledgerlens.llm.quality import fit_quality, grade_documents
from ledgerlens.llm.storage import stored
from ledgerlens.llm.token_counts import MergeCounter, PieceCounter, count_tokens
from ledgerlens.llm.warc import read_headers, resolve_revisits, write_archives

DOCUMENTS = "doc_id long, text string, kept string, component_id int, n_hit string"


def _words(rng, n, pool=400):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, exact and near copies, a shared passage, odd ones."""
    rng = random.Random(5)
    found = [" ".join(_words(rng, rng.randint(20, 200))) for _ in range(60)]
    passage = " ".join(_words(rng, 60))
    for source in range(12):
        words = found[source].split()
        words[rng.randrange(len(words))] = "changed"
        found += [" ".join(words), found[source].upper()]
    found += [f"{' '.join(_words(rng, 90))} {passage} {' '.join(_words(rng, 90))}" for _ in range(5)]
    return found + [None, "", "  \n\t", "one", "one", "Ein Wort", "é É ß", "a " * 5000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], DOCUMENTS).repartition(4)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _shingles(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _near_duplicates_by_all_pairs(texts):
    sets = [_shingles(t) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(documents, no_documents, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == _near_duplicates_by_all_pairs(texts)
    assert near_duplicates(no_documents).count() == 0


def test_near_duplicates_in_buckets_larger_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.near_duplicates.BUCKET_ROWS", 5)
    rng = random.Random(7)
    one, other = _words(rng, 300, 10_000), _words(rng, 300, 10_000)
    # made-up pages on two templates: near copies with one page just too different, and pages of which few are alike
    pages = [" ".join([*one, f"copy{i}"]) for i in range(20)] + [" ".join(one + _words(rng, 110, 10_000))]
    pages += [" ".join(other + _words(rng, rng.randint(45, 75), 10_000)) for _ in range(40)]
    rng.shuffle(pages)
    expected = _near_duplicates_by_all_pairs(pages)
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table).collect()} == expected


def test_near_duplicates_pass_on_no_pairs_of_a_group_that_is_just_too_different(spark, monkeypatch):
    tables = {}

    def counted(df, name):
        table = stored(df, name)
        tables[name] = max(tables.get(name, 0), table.count())
        return table

    monkeypatch.setattr("ledgerlens.llm.near_duplicates.stored", counted)
    rng = random.Random(13)
    template = _words(rng, 400, 10_000)
    # made-up pages on one template, about 70% alike, and a near copy of every tenth
    pages = [" ".join(template + _words(rng, 85, 1_000_000)) for _ in range(150)]
    pages += [f"{page} copy" for page in pages[::10]]
    found = near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _near_duplicates_by_all_pairs(pages)
    assert max(tables.values()) <= BANDS * len(pages), tables


def test_joining_links_join_what_all_pairs_join():
    rng = np.random.default_rng(3)
    for _ in range(100):
        n = int(rng.integers(2, 25))
        sets = [np.union1d(np.delete(np.arange(40), rng.integers(0, 40, rng.integers(0, 14))),
                           rng.integers(40, 90, rng.integers(0, 8))).astype(np.uint64) for _ in range(n)]
        before = rng.integers(0, n, n)
        found, expected = before.copy(), before.copy()
        for a, b in joining_links(np.arange(n), before, sets):
            assert found[a] != found[b]
            found[found == found[b]] = found[a]
        for a in range(n):
            for b in range(a):
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b])):
                    expected[expected == expected[b]] = expected[a]
        assert ((found[:, None] == found) == (expected[:, None] == expected)).all()


def test_contamination_equals_a_scan(spark, documents, no_documents, texts):
    items = [("a", " ".join(texts[3].split()[2:18])), ("b", "one"), ("c", None), ("d", "ein, WORT"), ("b", "one"),
             ("e", "never seen " * 9)]
    separators = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
    split = lambda t: (t or "").encode().lower().translate(bytes.maketrans(separators, b" " * len(separators))).split(b" ")
    words_of = lambda t: [w for w in split(t) if w]
    expected = {}
    for i, text in enumerate(texts):
        words, hit, named = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(13, len(item))
            for window in [item[j:j + size] for j in range(len(item) - size + 1)] if item else []:
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window:
                        hit |= set(range(at, at + size))
                        named.add(name)
        expected[i] = (len(words), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(words))
    table = spark.createDataFrame(items, "item_id string, text string")
    assert {r[0]: tuple(r)[1:] for r in contamination(documents, table).collect()} == expected
    assert contamination(no_documents, table).count() == 0
    assert not any(r.n_hit for r in contamination(documents, table.limit(0)).collect())


def test_packing_places_every_id_once(spark, no_documents, texts):
    texts = [*texts, "a <|endoftext|> b", "x<|ENDOFTEXT|>Y.", "One<|startoftext|>two, three. " * 3]
    documents = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], DOCUMENTS).repartition(4)
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, room = {}, {}
    for r in pack_documents(documents, path, capacity=256).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in room.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:] + [(sum(x[1] for x in parts), 0)]))
        assert sum(n for _, n in parts) <= 256
    assert pack_documents(no_documents, path).count() == 0


def _plain_backoff_model(training):
    """Word and pair probabilities from lists of tokens, each list with its end, by dictionaries."""
    def discounted(counts):
        types = [sum(n == c for n in counts.values()) for c in range(7)]
        factors = lm.discounts(np.array([*types, 0], float))
        return {key: factors[min(n, 6)] * n for key, n in counts.items()}

    words = Counter(w for text in training for w in text)
    pairs = Counter(pair for text in training for pair in zip([None, *text], text))
    total, lower, kept, after = sum(words.values()), discounted(words), discounted(pairs), {}
    unseen = max(1 - sum(lower.values()) / total, 1 / (total + 1))
    scale = (1 - unseen) / sum(lower.values())
    word = lambda w: lower[w] * scale if w in lower else unseen
    for context, w in pairs:
        after.setdefault(context, []).append(w)

    def pair(context, w):
        if context not in after:
            return word(w)
        seen = sum(kept[context, x] for x in after[context])
        free = max(1 - seen / words[context], 1 / (words[context] + 1))
        if (context, w) in kept:
            return kept[context, w] / seen * (1 - free)
        return free * word(w) / (1 - sum(word(x) for x in after[context]))

    return words, pair


@pytest.mark.parametrize("frequent", [30, 65_534])
def test_backoff_scores_equal_a_plain_model(documents, texts, monkeypatch, frequent):
    monkeypatch.setattr(lm, "VOCABULARY", frequent)
    monkeypatch.setattr(lm, "BUCKET_TOKENS", 3000)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    words, pair = _plain_backoff_model([ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2])
    for context in (None, *list(words)[:3], b"never seen"):
        assert sum(pair(context, w) for w in [*words, b"never seen"]) == pytest.approx(1)
    for r in lm.score_documents(documents).collect():
        expected = sum(math.log10(pair(*p)) for p in zip([None, *tokens[r.doc_id]], tokens[r.doc_id]))
        assert r.score == pytest.approx(expected, rel=1e-6), r.doc_id


def test_backoff_model_counts_exactly(documents, no_documents, texts):
    rows = {r.doc_id: r for r in lm.score_documents(documents).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    training = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total, types = sum(training.values()), len(training)
    for i, ws in tokens.items():
        base = sum(math.log10((training[w] + 1) / (total + types + 1)) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(ws), sum(training[w] > 0 for w in ws), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert lm.score_documents(no_documents).count() == 0


def test_archives_round_trip_and_keep_each_payload_once(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "<p>é</p>", "a" * 200_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\nx", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_archives(pages, f"{folder}/raw")
    resolve_revisits(spark, f"{folder}/raw", f"{folder}/resolved")
    found = {r.page_id: r for r in read_headers(spark, f"{folder}/resolved").collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        original = last[text or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))


def test_neighbours_find_nine_of_ten(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(4000, None, "x"), (4020, [0.0] * 24, "x"), (4040, [math.nan] * 24, "x"), (4060, [None] * 24, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest(table, table.where("vec_id % 100 = 0"), 10).collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(ids & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_token_counts_equal_the_unigram_tokenizer():
    pieces = [("▁", -2.0), ("w", -2.0), ("▁w", -3.0), ("1", -2.0), ("2", -2.0), ("12", -4.0), ("▁w1", -5.0), ("one", -3.0)]
    vocabulary = pieces + [(f"<0x{i:02X}>", 0.0) for i in range(256)] + [("<unk>", 0.0)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=len(vocabulary) - 1, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    counter = PieceCounter(pieces)
    for text in ["w12 w121", "one  w1 ", " lead", "é\n\nw1", "", "1" * 50]:
        assert counter.count_text(text) == len(tokenizer.encode(text).ids), text


def test_merges_of_a_piece_are_tried_once():
    tried = []

    class Watched(MergeCounter):
        def _merged(self, text):
            tried.append(text)
            return super()._merged(text)

    counter = Watched([("▁", -9.0), ("a", -8.0), ("b", -7.0), ("▁a", -1.0), ("▁ab", -2.0)])
    assert counter.count_text("ab abb aba") == 1 + 2 + 2
    assert tried.count("▁ab") == 1


def test_token_counts_equal_those_of_merges(spark, no_documents, texts, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    corpus = [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()]
    corpus += [*texts, "a" * 500, " lead", "▁x ▁", "<s> </s> <0x0A>", "\t\tfoo   bar   \n x", "全著作権所有 😀😀", "=---" * 9]
    tokenizer = SentencePieceProcessor(model_file=path)
    table = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(table, path).collect()} == {
        i: len(ids) for i, ids in enumerate(tokenizer.encode([text or "" for text in corpus]))}
    assert count_tokens(no_documents, path).count() == 0


def test_lines_within_one_word_of_an_earlier_one_go(spark, no_documents):
    line = "the quick brown fox jumps over it"
    rows = [(1, f"first\n{line}\nshort one"), (2, f"{line.upper()}\nshort one"), (3, line.replace("fox", "cat")),
            (4, line.replace("brown ", "")), (5, f"{line} again"), (6, "the quick red cat jumps over it all"), (7, None),
            (8, "short two\n\n全著作権所有\n"), (9, "全著作権所有\n\nnew")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 2), 3: ("", 1), 4: ("", 1), 5: ("", 1), 6: (rows[5][1], 0),
                     7: (None, 0), 8: (rows[7][1], 0), 9: ("\nnew", 1)}
    assert drop_repeated_lines(no_documents).count() == 0
    assert within_one_edit(["a"], ["a", "b"]) and not within_one_edit(["a", "b"], ["b", "a"])


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "some words that stand here first\nunique"), (2, "some words that stand here first\nkept line"),
            (2, "another text of the same id\nthis line stands nowhere else"), (3, "once"), (3, "once")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), count_as="n").collect()
    assert sorted(map(tuple, found)) == sorted(
        [(1, rows[0][1], 0), (2, "kept line", 1), (2, rows[2][1], 0), (3, "once", 0), (3, "once", 0)])


def test_near_duplicates_and_archives_of_repeated_ids(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(40))
    rows = near_duplicates(spark.createDataFrame([(1, text), (2, text), (2, "another text altogether, of id two")],
                                                 "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (2, 1), (2, 2)]
    pages = spark.createDataFrame([(1, "u", "<p>a"), (5, "u", "<p>a"), (5, "u", "<p>a")],
                                  "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/raw")
    resolve_revisits(spark, f"{tmp_path}/raw", f"{tmp_path}/resolved")
    records = read_headers(spark, f"{tmp_path}/resolved").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in records if r.page_id == 5) == [
        (5, "response", None)] * 2
    assert [(r.record_type, r.refers_to) for r in records if r.page_id == 1] == [("revisit", 5)]


def test_lines_with_one_of_two_equal_words_replaced_go(spark):
    rows = [(1, "very very good nice day"), (2, "very nice good nice day")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.lines_removed for r in found.collect()} == {1: 0, 2: 1}


def test_passages_are_found_wherever_they_stand(documents, no_documents, texts):
    found = {r.doc_id for r in repeated_passages(documents).collect()}
    shared = set(range(84, 89))
    assert shared <= found
    assert not found & set(range(12, 60))
    assert repeated_passages(no_documents).count() == 0


def test_a_passage_stays_where_it_stands_first(spark):
    rng = random.Random(11)
    phrase, before, after = (" ".join(_words(rng, n, 10_000)) for n in (40, 80, 80))
    passage = f"{before} {phrase} {after}"
    rows = [(1, f"{' '.join(_words(rng, 50, 10_000))} {phrase}"), (2, passage), (3, passage)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = {i: t.encode() for i, t in rows}
    kept = b"|".join(text[r.doc_id][r.start:r.start + r.n_bytes] for r in found if r.is_first)
    removed = [r for r in found if not r.is_first]
    assert {r.first_doc_id for r in removed if r.doc_id == 3} == {2}
    assert sum(r.n_bytes for r in removed if r.doc_id == 3) == len(passage)
    assert all(" ".join(part.split()[15:-15]).encode() in kept for part in (before, after))


def test_a_passage_repeated_within_one_document_is_found(spark):
    rng = random.Random(13)
    passage, *others = (" ".join(_words(rng, 70, 10_000)) for _ in range(4))
    text = f"{others[0]} {passage} {others[1]} {passage} {others[2]}"
    found = repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    first, second = sorted(found, key=lambda r: r.start)
    assert (first.is_first, second.is_first) == (True, False)
    assert second.start - first.start == text.rindex(passage) - text.index(passage)


def test_quality_separates_held_out_documents(spark, no_documents):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        words, toxic, poor = _words(rng, 20, 4000), i % 6 == 0, i % 6 == 1
        if toxic:
            words[rng.randrange(20)] = "nasty"
        rows.append((i, " ".join(w + "%%%" if poor else w for w in words)))
        labels.append((i, int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    graded = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = fit_quality(table, graded.where("doc_id < 2500"))
    kept = {r.doc_id: r.kept for r in grade_documents(table, model).where("doc_id >= 2500").collect()}
    assert sum(kept[i] == (i % 6 > 1) for i in kept) >= 0.98 * len(kept)
    assert fit_quality(table, graded.limit(0)) is None
    assert grade_documents(table, None).where("kept").count() == 3000
    assert grade_documents(no_documents, model).count() == 0
