"""Each text operator against a plain restatement, an exact round trip or held-out accuracy, on small rows with odd ones."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from delayscope.llm import class_lm, decontaminate, fingerprints, jaccard_join, language, mixture, page_text, quality, token_files, token_ids
from delayscope.llm.fm_index import suffix_order
from delayscope.llm.huffman import code_lengths
from delayscope.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows():
    """Random words of two invented languages, with nulls, empty and long texts, copies and near copies."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choice(s) for _ in range(rng.randint(2, 4))) for _ in range(300)] for lang, s in {"aa": ["ba", "do", "ki", "lu"], "bb": ["zé", "xo", "wu", "ÿa"]}.items()}
    out = []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        out.append([i, " ".join(rng.choice(words[lang]) for _ in range(rng.randint(30, 90))), lang, f"s{i % 3}", 0])
    out[10][1] = out[8][1]
    out[12][1] = out[8][1].upper() + " end"
    out[20][1], out[21][1], out[22][1], out[23][1] = None, "", "12 \n 3", "word " * 20000
    out += [[100, "one", None, None, None], [None, "a b\tc", "aa", None, 1], list(out[5])]
    return [tuple(r) for r in out]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_link_groups_equal_all_pairs(documents):
    rows = [r for r in made_up_rows() if r[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = jaccard_join.link_groups(documents, 3, 90).collect()
    assert len(got) == len(made_up_rows())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_passages_equal_a_window_scan(spark, documents):
    texts = {r[0]: r[1] for r in made_up_rows()}
    items = [(1, texts[3][40:200]), (2, "one"), (3, None), (4, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        w = words_of(text, pattern)
        for k in range(max(1, len(w) - 4) if w else 0):
            windows.setdefault(tuple(w[k : k + 5]), set()).add(item)
    for r in decontaminate.find_passages(documents, benchmark, 5).collect():
        w = words_of(texts[r.doc_id], pattern)
        hit, found = set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= own
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))


def test_suffix_order_and_code_lengths():
    symbols = np.random.default_rng(1).integers(1, 3, 300)
    assert suffix_order(symbols).tolist() == sorted(range(300), key=lambda i: symbols[i:].tolist())
    lengths = code_lengths(np.array([2**k for k in range(30)]), limit=8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1


def test_token_files_round_trip(spark, documents):
    from tokenizers import Tokenizer

    path, file = fresh_dir(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents, file, path)
    library, start = Tokenizer.from_file(file), 0
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    for row, given in zip(got, sorted(made_up_rows(), key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*library.encode(given[1] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (given[0], start, ids)
        start += len(ids)


def test_pieces_are_encoded_some_at_a_time():
    held = []

    class Library:
        def encode_batch_fast(self, texts, add_special_tokens):
            held.append(len(texts))
            return [type("Encoding", (), {"ids": [len(text), ord(text[0])]}) for text in texts]

    encoder = token_ids.PieceEncoder.__new__(token_ids.PieceEncoder)
    encoder.tokenizer, encoder.cached = Library(), 100_000
    encoder._forget()
    words = [f"w{i}" for i in range(3 * token_ids.ENCODED_PIECES)]
    at, ids = encoder.encode(pa.array([" ".join(words), None, "x y"]))
    assert max(held) <= token_ids.ENCODED_PIECES
    assert np.diff(at).tolist() == [2 * len(words), 0, 4]
    assert ids.reshape(-1, 2)[:, 0].tolist() == [len(words[0]), *(len(word) + 1 for word in words[1:]), 1, 2]


def test_repeated_pieces_stay_known_when_the_cache_is_full():
    asked = []

    class Library:
        def encode_batch_fast(self, texts, add_special_tokens):
            asked.extend(texts)
            return [type("Encoding", (), {"ids": [ord(c) for c in text]}) for text in texts]

    encoder = token_ids.PieceEncoder.__new__(token_ids.PieceEncoder)
    encoder.tokenizer, encoder.cached = Library(), 50
    encoder._forget()
    for i in range(40):
        text = "often met " + " ".join(f"w{i}x{j}" for j in range(10))
        at, ids = encoder.encode(pa.array([text]))
        assert "".join(map(chr, ids)) == text and at.tolist() == [0, len(text)]
        assert len(encoder.known) <= 50 + 12
    assert asked.count("often") == asked.count(" met") == 1


def test_languages_of_held_out_texts(documents):
    model = language.fit(documents.where("doc_id % 4 <> 0"))
    for r in language.predict(documents, model).collect():
        if r.doc_id is not None and r.doc_id % 4 == 0 and r.doc_id not in (20, 100):
            assert r.lang_pred == ("aa", "bb")[r.doc_id % 2]
        if r.doc_id in (20, 21, 22):
            assert (r.lang_pred, r.score) == ("und", 0)


def test_language_of_few_texts_with_many_copies_is_learnt(spark):
    rows = [(f"ba do {i} ki", "aa") for i in range(40)] + [(f"zé xo {i % 4} wu", "bb") for i in range(4000)]
    assert set(language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=10).labels) == {"aa", "bb"}


def test_mix_meets_its_targets(documents):
    rows = mixture.mix_sources(documents).collect()
    assert len(rows) == len(made_up_rows())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1


def test_fingerprints_of_edits(documents):
    rows = fingerprints.fingerprint_edits(documents.where("doc_id <> 5")).collect()
    given = sorted((r[0], r[1] or "") for r in made_up_rows() if r[0] not in (None, 5))
    follows = {i: (t, given[(k + 1) % len(given)][1]) for k, (i, t) in enumerate(given)}
    prints = {}
    for r in rows:
        text, after = follows[r.doc_id]
        quarter = len(text) // 4
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - quarter] + after[:quarter]).encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= r.near_edited <= 1


def test_class_model_beats_word_frequencies(documents):
    rows = class_lm.score_texts(documents, documents.where("doc_id % 5 <> 1")).collect()
    assert len(rows) == len(made_up_rows())
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_base_scores_equal_a_plain_count(spark, documents, monkeypatch):
    monkeypatch.setattr(class_lm, "HELD_COUNTS", 100)
    counts = collections.Counter()
    for doc_id, text, *_ in made_up_rows():
        if doc_id is not None and doc_id % 5 != 1:
            counts.update([*words_of(text), None])
    texts = {r[0]: r[1] for r in made_up_rows()}
    smoothed = counts.total() + 0.5 * (len(counts) + 1)
    for r in class_lm.score_texts(documents, documents.where("doc_id % 5 <> 1")).collect():
        tokens = [*words_of(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), counts.total())
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 0.5) / smoothed) for t in tokens))
        assert r.score < 0
    empty = class_lm.score_texts(documents, documents.limit(0)).collect()
    assert len(empty) == len(texts) + 1 and {r.n_known for r in empty} == {0}


def test_every_word_joins_the_class_of_its_neighbours(spark):
    # Nouns follow "the", verbs follow "to". All are made up, and most have no symbol of their own.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    nouns, verbs = [word() for _ in range(1500)], [word() for _ in range(1500)]
    lines = [(i, " ".join(f"the {rng.choice(nouns)} to {rng.choice(verbs)}" for _ in range(20))) for i in range(500)]
    tests = [(1000, " ".join(f"the {n} to {v}" for n, v in zip(nouns, verbs))), (1001, " ".join(f"the {v} to {n}" for n, v in zip(nouns, verbs)))]
    training = spark.createDataFrame(lines, "doc_id long, text string")
    right, wrong = class_lm.score_texts(spark.createDataFrame(tests, "doc_id long, text string"), training).orderBy("doc_id").collect()
    assert right.base_score == pytest.approx(wrong.base_score)
    assert right.score > right.base_score and right.score > wrong.score + 1500


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    clean = [(2 * i, " ".join(rng.choice(["the", "river", "ran", "by", "old", "mill"]) + rng.choice(["", "s"]) for _ in range(60)), 1) for i in range(60)]
    junk = [(2 * i + 1, "buy$$$ now### " * 20, 0) for i in range(60)]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, label int")
    model = quality.fit(rows.where("doc_id < 80"), rounds=30)
    scores = {r.doc_id: r.score for r in quality.score(rows, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120))


def test_a_common_passage_does_not_multiply_the_sets(spark, monkeypatch):
    passage = [f"shared{k}" for k in range(60)]
    texts = [[*passage, *(f"own{i}-{k}" for k in range(40))] for i in range(120)]
    texts += [[*text[:-1], f"changed{i}"] for i, text in enumerate(texts[:40])]
    sent = []
    pairs = jaccard_join._tile_pairs
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 8)
    monkeypatch.setattr(jaccard_join, "_tile_pairs", lambda *args: sent.append(pairs(*args)) or sent[-1])
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = jaccard_join.link_groups(rows, 3, 90).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i - 120 if i >= 120 else i) for i in range(160)}
    assert sent[0].count() <= len(texts)


def test_rarest_shingles_of_linked_sets_meet():
    rng = np.random.default_rng(6)
    counts = rng.integers(1, 5, jaccard_join.COUNTERS).astype(np.uint16)
    for size in (1, 2, 4, 5, 9, 10, 57, 300):
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        for lacking in range(size // 5 + 1):
            other = np.sort(rng.permutation(one)[lacking:])
            assert 100 * len(other) >= 80 * len(one)
            assert np.intersect1d(jaccard_join.rarest(one, counts, 80, 100), jaccard_join.rarest(other, counts, 80, 100)).size


def test_repeated_keys_survive_packing():
    rng = np.random.default_rng(5)
    keys = np.concatenate([rng.integers(0, 2**64, 500, dtype=np.uint64), np.repeat(rng.integers(0, 2**64, 20, dtype=np.uint64), 5), np.array([0, 2**64 - 1] * 2, np.uint64)])
    values, counts = np.unique(keys, return_counts=True)
    for n_buckets in (1, 7, 100_000):
        packed = pa.Table.from_batches([jaccard_join.pack_keys(part, n_buckets) for part in (keys[:300], keys[300:])])
        assert set(packed["bucket"].to_pylist()) <= set(range(n_buckets))
        found = [jaccard_join.repeated_keys(packed.filter(pc.equal(packed["bucket"], b)))["key"].to_numpy() for b in set(packed["bucket"].to_pylist())]
        assert sorted(np.concatenate(found).view(np.uint64).tolist()) == sorted(values[counts > 1].tolist())


def texts_of_pages(spark, pages):
    rows = [(i, f"http://one.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_page_text_leaves_the_template(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>'
        "<div id=content><h1>Title {0}</h1><p>Body &amp; <b>more</b> {0}<p>Second\n {0}</div><div>Read on</div>"
        '<section class="comments"><p>nice {0}</p></section><footer>f {0}</footer><script>var t="</p>";</script></body></html>'
    )
    found = texts_of_pages(spark, [page.format(i) for i in range(4)] + [None, ""])
    assert found == [f"Title {i}\nBody & more {i}\nSecond {i}" for i in range(4)] + ["", ""]


def test_quotes_inside_attribute_values():
    blocks, _ = page_text.Parser().parse("<p title=don't>First</p><p class='a>b' id=\"it's\">Second</p><p title=\"open>Third")
    assert [text for _, text, _ in blocks] == ["First", "Second", "Third"]


def test_page_slots_are_judged_by_what_they_hold(spark):
    body = "<p>" + "</p><p>".join(f"long paragraph {k} of article {{0}}" for k in range(9)) + "</p>"
    page = f'<body><div class="c12">aside {{0}}</div><div class="c7"><h1>Title {{0}}</h1>{body}<section id="notice-period">Two months {{0}}</section></div></body>'
    paragraphs = [f"long paragraph {k} of article {{0}}" for k in range(9)]
    expected = "\n".join(["Title {0}", *paragraphs, "Two months {0}"])
    assert texts_of_pages(spark, [page.format(i) for i in range(5)]) == [expected.format(i) for i in range(5)]


def test_page_notice_on_few_pages_of_a_large_host(spark):
    notice = '<div class="c3">We are closed on all public holidays of the year</div>'
    pages = [f"<body>{notice if i % 50 == 0 else ''}<article><p>Text {i}</p><p>More {i}</p></article></body>" for i in range(400)]
    assert texts_of_pages(spark, pages) == [f"Text {i}\nMore {i}" for i in range(400)]
