"""Fingerprints and their likeness against a plain restatement."""

import collections
import math
import random
import re

import xxhash

from delayscope.llm import fingerprints as fp


def signed(x):
    return x - 2**64 if x >= 2**63 else x


def of_text(s):
    return signed(xxhash.xxh64_intdigest(s.encode(), seed=42))


def chained(values):
    out = 0
    for v in values:
        out = signed(xxhash.xxh64_intdigest(v.to_bytes(8, "little", signed=True), seed=xxhash.xxh64_intdigest(out.to_bytes(8, "little", signed=True), seed=42)))
    return out


def terms(text):
    return {of_text(w) for w in re.split(r"[\x00-\x60\x7B-\x7F]+", text.lower()) if w} or ({of_text(text)} if text else set())


def printed(text, lexicon):
    kept = sorted(terms(text) & lexicon or terms(text))
    level = max(0, math.floor(math.log2(max(len(kept), 1) / (fp.PARTS / 2))))
    coarse, fine = ([chained([t for t in kept if t % (fp.PARTS << step) == p]) for p in range(fp.PARTS)] for step in (level, level + 1))
    return level, coarse, fine, [chained([t for t in kept if ((t % 2**64) >> 40) % fp.WHOLE_PARTS == p]) for p in range(fp.WHOLE_PARTS)]


def likeness(a, b):
    def share(x, y):
        filled = sum(p != 0 for p in x) + sum(q != 0 for q in y)
        return 2 * sum(p == q != 0 for p, q in zip(x, y)) / filled if filled else 1

    finer = {0: (a[1] + a[2], b[1] + b[2]), 1: (a[1], b[2]), -1: (a[2], b[1])}.get(a[0] - b[0])
    return 0.9 * (share(*finer) if finer else 0) + 0.1 * share(a[3], b[3])


def test_fingerprints_equal_a_plain_restatement(spark):
    rng = random.Random(9)
    words = ["w" + "".join(rng.choice("abcdéf") for _ in range(5)) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 400]))) for i in range(0, 240, 2)}
    texts |= {300: "12 34", 301: texts[6], 302: ""}
    rows = spark.createDataFrame([*texts.items(), (303, None)], "doc_id long, text string").repartition(3)
    ids, texts = sorted([*texts, 303]), texts | {303: ""}
    in_documents = collections.Counter(t for text in texts.values() for t in terms(text))
    lexicon = {t for t, n in in_documents.items() if fp.BAND[0] * len(texts) <= n <= fp.BAND[1] * len(texts)}
    got = {r.doc_id: r for r in fp.fingerprint_edits(rows).collect()}
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, quarter = texts[i], len(texts[i]) // 4
        own, edited = printed(text, lexicon), printed(text[: len(text) - quarter] + texts[after][:quarter], lexicon)
        for name, want in (("fingerprint", own), ("edited_fingerprint", edited)):
            assert got[i][name] == f"{want[0]:02d}:" + "".join(f"{h & 0xFFFF:04x}" for part in want[1:] for h in part)
        assert abs(got[i].near_edited - likeness(own, edited)) < 1e-9
        assert abs(got[i].near_next - likeness(own, printed(texts[after], lexicon))) < 1e-9


def test_next_document_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(fp, "BUCKET_ROWS", 3)
    ids = [k * k for k in range(100)]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.next_text for r in fp.with_next(rows, ["text"]).collect()}
    assert got == {i: f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}


def test_fingerprints_of_an_empty_table(spark):
    assert fp.fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []
