"""I-Match fingerprints of documents, as plain DataFrame expressions.

A lexicon keeps the terms that neither nearly every document nor almost none
has. A text's distinct lexicon terms are sorted and dealt over randomised parts
of the lexicon, and each part's terms get one hash. A few parts together hold
every term, so any change of the lexicon terms shows. Many finer parts hold
about one term each, more finely cut for long texts; an edit changes only those
it touches, so the share of equal ones tells how much two texts have in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of all documents that a lexicon term occurs in.
BAND = (0.002, 0.1)
#: The lexicon is held in so many slots, to find a term quickly.
SLOT_BITS = 16
PARTS = 32
#: Parts that together hold all terms, and their share in the likeness.
WHOLE_PARTS, WHOLE_SHARE = 4, 0.1
#: Documents per ordered bucket, and the most buckets.
BUCKET_ROWS, MOST_BUCKETS = 2000, 1 << 16


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words; a text without any letter counts as one term."""
    words = F.array_remove(F.split(F.lower(text), r"[\x00-\x60\x7B-\x7F]+"), "")
    hashed = F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))
    return F.when((F.size(hashed) == 0) & (F.length(text) > 0), F.array(F.xxhash64(text))).otherwise(hashed)


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - SLOT_BITS).cast("int")


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> list[list[int]]:
    """The terms that occur in a share of the documents within ``band``, by slot.

    Every document counts. A term of the lexicon is in ``band[0]`` of the
    documents at least, so there are at most ``1 / band[0]`` times as many as an
    average document has distinct terms, however many documents there are.
    """
    n = documents.count()
    found = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = found.where(F.col("count").between(band[0] * n, band[1] * n))
    out: list[list[int]] = [[] for _ in range(1 << SLOT_BITS)]
    for row in kept.groupBy(_slot(F.col("term")).alias("slot")).agg(F.sort_array(F.collect_list("term")).alias("terms")).collect():
        out[row.slot] = row.terms
    return out


def fingerprint(found: Column, lexicon_terms: Column) -> Column:
    """``(level, fine, coarse, whole)`` of a text's terms; 0 stands for a part without terms.

    ``coarse`` has ``PARTS`` parts at ``level``, and ``fine`` as many at the next
    one. ``whole`` covers all terms. A text without lexicon terms uses all it has.
    """

    def in_lexicon(term):
        return F.array_contains(F.element_at(lexicon_terms, _slot(term) + 1), term)

    return _let(F.filter(found, in_lexicon), lambda kept: _let(F.array_sort(F.when(F.size(kept) > 0, kept).otherwise(found)), _parts))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _hashes(sorted_terms: Column, parts: int, part_of) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(parts - 1)),
        lambda part: F.aggregate(F.filter(sorted_terms, lambda t: part_of(t) == part), F.lit(0).cast("bigint"), lambda seed, t: F.xxhash64(seed, t)),
    )


def _parts(kept: Column) -> Column:
    level = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(F.size(kept), F.lit(1)) / (PARTS / 2)))).cast("int")

    def hashed(x):
        chosen = F.filter(kept, lambda t: F.pmod(t, x["parts"]) < PARTS)
        return _let(
            chosen,
            lambda terms: F.struct(
                x["level"].alias("level"),
                _hashes(terms, PARTS, lambda t: F.pmod(t, x["parts"])).alias("coarse"),
                _hashes(terms, PARTS, lambda t: F.pmod(t, x["parts"] * 2)).alias("fine"),
                _hashes(kept, WHOLE_PARTS, lambda t: F.pmod(F.shiftrightunsigned(t, 40), F.lit(WHOLE_PARTS))).alias("whole"),
            ),
        )

    return _let(_let(level, lambda n: F.struct(n.alias("level"), (F.lit(PARTS) * F.pow(F.lit(2.0), n).cast("bigint")).alias("parts"))), hashed)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal part hashes among those with terms, at a level both fingerprints have; 1 for two empty texts.

    The parts that hold all terms count for ``WHOLE_SHARE`` of it.
    """

    def share(x, y):
        same = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p == q) & (p != 0)), lambda e: e))
        filled = F.size(F.filter(x, lambda p: p != 0)) + F.size(F.filter(y, lambda q: q != 0))
        return F.when(filled == 0, F.lit(1.0)).otherwise(2.0 * same / filled)

    finer = (
        F.when(a["level"] == b["level"], share(F.concat(a["coarse"], a["fine"]), F.concat(b["coarse"], b["fine"])))
        .when(a["level"] == b["level"] + 1, share(a["coarse"], b["fine"]))
        .when(b["level"] == a["level"] + 1, share(a["fine"], b["coarse"]))
        .otherwise(F.lit(0.0))
    )
    return (1 - WHOLE_SHARE) * finer + WHOLE_SHARE * share(a["whole"], b["whole"])


def as_text(fp: Column) -> Column:
    """The fingerprint as one string: the level and 16 bits of each part hash."""
    digits = F.transform(F.concat(fp["coarse"], fp["fine"], fp["whole"]), lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFF))), 4, "0"))
    return F.concat(F.lpad(fp["level"].cast("string"), 2, "0"), F.lit(":"), F.array_join(digits, ""))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the following row in ascending ``doc_id``; the first row follows the last.

    Rows are dealt into buckets of consecutive ids and shuffled once. The first
    row of each bucket is also sent to the bucket before, where it follows the
    last row. Rows of one id are ordered by their text, and null ids come first.
    """
    n = documents.count()
    buckets = max(1, min(MOST_BUCKETS, n // BUCKET_ROWS))
    found = documents.agg(F.percentile_approx("doc_id", [k / buckets for k in range(buckets)], 20 * buckets + 1000)).first()[0]
    least = documents.agg(F.min("doc_id")).first()[0]
    bounds = sorted({*(found or []), least if least is not None else 0})
    # Looked up in two steps: the group of bounds, then the bound.
    width = math.isqrt(len(bounds) - 1) + 1
    groups = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    edges = F.from_json(F.lit(str(groups)), "array<array<bigint>>")
    group = F.greatest(F.size(F.filter(F.array(*[F.lit(g[0]).cast("bigint") for g in groups]), lambda b: b <= F.col("doc_id"))), F.lit(1))
    near = F.element_at(edges, F.col("group"))
    own = (F.col("group") - 1) * width + F.greatest(F.size(F.filter(near, lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    place = lambda b, copy: F.struct(b.cast("int").alias("bucket"), F.lit(copy).alias("copy"))
    places = F.when(F.array_contains(near, F.col("doc_id")), F.array(place(F.col("own"), False), place(F.pmod(F.col("own") - 1, F.lit(len(bounds))), True)))
    dealt = (
        documents.withColumn("group", group).withColumn("own", own).withColumn("digest", F.xxhash64("text"))
        .select(*documents.columns, "digest", F.inline(F.coalesce(places, F.array(place(F.col("own"), False)))))
    )
    # Plain columns, so that one shuffle serves all next values.
    order = Window.partitionBy("bucket").orderBy("copy", "doc_id", "digest")
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not copy").drop("bucket", "copy", "digest")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the same text with its last quarter replaced.

    The last quarter gives way to as many first characters of the next document
    (or all it has). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and their likeness to each other and to the next document's.
    A null text is empty; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    by_slot = F.from_json(F.lit(str(lexicon(texts))), "array<array<bigint>>")
    own = texts.withColumn("terms", terms(F.col("text"))).withColumn("own", F.lit(0)).withColumn("print", fingerprint(F.col("terms"), by_slot)).drop("terms", "own")
    both = with_next(own, ["text", "print"])
    both = both.withColumn("n_chars", F.length("text").cast("bigint"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - quarter)
    both = both.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), quarter)))
    both = both.withColumn("edited_terms", terms(F.col("edited"))).withColumn("edited_print", fingerprint(F.col("edited_terms"), by_slot))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
