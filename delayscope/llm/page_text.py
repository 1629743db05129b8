"""Main text of web pages, from the template that all pages of a host share.

An element is named by its path of tags and classes. Elements that occur
equally often on every page that has them are the template; all others, such as
the paragraphs of an article, are what the template is filled with. A slot is
the text inside a template element and outside the template elements below it.
Slots are kept or left out as a whole, by what they hold on all pages of the
host: how much of it stays the same from page to page, how much is links, and
what share of a page's text it makes up. Tags and class words are hints that
only move those limits.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.words import bounded_batches, pieces, saved

#: Pages from which on a text or an element counts as repeated.
REPEATED = 3
#: Share of a page's text from which on a slot is a main part of the page, without and with a hint against it.
MAIN_SHARE, HINTED_SHARE = 0.1, 0.5
MOST_LINKS, MOST_FIXED = 0.6, 0.5

#: What is known of an element from its own tag and attributes.
ASIDE, TEXT_LEVEL, ARTICLE, TITLE = 1, 2, 4, 8

# A quote begins a quoted value only right after an equals sign; elsewhere it is an ordinary character.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^<>\"'=]+|=\s*(?>\"[^\"]*\"|'[^']*'|)|[\"'])*+)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
_TEXT_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre blockquote caption figcaption ul ol dl table tbody".split())
#: Elements and class words that hint at page parts other than the article.
_ASIDE_TAGS = frozenset("head nav footer aside form button menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments commentlist cookie cookies consent disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _kind(tag: str, marks: str) -> int:
    """Hints of one element. Only a class or id that is a listed word as a whole counts, not one that contains it."""
    aside = tag in _ASIDE_TAGS or (tag not in ("html", "body", "article", "main") and not _ASIDE_WORDS.isdisjoint(marks.split()))
    return ASIDE * aside + TEXT_LEVEL * (tag in _TEXT_LEVEL) + ARTICLE * (tag in ("article", "main")) + TITLE * (tag == "h1")


class Parser:
    """Splits pages into text blocks; element names are hashed once for all pages it sees."""

    def __init__(self) -> None:
        self.known: dict[tuple[int, str, str], tuple[int, int]] = {}

    def element(self, parent: int, tag: str, attributes: str) -> tuple[int, int]:
        """Key and hints of an element below ``parent``."""
        marks = " ".join(a or b or c for _, a, b, c in _ATTRIBUTE.findall(attributes)).lower() if attributes else ""
        found = self.known.get((parent, tag, marks))
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[parent, tag, marks] = _key(f"{parent}/{tag}.{marks}"), _kind(tag, marks)
        return found

    def parse(self, page: str | None) -> tuple[list[tuple[tuple[int, ...], str, int]], dict[int, list[int]]]:
        """Text blocks in order as ``(path, text, length of link text)``, and ``[parent, hints, count]`` of each element.

        Inline elements stay inside a block. Unclosed and stray tags are tolerated:
        a new block element closes an open paragraph, and an end tag closes all
        that was opened inside it.
        """
        blocks: list[tuple[tuple[int, ...], str, int]] = []
        elements: dict[int, list[int]] = {0: [0, 0, 1]}
        stack: list[tuple[str, int]] = [("", 0)]
        text: list[str] = []
        links, in_link, at = 0, False, 0
        page = page or ""

        def flush() -> None:
            nonlocal links
            joined = " ".join(html.unescape("".join(text)).split()) if text else ""
            if joined:
                blocks.append((tuple(key for _, key in stack), joined, min(links, len(joined))))
            text.clear()
            links = 0

        for token in _TOKEN.finditer(page):
            run = page[at : token.start()]
            at = token.end()
            if run:
                text.append(run)
                links += len(run) if in_link else 0
            tag = (token[3] or "").lower()
            if not tag:
                continue
            if tag in _INLINE:
                in_link = (not token[2]) if tag == "a" else in_link
                if tag == "br":
                    text.append(" ")
                continue
            flush()
            if token[2]:
                opened = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
                if opened is not None:
                    del stack[opened:]
                continue
            if tag in _CLOSES_PARAGRAPH and stack[-1][0] == "p":
                stack.pop()
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == tag:
                stack.pop()
            if tag not in _VOID and not token[4].endswith("/"):
                parent = stack[-1][1]
                key, kind = self.element(parent, tag, token[4])
                stack.append((tag, key))
                elements.setdefault(key, [parent, kind, 0])[2] += 1
        text.append(page[at:])
        flush()
        return blocks, elements


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text blocks of every page, and what each element on it holds, all elements below it included."""
    parser = Parser()
    for batch in pieces(batches, "html", 4 << 20):
        texts, places, pages, elements = [], [], [], []
        for page in batch.column("html").to_pylist():
            blocks, opened = parser.parse(page)
            inside: dict[int, list] = defaultdict(lambda: [[], 0, 0])
            for path, text, links in blocks:
                for key in path:
                    held = inside[key]
                    held[0].append(text)
                    held[1] += len(text)
                    held[2] += links
            place = {key: i for i, key in enumerate(inside)}
            total = inside[0][1] if blocks else 1
            same: dict[int, tuple[int, int]] = {}
            found = []
            for key, (held, length, links) in inside.items():
                parent, kind, count = opened[key]
                # An element that holds all of its parent's text has the same key for it.
                above = same.get(parent)
                same[key] = above if above and above[0] == len(held) else (len(held), _key("\n".join(held)))
                found.append((key, parent, place[parent], kind, count, same[key][1], length / total, links / total))
            # Blocks have no line breaks, so one string holds them all.
            texts.append("\n".join(text for _, text, _ in blocks))
            places.append(np.array([place[path[-1]] for path, _, _ in blocks], np.int32).tobytes())
            pages.append(same[0][1] if blocks else None)
            elements.append(np.array(found, _ELEMENT).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(c) for c in ("page_id", "url", "host")],
                pa.array(pages, pa.int64()),
                pa.array(texts, pa.string()),
                pa.array(places, pa.binary()),
                pa.array(elements, pa.binary()),
            ],
            names=["page_id", "url", "host", "page", "texts", "places", "elements"],
        )


#: One element of a page; ``above`` is its parent's place in the page's list, where parents come first.
_ELEMENT = np.dtype(
    [("key", "<i8"), ("parent", "<i8"), ("above", "<i8"), ("kind", "<i8"), ("count", "<i8"), ("held", "<i8"), ("share", "<f8"), ("links", "<f8")]
)
_PARSED = "page_id bigint, url string, host string, page bigint, texts string, places binary, elements binary"
_TOLD = ("key", "parent", "kind", "count", "held", "share", "links")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = batch.column("elements").to_pylist()
        rows = np.frombuffer(b"".join(packed), _ELEMENT)
        owner = np.repeat(np.arange(len(packed)), [len(x) // _ELEMENT.itemsize for x in packed])
        columns = [batch.column("host").take(pa.array(owner)), *[pa.array(np.ascontiguousarray(rows[c])) for c in _TOLD]]
        yield pa.RecordBatch.from_arrays(columns, names=["host", *_TOLD])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, places, packed, turns in zip(*[batch.column(c).to_pylist() for c in ("texts", "places", "elements", "changes")]):
            rows, turns = np.frombuffer(packed, _ELEMENT), set(turns or ())
            kept: list[bool] = []
            for i, (key, above) in enumerate(zip(rows["key"].tolist(), rows["above"].tolist())):
                kept.append((kept[above] if i else False) != (key in turns))
            out.append("\n".join(t for t, at in zip(text.split("\n"), np.frombuffer(places, np.int32).tolist()) if kept[at]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])


def changes(elements: list[dict], n_pages: int) -> list[int]:
    """The template elements at which keeping turns into leaving out or back, from the root down.

    ``elements`` are those of one host, summed over its ``n_pages`` different
    pages. Text outside all elements named here is left out.
    """
    by_key = {e["key"]: e for e in elements}
    below = defaultdict(list)
    for e in elements:
        if e["key"]:
            below[e["parent"]].append(e["key"])
    order = [0]
    for key in order:
        order.extend(below[key])
    in_template = {k for k in order if by_key[k]["steady"]} | {0}
    # The template element that each element's text belongs to, and what is left for it without those below.
    slot, own = {0: 0}, {k: [by_key[k]["share"], by_key[k]["links"]] for k in in_template}
    for key in order[1:]:
        above = slot[by_key[key]["parent"]]
        slot[key] = key if key in in_template else above
        if key in in_template:
            own[above][0] -= by_key[key]["share"]
            own[above][1] -= by_key[key]["links"]

    compared = n_pages >= REPEATED
    hinted = {0: False}
    for key in order[1:]:
        hinted[key] = hinted[by_key[key]["parent"]] or bool(by_key[key]["kind"] & ASIDE)

    def left_out(key: int) -> bool:
        e = by_key[key]
        return (compared and e["fixed"] > MOST_FIXED * e["share"]) or e["links"] > MOST_LINKS * e["share"]

    # Main parts: elements around the slots that make up much of the pages they are on.
    main = set()
    for key in in_template:
        share, links = own[key]
        if share <= 1e-9 or links > MOST_LINKS * share or left_out(key):
            continue
        least = HINTED_SHARE if hinted[key] else MAIN_SHARE if compared else 0.0
        if share < least * by_key[key]["pages"]:
            if by_key[key]["kind"] & TITLE and not hinted[key]:
                main.add(key)
            continue
        around = key
        while by_key[around]["kind"] & TEXT_LEVEL and by_key[around]["parent"]:
            around = by_key[around]["parent"]
        up = around
        while up and not by_key[up]["kind"] & ARTICLE:
            up = by_key[up]["parent"]
        main.add(slot[up or (around if around in in_template else key)])

    kept, out = {0: 0 in main}, [0] if 0 in main else []
    for key in order[1:]:
        above = kept[by_key[key]["parent"]]
        kept[key] = above
        if key in in_template:
            aside = by_key[key]["kind"] & ASIDE and own[key][0] < HINTED_SHARE * by_key[key]["pages"]
            kept[key] = key in main or (above and not left_out(key) and not aside)
        if kept[key] != above:
            out.append(key)
    return out


def _changes(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    found = changes(rows, max(r["pages"] for r in rows))
    return pa.table({"host": pa.array([rows[0]["host"]], pa.string()), "changes": pa.array([found], pa.list_(pa.int64()))})


def host_templates(parsed: DataFrame) -> DataFrame:
    """``host`` and ``changes`` of every host, from all of its different pages."""
    # Copies of a page say nothing about what its neighbours share.
    pages = parsed.where("page is not null").select("host", "page", "elements").dropDuplicates(["host", "page"])
    rows = pages.select("host", "elements").mapInArrow(
        _elements, "host string, key bigint, parent bigint, kind bigint, count bigint, held bigint, share double, links double"
    )
    alike = rows.groupBy("host", "key", "held").agg(
        F.min("parent").alias("parent"),
        F.min("kind").alias("kind"),
        F.count("*").alias("pages"),
        F.sum((F.col("count") == 1).cast("bigint")).alias("once"),
        F.min("count").alias("least"),
        F.max("count").alias("most"),
        F.sum("share").alias("share"),
        F.sum("links").alias("links"),
    )
    elements = alike.groupBy("host", "key").agg(
        F.min("parent").alias("parent"),
        F.min("kind").alias("kind"),
        F.sum("pages").alias("pages"),
        # A few broken pages do not take an element out of the template.
        ((F.sum("once") >= 0.95 * F.sum("pages")) | (F.min("least") == F.max("most"))).alias("steady"),
        F.sum("share").alias("share"),
        F.sum("links").alias("links"),
        F.sum(F.when(F.col("pages") >= REPEATED, F.col("share")).otherwise(0.0)).alias("fixed"),
    )
    # Rare elements of a larger host are part of the slot around them.
    elements = saved(elements, "page-elements")
    small = elements.where(f"key = 0 and pages < {REPEATED}").select("host", F.lit(True).alias("small"))
    told = elements.join(small, "host", "left").where(f"small or pages >= {REPEATED}").drop("small")
    return told.groupBy("host").applyInArrow(_changes, "host string, changes array<bigint>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page row.

    Reads ``page_id``, ``url`` and ``html``. Pages without a host in their url
    are compared with each other. A null or empty page has an empty text. On
    hosts with one or two different pages, links and hints alone decide.
    Repeated rows get the same text.
    """
    bounded_batches(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    parsed = saved(rows.withColumn("host", host).mapInArrow(_parsed, _PARSED), "parsed-pages", "zstd")
    # Written, so that its size is known when the join is planned.
    templates = saved(host_templates(parsed), "host-templates")
    judged = parsed.join(templates, "host", "left").select("page_id", "url", "texts", "places", "elements", "changes")
    found = judged.mapInArrow(_kept, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
