"""Main text of web pages by wrappers that are inferred from each site's pages.

The pages of a host come from a few templates.  Each page becomes a sequence of
text slots, each known by the elements around it.  Neighbouring groups of equal
shape fold into one repeated group, so pages of one template mostly have equal
sequences.  The host's distinct sequences are then aligned, a bounded group of
them at a time, until one is left: what they share stays once, and what only
some have becomes optional.  The result is a regular expression without unions,
the wrapper, and every page is read through it.

A slot whose text is the same on all pages is part of the template.  One whose
text varies is content, unless most of it is link text.  Of the content, the
elements of each template tell what belongs to the article.

Pages are parsed once, and only their texts go on.  Slots are counted where the
pages lie, so only distinct sequences travel, however many pages a host has.

Defined results: a null or empty page, or one without an article, has an empty
text.  A page without a host gets a wrapper with the others of its kind.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_corpus, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements that a new block of the same kind closes.
IMPLIED = frozenset("p li dt dd tr td th option".split())
ASIDE = frozenset("nav header footer aside form menu dialog button fieldset head".split())
_GUESTS = r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|disqus|widget|related|recommended"
_END = r"(?:$|[\s_-])"
#: ``with-sidebar`` and the like name a layout, not a sidebar.
_START = r"(?<![\s_-]with)(?<![\s_-]has)(?<![\s_-]no)[\s_-]"
_PARTS = (r"cookies?|consent|popup|modal|newsletter|subscribe|signup|login|sidebar|nav|navbar|navigation|breadcrumbs?|"
          r"pagination|pager|footer|header|masthead|toolbar|complementary|contentinfo")
#: These may also name what a section of an article is about.
_TOPICS = r"banner|notice|alert|search|side|share|social|nav\w*|menu|skip"
ASIDE_NAMES = re.compile(rf"{_START}(?:{_GUESTS}|{_PARTS}|{_TOPICS}){_END}", re.I)
PART_NAMES = re.compile(rf"{_START}(?:{_GUESTS}|{_PARTS}){_END}", re.I)
#: Names of what never holds a page's own article, and of articles that are not the page's own.
GUEST_NAMES = re.compile(rf"{_START}(?:{_GUESTS}){_END}", re.I)
GUEST_ARTICLE = re.compile(rf"(?:{_GUESTS}){_END}", re.I)
MOST_LINK_TEXT = 0.6
#: Characters a page that a search box, a notice or share buttons inside an article stay under.
BRIEF = 80
#: A paragraph of an article may well be one long link.
PARAGRAPH = r"(^|/)article(\.[^/]*)?(/[^/]*)*/p(\.[^/]*)?$"
#: On fewer different pages, equal texts may be chance.
TEMPLATE_PAGES = 5
#: Wrappers that one task aligns at a time.
GROUP = 16
SLOT = "#"


def page_stream(page: str | None) -> tuple[list[str], list[tuple[str, str, bool]]]:
    """(tokens, texts): opening and closing tags and ``SLOT``; per slot its path, text and whether it is a link.

    Text runs on through inline elements; every other tag ends the block.
    """
    tokens: list[str] = []
    slots: list[tuple[str, str, bool]] = []
    open_: list[str] = []
    pending: list[str] = []
    linked = plain = 0

    def flush() -> None:
        nonlocal linked, plain
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            tokens.append(SLOT)
            slots.append(("/".join(open_), text, linked > plain))
        linked = plain = 0

    in_link = 0
    for match in TOKEN.finditer(page or ""):
        raw = match[0]
        if match[3] is None:
            if match[1] is None and (raw[0] != "<" or raw == "<"):
                text = references.unescape(raw)
                pending.append(text)
                linked, plain = (linked + len(text.strip()), plain) if in_link else (linked, plain + len(text.strip()))
            continue
        name, closing = match[3].lower(), bool(match[2])
        if name in INLINE:
            if name == "a":
                in_link = 0 if closing else 1
            continue
        flush()
        in_link = 0
        if name in VOID:
            continue
        if closing:
            at = max((i for i, x in enumerate(open_) if x.split(".")[0] == name), default=None)
            if at is not None:
                tokens.extend(f"/{x}" for x in reversed(open_[at:]))
                del open_[at:]
            continue
        if name in IMPLIED and open_ and open_[-1].split(".")[0] == name:
            tokens.append(f"/{open_.pop()}")
        marks = " ".join(" ".join("".join(x) for x in NAMES.findall(match[4])).replace("/", " ").split())
        open_.append(f"{name}.{marks}" if marks else name)
        tokens.append(open_[-1])
    flush()
    tokens.extend(f"/{x}" for x in reversed(open_))
    return tokens, slots


def fold(tokens: list[str]) -> list[list[int]]:
    """The texts (by number) of each slot, where elements of equal shape that follow each other are one repeated group."""
    stack: list[list[tuple[str, list[list[int]]]]] = [[]]
    texts = 0
    for token in tokens:
        if token == SLOT:
            shape, slots = SLOT, [[texts]]
            texts += 1
        elif token.startswith("/"):
            inner = stack.pop()
            shape, slots = f"<{token[1:]}>{''.join(x for x, _ in inner)}</>", [slot for _, held in inner for slot in held]
        else:
            stack.append([])
            continue
        if stack[-1] and stack[-1][-1][0] == shape:
            for slot, more in zip(stack[-1][-1][1], slots, strict=True):
                slot.extend(more)
        else:
            stack[-1].append((shape, slots))
    return [slot for _, held in stack[0] for slot in held]


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper that matches all that either matches: shared slots once, the others in order."""
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, other, autojunk=False).get_opcodes():
        out.extend(wrapper[a:b])
        if kind != "equal":
            out.extend(other[c:d])
    return out


def match(wrapper: list[str], slots: list[str]) -> list[int]:
    """The place in the wrapper of each of a page's slots; slots that the page lacks are skipped."""
    places, at = [], -1
    for slot in slots:
        at = wrapper.index(slot, at + 1)
        places.append(at)
    return places


@lru_cache(100_000)
def _surrounds(element: str, outer: bool) -> bool:
    """Is it an element around the article?  ``outer``: no article holds it."""
    tag, _, names = element.partition(".")
    if tag in ("html", "body", "main"):
        return False
    if tag == "article" and outer:
        # Other names of an article tell its topic or layout.
        return GUEST_ARTICLE.match(names) is not None
    return tag in ASIDE or ASIDE_NAMES.search(" " + names) is not None


@lru_cache(100_000)
def _names_topic(element: str) -> bool:
    """May the names that make an element look like surroundings tell its topic instead?"""
    tag, _, names = element.partition(".")
    return tag not in ASIDE and PART_NAMES.search(" " + names) is None


def article_paths(sizes: dict[str, int], brief: set[str] = frozenset()) -> set[str]:
    """Of one page's text paths (with their text's length) without those of links, the ones of its article.

    Names such as ``sidebar`` mark surroundings, but on an element that holds
    the article they tell how the page is laid out.  Inside the article, names
    such as ``social`` may tell a section's topic; they only count for the paths
    in ``brief``, whose text is short or mostly links.
    """
    clean: dict[str, list[str]] = {"article": [], "main": [], "": []}
    laid_out: dict[int, list[str]] = {}
    for path in sizes:
        elements = path.split("/")
        tags = [x.partition(".")[0] for x in elements]
        first = tags.index("article") if "article" in tags else len(tags)
        around = [x for i, x in enumerate(elements)
                  if _surrounds(x, i <= first) and (i <= first or path in brief or not _names_topic(x))]
        kind = "article" if "article" in tags else "main" if "main" in tags else ""
        if not around:
            clean[kind].append(path)
        elif kind:
            start = tags.index(kind)
            above = [x for x in elements[:start] if _surrounds(x, True)]
            if len(above) == len(around) and not any(
                    x.partition(".")[0] in ASIDE - {"form"} or GUEST_NAMES.search(" " + x.partition(".")[2]) for x in above):
                laid_out.setdefault(len(above), []).append(path)
    best = clean["article"] or clean["main"] or clean[""]
    if laid_out and not clean["article"]:
        # The article lies in the fewest such elements; cards in a real sidebar lie deeper, or are shorter than the text.
        held = laid_out[min(laid_out)]
        best = max(held, best, key=lambda x: sum(map(sizes.__getitem__, x)))
    return set(best)


def parse_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and host with the page's ``slots`` (paths), its ``texts`` (one per line) and the slot of each (``places``).

    ``digests``, ``sizes`` and ``links`` have the checksum, the length and the length of link text of each slot's text.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch.pop("html"):
                tokens, texts = page_stream(page)
                folded = fold(tokens)
                places = [0] * len(texts)
                for i, slot in enumerate(folded):
                    for k in slot:
                        places[k] = i
                joined = ["\n".join(texts[k][1] for k in slot) for slot in folded]
                rows.append((
                    [texts[slot[0]][0] for slot in folded], "\n".join(x for _, x, _ in texts), places,
                    [int.from_bytes(blake2b(x.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for x in joined],
                    [sum(len(texts[k][1]) for k in slot) for slot in folded],
                    [sum(len(texts[k][1]) for k in slot if texts[k][2]) for slot in folded]))
            parsed = pd.DataFrame(rows, columns=["slots", "texts", "places", "digests", "sizes", "links"], index=batch.index)
            yield pd.concat([batch, parsed], axis=1)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")
    return pages.mapInPandas(parse, f"{kept}, slots array<string>, texts string, places array<int>, digests array<long>, "
                                    "sizes array<long>, links array<long>")


def infer_wrappers(templates: DataFrame) -> DataFrame:
    """(host, wrapper) from the distinct ``slots`` of every host's pages, aligned in a tree of groups of about ``GROUP``."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        found = sorted(map(list, group["wrapper"]), key=lambda x: (-len(x), x))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [reduce(align, found)]})

    wrappers = templates.select("host", F.col("slots").alias("wrapper"))
    while True:
        counts = wrappers.groupBy("host").agg(F.count("*").alias("n"))
        if (counts.agg(F.max("n")).first()[0] or 0) <= 1:
            return wrappers
        dealt = wrappers.join(counts, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / GROUP)))
        wrappers = stored(dealt.groupBy("host", "part").applyInPandas(merge, "host string, wrapper array<string>"))


def article_slots(parsed: DataFrame) -> DataFrame:
    """(host, template, article): which slots of each template's pages belong to the article."""
    @F.pandas_udf("array<int>")
    def matched(wrapper: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series([match(list(w), list(s)) for w, s in zip(wrapper, slots, strict=True)], dtype=object)

    @F.pandas_udf("array<int>")
    def choose(content: pd.Series) -> pd.Series:
        out = []
        for slots in content:
            sizes, links, pages = Counter(), Counter(), {}
            for x in slots:
                sizes[x["path"]] += x["size"]
                links[x["path"]] += x["links"]
                pages[x["path"]] = max(x["pages"], pages.get(x["path"], 1))
            article = article_paths(sizes, {x for x in sizes if 2 * links[x] > sizes[x] or sizes[x] < BRIEF * pages[x]})
            out.append([x["slot"] for x in slots if x["path"] in article])
        return pd.Series(out, dtype=object)

    each = parsed.select("host", "template", F.xxhash64("digests").alias("page"),
                         F.posexplode(F.arrays_zip("slots", "digests", "sizes", "links")).alias("slot", "x"))
    # Pages of different templates differ, so their numbers add up.
    seen = stored(each.groupBy("host", "template", "slot").agg(
        F.min("x.slots").alias("path"), F.min("x.digests").alias("low"), F.max("x.digests").alias("high"),
        F.sum("x.sizes").alias("size"), F.sum("x.links").alias("links"), F.approx_count_distinct("page").alias("pages")))
    templates = stored(seen.groupBy("host", "template").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "path"))), lambda x: x["path"]).alias("slots")))
    placed = templates.join(infer_wrappers(templates), "host").select(
        "host", "template", F.posexplode(matched("wrapper", "slots")).alias("slot", "place"))
    seen = stored(seen.join(placed, ["host", "template", "slot"]))
    constant = (F.min("low") == F.max("high")) & (F.sum("pages") >= TEMPLATE_PAGES)
    content = seen.groupBy("host", "place").agg(
        (~constant & ((F.sum("links") <= MOST_LINK_TEXT * F.sum("size")) | F.min("path").rlike(PARAGRAPH))).alias("content")).where("content")
    return seen.join(content, ["host", "place"]).groupBy("host", "template").agg(
        F.collect_list(F.struct("slot", "path", "size", "links", "pages")).alias("content")).select(
        "host", "template", choose("content").alias("article"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the main ``text`` in place of html."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    parsed = stored(parse_pages(pages.select("page_id", "url", "html", host.alias("host"))).withColumn("template", F.xxhash64("slots")))
    texts = F.filter(F.split("texts", "\n"), lambda _, i: F.array_contains("article", F.get("places", i)))
    return parsed.select("page_id", "url", "host", "template", "texts", "places").join(
        article_slots(parsed), ["host", "template"], "left").select(
        "page_id", "url", F.when(F.col("article").isNull(), "").otherwise(F.array_join(texts, " ")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return extract_text(read_corpus(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
