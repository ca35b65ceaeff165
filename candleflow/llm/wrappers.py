"""Main text of web pages by wrappers: patterns that the pages of one host have in common."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleflow.sources.tables import read_table

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b(?:[^>"']|"[^"]*"|'[^']*'|["'])*+>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)
    | (?P<text>[^<]++|<)""",
    re.S | re.I | re.X,
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements around the whole page, those without content, and those that don't start a block of text.
WHOLE = frozenset(("html", "body", "main"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph or list item of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Elements, and names in their class, id or role, that never hold the article's own text.
APART = frozenset("nav footer aside form button select dialog menu head".split())
APART_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
#: What may follow such a name: "comment-list". What before it makes it a remark on the page: "has-sidebar".
BOXES = frozenset("area articles bar block body box button buttons card container content form group inner item items links list panel posts section slot stories unit wrap wrapper".split())
REMARKS = frozenset("has is no not with without".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
#: Levels of nesting that patterns tell apart; deeper elements count as lying on the last one.
DEPTH = 40
#: Different pages that must agree on a text before it counts as part of the template.
AGREE = 3
#: Page hashes kept with each piece of a wrapper: the smallest, so that pieces keep those of the same pages.
MARKS = 8
#: Of several articles on a page, those with under this share of the longest one's text and without a sentence are teasers.
TEASER = 0.25
_SENTENCE = re.compile(r"[.!?…][\"'”’)\]]*$")


class Block(NamedTuple):
    """A block of text with the labels of the outer ``DEPTH`` elements around it.

    A label is the element's name with its class, id and role words. ``apart``
    tells that any element around the block, however deep, is never the
    article's. ``article`` is the number of the outermost <article> around it,
    0 in a <main> alone and None outside both. ``linked`` tells that all of the
    text is in links.
    """

    labels: tuple[str, ...]
    text: str
    apart: bool
    article: int | None
    linked: bool


def _names_apart(names: Iterable[str]) -> bool:
    """Whether a class, id or role says that an element is apart: "ad", "site-footer", "comment-list"."""
    for name in names:
        words = re.findall("[a-z]+", name)
        if words and words[0] not in REMARKS and (words[-1] in APART_MARKS or words[0] in APART_MARKS and words[-1] in BOXES):
            return True
    return False


def leaves(page: str | None) -> Iterator[Block]:
    """The blocks of text in page order."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    shut = number = links = free = 0
    around = dict.fromkeys(ARTICLE, 0)

    def block() -> Iterator[Block]:
        nonlocal free
        linked, free = not free, 0
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            article = number if around["article"] else 0 if around["main"] else None
            yield Block(tuple(label for _, label in stack[:DEPTH]), text, shut > 0, article, linked)

    for token in _TOKEN.finditer(page or ""):
        if token["text"]:
            parts.append(token["text"])
            free += not links and not token["text"].isspace()
            continue
        name = (token["name"] or "").lower()
        if name == "a":
            links = not token["end"]
        if not name or name in INLINE and not _MARK.search(token["attributes"]) and not token["end"]:
            continue
        if name in INLINE and token["end"] and not any(x == name for x, _ in stack[-3:]):
            continue
        if name not in INLINE:
            yield from block()
        if name in EMPTY:
            continue
        if token["end"] or name in CLOSES_ITSELF and stack and stack[-1][0] == name:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    gone = stack[at:]
                    if any(label[0] == "!" for _, label in gone):
                        yield from block()
                    shut -= sum(label[0] == "!" for _, label in gone)
                    for x, _ in gone:
                        if x in around:
                            around[x] -= 1
                    del stack[at:]
                    break
            if token["end"]:
                continue
        names = [x for found in _MARK.findall(token["attributes"]) for x in "".join(found).lower().split()]
        named = name not in WHOLE and _names_apart(names)
        if name in INLINE and not named:
            continue
        apart = name in APART or named or name == "header" and not any(around.values())
        if name in around and not apart and not number and not around["main"]:
            # The first article shows that what lies around it isn't apart, whatever its names say.
            for at, (x, label) in enumerate(stack):
                if label[0] == "!" and x not in APART and x != "header":
                    stack[at], shut = (x, label[1:]), shut - 1
        if apart:
            yield from block()
            shut += 1
        if name in around:
            number += name == "article" and not around[name]
            around[name] += 1
        marks = sorted({w for x in names for w in re.findall("[a-z]+", x)})
        stack.append((name, "!" * apart + ".".join([name, *marks])))
    yield from block()


@dataclass
class Part:
    """A piece of a wrapper: an element, or a slot for text.

    ``text`` is what every page has in the slot, or None once pages differ.
    ``pages`` are the smallest hashes of the pages that have the piece, so
    copies of a page count once.
    """

    label: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    text: str | None = None
    pages: list[int] = field(default_factory=list)
    chars: int = 0

    def plain(self) -> list:
        return [self.label, [x.plain() for x in self.parts], self.optional, self.repeated, self.text, self.pages, self.chars]

    @classmethod
    def of(cls, plain: list) -> Part:
        return cls(plain[0], [cls.of(x) for x in plain[1]], *plain[2:])


def merge(a: Part, b: Part) -> Part:
    """One pattern for two elements of the same label."""
    text = a.text if a.text == b.text else None
    pages = a.pages if a.pages == b.pages else sorted({*a.pages, *b.pages})[:MARKS]
    return Part(a.label, align(a.parts, b.parts), a.optional or b.optional, a.repeated or b.repeated, text, pages, a.chars + b.chars)


def fold(parts: list[Part]) -> list[Part]:
    """Turn neighbours of the same label into one repeated part."""
    out: list[Part] = []
    for part in parts:
        if out and out[-1].label == part.label:
            out[-1] = merge(out[-1], part)
            out[-1].repeated = True
        else:
            out.append(part)
    return out


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """Match two sequences in order; what only one of them has becomes optional."""
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i].label == b[j].label
            longest[i][j] = 1 + longest[i + 1][j + 1] if same else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].label == b[j].label:
            out.append(merge(a[i], b[j]))
            i, j = i + 1, j + 1
        else:
            first = j == len(b) or i < len(a) and longest[i + 1][j] >= longest[i][j + 1]
            part = a[i] if first else b[j]
            i, j = i + first, j + (not first)
            part.optional = True
            out.append(part)
    return fold(out)


def pattern(page: str | None) -> Part:
    """A page as a pattern of its own, repeats folded."""
    pages = [xxhash.xxh32_intdigest((page or "").encode("utf-8", "replace"))]
    root = Part("", pages=pages)
    open_parts: list[Part] = [root]
    path: tuple[str, ...] = ()
    for labels, text, apart, *_ in leaves(page):
        if apart:
            continue
        shared = next((k for k, (x, y) in enumerate(zip(path, labels)) if x != y), min(len(path), len(labels)))
        while len(open_parts) > shared + 1:
            done = open_parts.pop()
            done.parts = fold(done.parts)
        for label in labels[shared:]:
            open_parts[-1].parts.append(Part(label))
            open_parts.append(open_parts[-1].parts[-1])
        open_parts[-1].parts.append(Part("#", text=text, pages=pages, chars=len(text)))
        path = labels
    while open_parts:
        done = open_parts.pop()
        done.parts = fold(done.parts)
    return root


def infer(patterns: Iterable[Part]) -> Part | None:
    """Align patterns one after the other into the wrapper that fits them all."""
    wrapper = None
    for one in patterns:
        wrapper = one if wrapper is None else merge(wrapper, one)
    return wrapper


def template_of(wrapper: Part) -> tuple[list[str], list[str]]:
    """The path to a host's main text, and the texts in it that never change.

    The path leads down to the last element that has over half of the changing
    text, or to an article on the way there. In an article, only what most of
    the host's pages have is template text, and headings never are: articles of
    a kind share them.
    """

    def slots(part: Part, article: bool, heading: bool = False) -> Iterator[tuple[Part, bool]]:
        """The part's slots for text, and whether each belongs to the template."""
        name = part.label.split(".")[0]
        article, heading = article or name in ARTICLE, heading or name in HEADINGS
        if part.label == "#":
            agree = part.text is not None and len(part.pages) >= AGREE and not (article and heading)
            yield part, agree and (not article or 2 * len({*part.pages} & {*wrapper.pages}) > len(wrapper.pages))
        for x in part.parts:
            yield from slots(x, article, heading)

    def varying(part: Part, article: bool = False) -> int:
        return sum(slot.chars for slot, fixed in slots(part, article) if not fixed)

    path, part, total = [], wrapper, varying(wrapper)
    if not total:
        return [], []
    while heavy := next((x for x in part.parts if x.label != "#" and x.label.split(".")[0] not in CLOSES_ITSELF and 2 * varying(x) > total), None):
        part = heavy
        path.append(part.label)
        if part.label.split(".")[0] in ARTICLE:
            break
    return path, sorted({slot.text for slot, fixed in slots(part, False) if fixed})


def main_text(page: str | None, path: list[str], fixed: Iterable[str] = ()) -> str:
    """A page's main text: what lies on the host's path, without template texts.

    If there are articles in it, the rest goes, and so do the teasers beside a
    longer article: short ones without a sentence outside links. A page without
    the path is taken whole.
    """
    fixed = set(fixed)
    found = [x for x in leaves(page) if not x.apart]
    inside = [x for x in found if list(x.labels[: len(path)]) == path] or found
    own = [x for x in inside if x.text not in fixed]
    sizes: dict[int, int] = {}
    for x in own:
        if x.article is not None:
            sizes[x.article] = sizes.get(x.article, 0) + len(x.text)
    longest = max((size for article, size in sizes.items() if article), default=0)
    told = {x.article for x in own if not x.linked and _SENTENCE.search(x.text)}
    kept = {article for article, size in sizes.items() if article == 0 or article in told or size >= TEASER * longest}
    return " ".join(x.text for x in own if not sizes or x.article in kept)


@F.pandas_udf(T.StringType())
def _merge_all(groups: pd.Series) -> pd.Series:
    return groups.map(lambda some: some[0] if len(some) == 1 else json.dumps(infer(Part.of(json.loads(x)) for x in sorted(some)).plain()))


def learn_wrappers(pages: DataFrame, spread: int = 64) -> DataFrame:
    """``host, wrapper`` for every host, inferred from all its pages.

    Each batch of pages folds into one pattern per host before anything is
    shuffled, and a host's patterns merge step by step, ``spread`` or so at a
    time, so a host with a third of all pages is no burden to one task.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Part] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                new = pattern(page.as_py())
                found[host] = merge(found[host], new) if host in found else new
            rows = [(host, json.dumps(x.plain())) for host, x in found.items()]
            yield pa.record_batch([pa.array([x[k] for x in rows], pa.string()) for k in (0, 1)], ["host", "wrapper"])

    found = pages.select("host", "html").mapInArrow(local, "host string, wrapper string")
    for groups in (spread**2, spread, 1):
        some = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)).alias("part"))
        found = some.agg(F.collect_list("wrapper").alias("wrappers")).select("host", _merge_all("wrappers").alias("wrapper"))
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    The text is the article without menus, site headers, footers, sidebars,
    notices, adverts, forms, scripts and reader comments: character references
    decoded, white space in a block turned into one space, blocks joined by
    one. Null and empty pages give an empty text; pages without a readable URL
    form one host; repeated pages give equal rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    wrappers = learn_wrappers(pages).withColumnRenamed("host", "of_host")

    @F.pandas_udf(T.StringType())
    def read(htmls: pd.Series, wrappers: pd.Series) -> pd.Series:
        known: dict[str, tuple] = {}
        out = []
        for page, wrapper in zip(htmls, wrappers):
            if wrapper not in known:
                known[wrapper] = template_of(Part.of(json.loads(wrapper)))
            out.append(main_text(page, *known[wrapper]))
        return type(htmls)(out, dtype=object)

    joined = pages.join(wrappers, F.col("host") == F.col("of_host"))
    return joined.select("page_id", "url", read("html", "wrapper").alias("text")).select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
