"""The main text of web pages, found through the template that pages of a host share.

A page is read as a stream of block tags and texts. Streams of one host are
aligned one after the other into a wrapper, a regular expression without
alternatives: tags that only some pages have become optional, tags that come
back close a repeated group, and texts that differ become slots. A wrapper holds
every kind of block once per level, so its size depends on the template and not
on the number of pages, and wrappers can be merged in any grouping.

Texts that stay the same under different articles belong to the template; the
wrapper also tells which block holds most of the text where no tag says so.
"""

from __future__ import annotations

import html
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.llm.texts import map_rows

# Elements whose content is never running text.
SILENT = frozenset(
    "script style noscript template textarea title svg iframe object select button canvas audio video math".split()
)
# A tag with its slash, name and attributes, else a comment or declaration; a page may end within any of them.
TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)(?:>|\Z)|!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z))""",
    re.S,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody"
    " td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# An element that ends when one of its own kind begins, up to what may hold another.
SIBLINGS = {
    **dict.fromkeys(["li"], {"ul", "ol", "menu", "dir"}),
    **dict.fromkeys(["dd", "dt"], {"dl"}),
    **dict.fromkeys(["td", "th", "tr", "tbody", "thead", "tfoot"], {"table"}),
}
AROUND = frozenset(["nav", "footer", "aside", "form", "dialog", "menu", "search", "head"])
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent"
    " disclaimer discussion disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo"
    " promoted promotion related replies reply share sharing sidebar social sponsor sponsored subscribe subscription"
    " toolbar widget".split()
)
HEADER_NAMES = frozenset(["header", "masthead", "topbar"])
MAIN = frozenset(["article", "main"])
MAIN_NAMES = frozenset(["articlebody", "article", "main"])
NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
# Blocks nested deeper count as lying at this depth.
DEEPEST = 60
# Different articles that must agree on a text before it counts as the template's.
EVIDENCE = 3


@dataclass(frozen=True, eq=False)
class Kind:
    """What a block's tag and attributes say: its name in wrappers, and its role."""

    name: str
    tag: str
    around: bool = False
    header: bool = False
    main: bool = False


@lru_cache(maxsize=50_000)
def kind_of(tag: str, attributes: str) -> Kind:
    values = [(a.lower(), v.strip("\"'")) for a, v in NAMED.findall(attributes)]
    # Long numbers name one page's block, not a kind of block.
    labels = [label for a, v in values for label in v.split() if not re.search(r"\d{3}", label)]
    # "with-sidebar" or "no-comments" tell of the page and not of the block.
    telling = [l for l in labels if not re.match(r"(?:has|is|no|with|without)[-_]", l, re.I)]
    words = {w for l in telling for w in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", l).lower().replace("_", "-").split("-")}
    whole = {l.lower() for l in telling}
    outer = tag in ("html", "body") or tag in MAIN
    return Kind(
        ".".join([tag, *sorted(set(labels))]),
        tag,
        around=not outer and (tag in AROUND or bool(words & AROUND_NAMES)) or bool(HIDDEN.search(attributes)),
        header=not outer and (tag == "header" or bool(words & HEADER_NAMES)),
        main=tag in MAIN or bool(whole & MAIN_NAMES),
    )


@dataclass
class Block:
    """A text between block tags, with the blocks it lies in from the outside in."""

    path: tuple[Kind, ...]
    text: str
    linked: int


def blocks_of(page: str) -> Iterator[Block]:
    """The texts of a page in order; unclosed and stray tags are mended as browsers do."""
    path: list[Kind] = []
    parts: list[str] = []
    linked, link_from, at = 0, None, 0

    def size() -> int:
        return sum(map(len, parts))

    def text_so_far() -> Iterator[Block]:
        nonlocal linked, link_from
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(tuple(path[:DEEPEST]), text, linked + (size() - link_from if link_from is not None else 0))
        parts.clear()
        linked, link_from = 0, None if link_from is None else 0

    while token := TOKEN.search(page, at):
        start, stop = token.span()
        if start > at:
            parts.append(page[at:start])
        at = stop
        slash, tag, attributes = token.groups()
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(slash)
        if tag in SILENT:
            if not closing and not (tag in ("svg", "math") and attributes.endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            if link_from is not None:
                linked += size() - link_from
            link_from = None if closing else size()
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from text_so_far()
            if closing:
                depth = next((d for d in range(len(path) - 1, -1, -1) if path[d].tag == tag), None)
                if depth is not None:
                    del path[depth:]
                continue
            if path and path[-1].tag == "p":
                path.pop()
            if tag in SIBLINGS:
                same = {"td", "th"} if tag in ("td", "th") else {"dd", "dt"} if tag in ("dd", "dt") else {tag}
                for depth in range(len(path) - 1, -1, -1):
                    if path[depth].tag in same:
                        del path[depth:]
                        break
                    if path[depth].tag in SIBLINGS[tag]:
                        break
            if tag != "hr":
                path.append(kind_of(tag, attributes))
    if at < len(page):
        parts.append(page[at:])
    yield from text_so_far()


@dataclass
class Slot:
    """The texts found in one place: the one text, if all are equal, and the articles it stood by."""

    text: int | None
    beside: frozenset[int]
    chars: int
    linked: int

    def join(self, other: Slot) -> Slot:
        return Slot(
            self.text if self.text == other.text else None,
            frozenset(sorted(self.beside | other.beside)[:EVIDENCE]),
            self.chars + other.chars,
            self.linked + other.linked,
        )

    @property
    def fixed(self) -> bool:
        return self.text is not None and len(self.beside) >= EVIDENCE


@dataclass
class Wrapper:
    """One level of a wrapper: its own text slot and the kinds of blocks in it, in order.

    ``groups`` are stretches of ``inner`` that repeat, by the names at their ends.
    """

    slot: Slot | None = None
    inner: dict[str, Wrapper] = field(default_factory=dict)
    optional: set[str] = field(default_factory=set)
    groups: list[tuple[str, str]] = field(default_factory=list)

    def repeat(self, a: str, b: str) -> None:
        """Let the stretch between two kinds repeat, joined with groups that it meets."""
        place = {name: k for k, name in enumerate(self.inner)}
        low, high = sorted((place[a], place[b]))
        apart = []
        for first, last in self.groups:
            if place[last] < low or place[first] > high:
                apart.append((first, last))
            else:
                low, high = min(low, place[first]), max(high, place[last])
        names = list(self.inner)
        self.groups = sorted([*apart, (names[low], names[high])], key=lambda g: place[g[0]])

    def align(self, other: Wrapper) -> Wrapper:
        """The wrapper that fits whatever one of the two fits."""
        merged = Wrapper(self.slot.join(other.slot) if self.slot and other.slot else self.slot or other.slot)
        merged.optional = self.optional | other.optional | (self.inner.keys() ^ other.inner.keys())
        # Kinds that only the other has follow the one they follow there.
        names, at = list(self.inner), 0
        for name in other.inner:
            if name in self.inner:
                at = names.index(name) + 1
            else:
                names.insert(at, name)
                at += 1
        for name in names:
            a, b = self.inner.get(name), other.inner.get(name)
            merged.inner[name] = a.align(b) if a and b else a or b
        for a, b in self.groups + other.groups:
            merged.repeat(a, b)
        # Kinds that change places can only be told by a group that repeats.
        common = [names.index(name) for name in other.inner if name in self.inner]
        for a, b in zip(common, common[1:]):
            if b < a:
                merged.repeat(names[b], names[a])
        return merged

    def __str__(self) -> str:
        starts, stops = {a for a, _ in self.groups}, {b for _, b in self.groups}
        text = "" if not self.slot else "#same" if self.slot.fixed else "#text"
        for name, inner in self.inner.items():
            text += "(" * (name in starts) + f"<{name}>{inner}</>" + "?" * (name in self.optional) + ")+" * (name in stops)
        return text


def wrapper_of(blocks: list[Block]) -> Wrapper:
    """The wrapper that fits one page."""
    article = frozenset([crc32(max((b.text for b in blocks), key=len, default="").encode())])
    slots: dict[tuple[Kind, ...], Slot] = {}
    places: list[tuple[Kind, ...]] = []
    again = set()
    for block in blocks:
        slot = slots.get(block.path)
        if slot is None:
            slots[block.path] = Slot(crc32(block.text.encode()), article, len(block.text), block.linked)
        else:
            if slot.text is not None and slot.text != crc32(block.text.encode()):
                slot.text = None
            slot.chars += len(block.text)
            slot.linked += block.linked
        if places and places[-1] == block.path:
            again.add(block.path)
        else:
            places.append(block.path)
    root, before = Wrapper(), ()
    last: dict[int, str] = {}
    for path in places:
        level, shared = root, True
        for depth, kind in enumerate(path):
            shared = shared and depth < len(before) and before[depth] is kind and depth + 1 < len(path)
            if kind.name not in level.inner:
                level.inner[kind.name] = Wrapper()
            elif not shared:
                level.repeat(kind.name, last[id(level)])
            if depth + 1 == len(path) and path in again:
                level.repeat(kind.name, kind.name)
            last[id(level)] = kind.name
            level = level.inner[kind.name]
        if path in slots:
            slot = slots.pop(path)
            level.slot = level.slot.join(slot) if level.slot else slot
        before = path
    return root


def host_of(url: str | None) -> str:
    found = re.match(r"[^:]*://([^/?#]*)", url or "")
    return found[1].lower() if found else ""


def infer_wrappers(pages: DataFrame, parts: int = 64) -> DataFrame:
    """``host`` and ``wrapper`` (pickled) of every host, from all of its pages.

    Each task aligns its pages first, so a host sends one wrapper per task, and
    those of a host with many are merged in ``parts`` groups before the last step.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for url, page in zip(batch["url"].to_pylist(), batch["html"]):
                found, host = wrapper_of(list(blocks_of(page.as_py() or ""))), host_of(url)
                held[host] = held[host].align(found) if host in held else found
                if len(held) >= 2000:
                    yield packed(held)
                    held = {}
        yield packed(held)

    def packed(held: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.string()), pa.array([pickle.dumps(w) for w in held.values()], pa.binary())],
            names=["host", "wrapper"],
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by host, so one wrapper is held at a time."""
        host, wrapper = None, None
        for batch in batches:
            for name, data in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
                found = pickle.loads(data)
                if name != host and host is not None:
                    yield packed({host: wrapper})
                host, wrapper = name, wrapper.align(found) if name == host else found
        if host is not None:
            yield packed({host: wrapper})

    found = pages.select("url", "html").mapInArrow(learn, "host string, wrapper binary")
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(parts))], ["host"]):
        found = found.repartition(*keys).sortWithinPartitions("host").mapInArrow(merge, "host string, wrapper binary")
    return found


class Extractor:
    """Picks the article's blocks on pages of one host."""

    def __init__(self, wrapper: Wrapper):
        self.fixed: set[tuple[str, ...]] = set()
        self.text: dict[tuple[str, ...], int] = {}
        self.learn(wrapper, ())
        self.body: tuple[str, ...] = ()
        # The innermost block that holds most of the text.
        while inner := [p for p in self.text if len(p) == len(self.body) + 1 and p[: len(self.body)] == self.body]:
            best = max(inner, key=self.text.__getitem__)
            if 10 * self.text[best] < 6 * self.text[self.body] or best[-1].split(".")[0] in ("p", "li", "td", "tr", "tbody"):
                break
            self.body = best

    def learn(self, level: Wrapper, path: tuple[str, ...]) -> int:
        chars = 0
        if level.slot:
            if level.slot.fixed:
                self.fixed.add(path)
            elif 2 * level.slot.linked < level.slot.chars:
                chars = level.slot.chars
        chars += sum(self.learn(inner, (*path, name)) for name, inner in level.inner.items())
        self.text[path] = chars
        return chars

    def article(self, blocks: list[Block]) -> str:
        kept = []
        for block in blocks:
            names = tuple(kind.name for kind in block.path)
            heading = bool(block.path) and block.path[-1].tag in HEADINGS
            inside = next((d for d, kind in enumerate(block.path) if kind.main), None)
            if any(kind.around for kind in block.path) or names in self.fixed:
                continue
            if any(kind.header for kind in block.path) and not (heading and inside is not None):
                continue
            if 2 * block.linked > len(block.text) and inside is None:
                continue
            kept.append((block, names, heading, inside is not None))
        if any(inside for *_, inside in kept):
            return "\n".join(block.text for block, *_, inside in kept if inside)
        within = [k for k in kept if k[1][: len(self.body)] == self.body]
        chosen = [k for k in kept if k[2] or k in within] if within else kept
        return "\n".join(block.text for block, *_ in chosen)


@lru_cache(maxsize=500)
def extractor_of(wrapper: bytes) -> Extractor:
    return Extractor(pickle.loads(wrapper))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of every page without what surrounds it.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends. Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are told by tags, names and
    links, and by being the same under different articles of a host.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    read. Null and empty pages give an empty text, repeated rows a text each,
    and pages without a host share one wrapper.
    """
    wrappers = stored(infer_wrappers(pages), "wrappers")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1)), F.lit(""))
    joined = pages.select("page_id", "url", "html", host.alias("host")).join(wrappers, "host", "left")

    def work(columns: list) -> pa.RecordBatch:
        texts = []
        for page, wrapper in zip(columns[2], columns[3]):
            page, wrapper = page.as_py(), wrapper.as_py()
            texts.append(extractor_of(wrapper or pickle.dumps(Wrapper())).article(list(blocks_of(page))) if page else "")
        return pa.RecordBatch.from_arrays([*columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return map_rows(joined.select("page_id", "url", "html", "wrapper"), work, f"page_id {kind}, url string, text string")
