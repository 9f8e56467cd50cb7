"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around
them, discounted by the share of linked text.  The article is the best
container or, on pages that do not tag it, the element that also holds the
texts beside that; menus, notices, lists of links and the like are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from setlist.llm.batches import from_texts

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's text.
CHROME = frozenset("applet audio button canvas datalist head iframe map noscript object select svg template textarea video".split())
# Elements that hold page furniture, unless the page's article is in them.
FURNITURE = frozenset("aside dialog footer form menu nav search".split())
# Words in class or id that mark page furniture, unless the page's article is in it.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside those in the name of page furniture.  With any other word ("social-history",
# "notice-board") the name may be that of a part of the article, and the element's text decides.
BESIDE = frozenset(
    "all area author avatar bar block body bottom box button buttons card cards center close col column container content count "
    "entry fixed float form global group header holder icon icons id inner item items js label left link links list loop main "
    "media message meta module more nested next node outer overlay page pane panel post posts prev primary right rounded row "
    "secondary section signup site slot small sticky stories tag text thread title top unit user wp wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FIELDS = frozenset("button input select textarea".split())
DEEPEST = 256  # elements nested deeper are read as if they stood beside each other
# Marks of texts that may be longer than the article beside them.
REMARKS = frozenset("comment comments consent cookie cookies disqus gdpr related replies reply respond".split())
WRAPPED = 140  # characters of prose from which a marked element may be around an article without a tag of its own
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# An opening tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table article body div section".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|xmp|noembed|noframes)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>"
    r"|</?[a-z!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: Element | None
    skipped: bool
    at: int = -1  # place of its tag in the page
    marks: frozenset[str] = frozenset()  # what makes it look like furniture
    unsure: bool = False  # only words within longer names make it look like furniture
    closed: bool = False  # it can hold no article
    depth: int = 0
    plain: int = 0  # characters of text outside links, however short
    anchored: int = 0  # characters of text in links
    fields: int = 0
    prose: int = 0  # characters of text outside links, furniture included
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def path(self) -> Iterator[Element]:
        """The element and those around it, from the inside out."""
        node = self
        while node is not None:
            yield node
            node = node.parent

    def around(self) -> Iterator[Element]:
        return self.parent.path() if self.parent else iter(())


def _marks(tag: str, attributes: str, parent: Element) -> tuple[frozenset[str], bool]:
    """What makes an element look like page furniture: its tag, an attribute, or words of its class or id.

    Also tells whether it is only the latter, within names of other words.
    """
    found, hints = {tag} & FURNITURE, set()
    if tag == "header" and not any(e.tag in ("article", "main") for e in parent.path()):
        found.add(tag)
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            found.add(name)
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            found.add(name)
        if name == "class" and tag != "main" or name == "id" and tag not in HEADINGS | {"main"}:
            marks = MARKS if tag != "article" else {"comment", "reply"}  # readers' comments may be articles too
            for part in value.split():
                words = [w.lower() for w in _WORD.findall(part)]
                about = next((k for k, w in enumerate(words) if w in ("has", "with", "no")), len(words))  # what it holds, not what it is
                named = marks.intersection(words[:about]) - ({"widget"} if words[:1] == ["elementor"] else set())  # its name for any block
                (found if BESIDE.union(marks).issuperset(words[:about]) else hints).update(named)
    return frozenset(found | hints), not found


def _parts(elements: list[Element]) -> set[int]:
    """Places of the elements that have a mark in a longer name, but neither mostly links nor form fields."""
    return {e.at for e in elements if e.marks and e.unsure and e.anchored <= e.plain and not e.fields}


def _wrappers(elements: list[Element]) -> set[int]:
    """Places of the elements that look like furniture but are around the page's article."""
    root, titled = elements[0], set()
    for e in reversed(elements[1:]):  # children before their parents
        e.parent.plain, e.parent.anchored, e.parent.fields = e.parent.plain + e.plain, e.parent.anchored + e.anchored, e.parent.fields + e.fields
        if e.tag == "h1" or id(e) in titled:
            titled.add(id(e.parent))
        if id(e) in titled or REMARKS.isdisjoint(e.marks):
            e.parent.prose += e.prose
    cores = [e for e in elements if e.tag == "main" and not e.closed]
    if not cores:
        articles = [e for e in elements if e.tag == "article" and not e.closed and e.prose >= 0.2 * root.prose]
        cores = [e for e in articles if all(REMARKS.isdisjoint(o.marks) or id(o) in titled for o in (e, *e.around()))]
    if cores:
        core = max(cores, key=lambda e: e.prose)
        return {e.at for e in (core, *core.around()) if e.marks}
    large = [e for e in elements if e.marks and e.prose >= WRAPPED and 2 * e.prose > root.prose]
    return {e.at for e in large if e.tag not in FURNITURE - {"form"} and (id(e) in titled or REMARKS.isdisjoint(e.marks))}


def _parse(html: str, wrappers: set[int] | None = None) -> tuple[Element, list[tuple[str, Element]]]:
    """The tree of block elements and the page's texts in order, each with the element right around it.

    Furniture is left out, except for the elements at ``wrappers``.  These are
    known only after the whole page was seen, so a page that has some is read again.
    """
    root = Element("html", None, False)
    here, texts, open_text, linked, link = root, [], [], 0, 0
    elements, anchor = [root], False

    def flush() -> None:
        nonlocal linked
        text, owner = " ".join("".join(open_text).split()), here
        while owner.skipped and owner.tag not in BLOCKS and owner.parent:  # furniture within a line does not end it
            owner = owner.parent
        if text and not owner.skipped:
            texts.append((text, owner))
            for e in owner.path():
                e.chars += len(text)
                e.linked += min(linked, len(text))
        open_text.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if anchor:
            here.anchored += len(text.strip())
        else:
            here.plain += len(text.strip())
        if not anchor and not here.closed and (size := len(text.strip())) >= 25:
            here.prose += size
        if text and not here.skipped:
            text = unescape(text)
            open_text.append(text)
            linked += len(text.strip()) if link else 0

    at = 0
    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            open_text.append(" ")
        elif m["end"]:
            anchor &= tag != "a"
            link = max(0, link - (tag == "a"))
            if match := next((e for e in here.path() if e.tag == tag and e.parent), None):
                if tag in BLOCKS or here is not match:
                    flush()
                here = match.parent
            elif tag in BLOCKS:
                flush()
        else:
            anchor |= tag == "a"
            link += tag == "a" and not here.skipped
            here.fields += tag in FIELDS
            if tag in ("html", "body"):
                continue
            if tag in BLOCKS:
                flush()
                ends = CLOSES.get(tag, set()) | {"p"}
                for e in here.path():
                    if e.tag in ends and e.parent:
                        here = e.parent
                    elif e.tag in SCOPES:
                        break
            if tag not in VOID and not m["attributes"].endswith("/") or tag in BLOCKS - VOID:
                closed, (marks, unsure) = here.closed or tag in CHROME, _marks(tag, m["attributes"], here)
                chrome = here.skipped or closed or bool(marks) and m.start() not in (wrappers or ())
                if tag in BLOCKS or chrome:
                    above = here if here.depth < DEEPEST else here.parent
                    here = Element(tag, above, chrome, m.start(), marks, unsure, closed, above.depth + 1)
                    elements.append(here)
    add(html[at:])
    flush()
    if wrappers is None and (wrappers := _wrappers(elements) | _parts(elements)):
        return _parse(html, wrappers)
    return root, texts


def _around(best: Element, texts: list[tuple[str, Element]]) -> list[str]:
    """The texts in ``best`` and beside it, up to the outermost element that adds a paragraph or title, without those in lists of links."""
    levels = {id(e): n for n, e in enumerate((best, *best.around()))}
    beside, top, nearest = [], 0, len(levels)
    for text, element in texts:
        inner = element
        for holder in (element, *element.around()):
            if id(holder) in levels:
                break
            inner = holder
        level, linked = levels[id(holder)], inner is not holder and 2 * inner.linked >= inner.chars
        beside.append((text, level, linked))
        if level and not linked:
            nearest = min(nearest, level)
            if element.tag == "h1" or len(text) >= 25 and element.tag not in ("h2", "h3", "h4", "h5", "h6", "li"):
                top = max(top, level)
    top = max(top, nearest if nearest < len(levels) else 0)
    return [text for text, level, linked in beside if not level or level <= top and not linked]


def main_text(html: str) -> str:
    """The blocks of the page's article in page order, one a line; an empty string if it has none."""
    root, texts = _parse(html)
    scored: dict[int, Element] = {}
    for text, element in texts:
        if len(text) >= 25 and element.tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "li"):
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            holders = list(element.around()) if element.tag == "p" else [element, *element.around()]
            for share, holder in zip((1, 0.5, 0.25), holders, strict=False):
                holder.points += points * share
                scored[id(holder)] = holder
    value = {k: e.points * (1 - e.linked / max(e.chars, 1)) for k, e in scored.items()}
    best = max(scored.values(), key=lambda e: value[id(e)], default=root)
    if best is root:
        articles = [e for _, t in texts for e in (t, *t.around()) if e.tag in ("article", "main")]
        best = max(articles, key=lambda e: e.chars, default=root)
    best = next((e for e in reversed([best, *best.around()]) if e.tag in ("article", "main")), best)
    if best.tag not in ("article", "main"):
        return "\n".join(_around(best, texts))
    floor = max(10.0, 0.2 * value.get(id(best), 0.0))

    def belongs(element: Element) -> bool:
        path = [element, *element.around()]
        if best in path:
            return True
        if best.parent is None or best.parent not in path:
            return False
        at = path.index(best.parent)
        sibling = path[at - 1] if at else element
        dense = sibling.linked / max(sibling.chars, 1)
        plain = sibling.tag == "p" and sibling.chars > 80 and dense < 0.25
        return value.get(id(sibling), 0.0) >= floor or plain or sibling.tag in ("h1", "h2") and dense < 0.5

    kept: dict[int, bool] = {}
    return "\n".join(text for text, e in texts if (kept[id(e)] if id(e) in kept else kept.setdefault(id(e), belongs(e))))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole ``html``.

    A null or empty page, or one that is all furniture, has an empty text.
    Character references are decoded, white space within a block is one space.
    Truncated pages count as far as they go.
    """
    def extract(html: bytes | None) -> tuple[str, int]:
        text = main_text((html or b"").decode("utf-8", "replace"))
        return text, len(text)

    return from_texts(pages.selectExpr("html as text", "page_id", "url"), extract, "text string, n_chars long", ("page_id", "url"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
