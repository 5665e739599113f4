"""Splits an HTML page into blocks of text and tells which the markup counts as its article."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements whose content is no markup; it ends with their end tag only.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that never hold article text.
DROPPED_TAGS = set("nav aside footer form menu dialog head noscript template svg math select button object audio video canvas datalist map".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search alert dialog form menu menubar alertdialog".split())
#: Words of a class or id that mark menus, adverts, notices, comments and the like.
DROPPED_NAMES = set(
    "ad ads adslot advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert"
    " newsletter subscribe subscription signup popup modal overlay paywall sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager"
    " footer comment comments discussion respond disqus replies share sharing social related recommended widget toolbar login search skip".split()
)
#: Of these, what an article element can be without being the page's article: a comment, a teaser, an advert.
OTHER_ARTICLES = set(
    "ad ads adslot advert adverts advertisement sponsor sponsored promo promotion comment comments discussion respond disqus replies"
    " related recommended widget".split()
)
#: Words that may stand beside one of the names in a class or id that is a name as a whole, as in "share-buttons" or "comments-section".
#: Inside an article only whole names count, as ids of its headings and sections are often made from their text ("social-history").
PART_NAMES = set(
    "area bar block body box button buttons container content count form group icons inner item items label link links list outer panel post posts"
    " row section slot title top bottom unit wrap wrapper".split()
)
ARTICLE_NAMES = set("article articlebody post entry story".split())


class Block(NamedTuple):
    #: 3 in an article element, 2 in a main element, 1 in one whose class or id says article, else 0.
    mark: int
    #: In a menu, advert, comment and so on.
    dropped: bool
    text: str


class _Scope:
    """An open element that changes a mark or drops text."""

    __slots__ = ("tag", "depth", "mark", "dropped", "named", "parts")

    def __init__(self, tag: str, mark: int, dropped: bool, named: tuple[int, ...], parts: tuple[int, ...]) -> None:
        #: ``depth`` counts the nesting of the same tag; ``named`` and ``parts`` number the open elements that a name drops and that are marked.
        self.tag, self.depth, self.mark, self.dropped, self.named, self.parts = tag, 1, mark, dropped, named, parts


class _Part(NamedTuple):
    """A marked element that a name drops, its own or that of an element around it."""

    wrappers: tuple[int, ...]
    #: It can be the page's article if what is left without it has this mark at most; -1 is nothing left.
    beats: int


def _judge(tag: str, attributes: str, in_article: bool) -> tuple[int, bool, bool, bool]:
    """Mark, whether tag, role or style drop the element, whether its class or id does, and whether as another article."""
    named = other = False
    mark, dropped = {"article": 3, "main": 2}.get(tag, 0), tag in DROPPED_TAGS or tag == "header" and not in_article
    if "=" in attributes or "hidden" in attributes:
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        words = lambda text: set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower()))
        given = f"{found.get('class', '')} {found.get('id', '') if not in_article or tag not in HEADINGS else ''}"
        names = words(given)
        if in_article:
            whole = [name for name in map(words, given.split()) if name & DROPPED_NAMES and name <= DROPPED_NAMES | PART_NAMES]
            names -= DROPPED_NAMES - set().union(*whole)
        role = found.get("role", "").lower()
        hidden = found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes)
        if tag not in ("html", "body"):
            dropped |= role in DROPPED_ROLES or bool(hidden)
            # On an article or main element, words like "no-sidebar" tell of the layout around it.
            other = bool(names & OTHER_ARTICLES)
            named = other or not mark and role != "main" and (bool(names & DROPPED_NAMES) or "header" in names and not in_article)
        if role == "main":
            mark = max(mark, 2)
        if names & ARTICLE_NAMES or found.get("itemprop") == "articleBody":
            mark = max(mark, 1)
    return mark, dropped, named, other


def _lift(found: list[Block], where: list[_Scope], hidden: dict[int, _Part]) -> list[Block]:
    """Take back what names drop, where that is the page's article or holds it.

    ``where`` has the scope of each block. The longest part wins if it is longer than all that is left without it, so
    comments and teasers stay dropped. Names keep their force beside the part and inside it.
    """
    level = max((b.mark for b in found if not b.dropped), default=-1)
    length = {number: 0 for number, part in hidden.items() if level <= part.beats}
    for block, scope in zip(found, where):
        for number in scope.parts:
            if number in length and not scope.dropped and scope.named == hidden[number].wrappers:
                length[number] += len(block.text)
    best = max(length, key=length.get, default=None)
    if best is None or length[best] <= sum(len(b.text) for b in found if b.mark == level and not b.dropped):
        return found
    lifted = set(hidden[best].wrappers)
    return [b._replace(dropped=s.dropped or not lifted.issuperset(s.named)) for b, s in zip(found, where)]


def blocks(html: str) -> list[Block]:
    """All blocks with text, in page order. References are decoded, white space is one space."""
    found: list[Block] = []
    where: list[_Scope] = []
    parts: list[str] = []
    page = _Scope("", 0, False, (), ())
    scopes: list[_Scope] = []
    scope, at = page, 0
    hidden: dict[int, _Part] = {}

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append(Block(scope.mark, scope.dropped or bool(scope.named), text))
            where.append(scope)

    tags = _TAG.finditer(html)
    for m in tags:
        if m.start() < at:
            continue
        if m.start() > at:
            text = html[at : m.start()]
            parts.append(unescape(text) if "&" in text else text)
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if m[1]:
            for i in range(len(scopes) - 1, -1, -1):
                if scopes[i].tag == tag:
                    scopes[i].depth -= 1
                    if scopes[i].depth == 0:
                        flush()
                        del scopes[i:]
                        scope = scopes[-1] if scopes else page
                    break
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or m[3].endswith("/") and tag not in BLOCKS:
            continue
        mark, dropped, named, other = _judge(tag, m[3], scope.mark == 3)
        if mark > scope.mark or (dropped or named) and not scope.dropped:
            flush()
            # Elements are numbered by position; those named as another article have negative numbers.
            around = (*scope.named, ~m.start() if other else m.start()) if named else scope.named
            inside = scope.parts
            if mark > scope.mark and around:
                # What only a class or id marks is weak evidence.
                beats = -1 if mark == 1 else mark - 1 if min(around) < 0 else 3
                hidden[m.start()], inside = _Part(around, beats), (*inside, m.start())
            scope = _Scope(tag, max(mark, scope.mark), dropped or scope.dropped, around, inside)
            scopes.append(scope)
        else:
            for outer in reversed(scopes):
                if outer.tag == tag:
                    outer.depth += tag != "p"
                    break
    rest = html[at:]
    parts.append(unescape(rest) if "&" in rest else rest)
    flush()
    return _lift(found, where, hidden) if hidden else found


def article(found: list[Block]) -> list[str] | None:
    """The blocks of the best-marked part, or None if the markup names no article."""
    best = max((b.mark for b in found if not b.dropped), default=0)
    return [b.text for b in found if b.mark == best and not b.dropped] if best else None
