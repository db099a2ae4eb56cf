"""Parse an HTML page into text blocks, with a hash for each element's subtree.

Boilerplate that is identifiable from the markup alone is removed here. Template content that can
only be detected by comparing a site's pages is handled by ``site_templates``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

PAGE_DDL = """
    blocks array<struct<text: string, tag: string, in_article: boolean, container: bigint>>,
    subtrees array<struct<hash: bigint, first: int, last: int>>"""

# HTML tag categories, and the class, id and role keywords that indicate boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INLINE_TAGS = set(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var
    wbr""".split()
)
_PROSE_TAGS = set(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td
    tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads adv advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply search share sidebar social sponsor sponsored subscribe""".split()
)
_QUALIFIERS = {"has", "with", "no", "tag", "category"}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_BODY, _MAIN, _ARTICLE = range(3)


@dataclass
class _Element:
    tag: str
    path: int = 0
    container: int = 0
    scope: int = _BODY
    clutter: str = ""
    linked: bool = False
    first_block: int = 0
    content: list[str] = field(default_factory=list)


def parse_page(markup: str) -> dict[str, list[tuple]]:
    """Parse HTML into the ``PAGE_DDL`` columns. A subtree spans blocks ``first`` through ``last``.

    Returns the blocks inside ``<article>``, falling back to ``<main>`` and then to the whole body.
    Unclosed and unmatched tags are tolerated, and parsing takes linear time regardless of nesting.
    """
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            parser.add_text(markup[pos : match.start()])
        (closing, tag, attributes), pos = match.groups(), match.end()
        if tag is None:
            continue
        if closing:
            parser.close(tag.lower())
        elif (tag := tag.lower()) in _RAW_TEXT_END:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END[tag].search(markup, pos).end()
            )
        else:
            parser.open(tag, attributes)
    parser.add_text(markup[pos:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._stack = [_Element("")]
        self._open = Counter()
        self._pending: list[str] = []
        self._has_link = self._has_own_words = False
        self._blocks: list[list] = [[], [], []]
        self._subtrees: list[list] = [[], [], []]

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if not parent.clutter:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self._pending.append(text)
            self._has_link |= parent.linked
            self._has_own_words |= not parent.linked and any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self.add_text(" ")
        if tag not in _INLINE_TAGS:
            self._end_block()
            self.close("p")
            for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._stack[-1].tag == end_tag:
                    self.close(end_tag)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._stack[-1]
        keywords, is_hidden = (
            _parse_attributes(attributes.lower()) if attributes else ([], False)
        )
        scope = (
            _ARTICLE if tag == "article" else max(parent.scope, _MAIN * (tag == "main"))
        )
        # Some layouts wrap the whole page in a form, or in a column named after its sidebar.
        is_content_root = scope > parent.scope and (
            tag == "main" or parent.clutter == "form"
        )
        boilerplate_tag = "" if is_content_root else parent.clutter
        if not boilerplate_tag and (
            is_hidden or _is_boilerplate(tag, keywords, parent.scope)
        ):
            boilerplate_tag = tag
        path = hash_text(f"{parent.path} {tag} {keywords}")
        container = (
            parent.container if tag in _PROSE_TAGS or tag in _INLINE_TAGS else path
        )
        in_link = tag == "a" and "href" in attributes.lower() or parent.linked
        start = len(self._blocks[scope])
        self._stack.append(
            _Element(tag, path, container, scope, boilerplate_tag, in_link, start)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        remaining = self._open.get(tag, 0) - 1
        if remaining >= 0 and tag not in _INLINE_TAGS:
            self._end_block()
        while 0 <= remaining < self._open[tag]:
            self._pop()

    def finish(self) -> dict[str, list[tuple]]:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        scope = next((s for s in (_ARTICLE, _MAIN) if self._blocks[s]), _BODY)
        return {"blocks": self._blocks[scope], "subtrees": self._subtrees[scope]}

    def _end_block(self) -> None:
        if not self._pending:
            return
        text = " ".join("".join(self._pending).split())
        only_links = self._has_link and not self._has_own_words
        self._pending, self._has_link, self._has_own_words = [], False, False
        parent = self._stack[-1]
        tag = next((tag for tag in ("h1", "p") if self._open.get(tag)), parent.tag)
        is_menu = only_links and parent.scope != _ARTICLE and tag != "h1"
        if text and not is_menu:
            blocks = self._blocks[parent.scope]
            digest = hash_text(f"{tag} {text}")
            self._subtrees[parent.scope].append((digest, len(blocks), len(blocks)))
            blocks.append((text, tag, parent.scope == _ARTICLE, parent.container))
            parent.content.append(str(digest))

    def _pop(self) -> None:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.content:
            digest = hash_text(" ".join([element.tag, *element.content]))
            self._stack[-1].content.append(str(digest))
            # Skip elements that wrap a single block, which already has its own subtree entry.
            if (
                last_block := len(self._blocks[element.scope]) - 1
            ) > element.first_block:
                self._subtrees[element.scope].append(
                    (digest, element.first_block, last_block)
                )


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    tokenized = (re.findall("[a-z]+", label) for label in labels)
    keywords = [
        word for words in tokenized if _QUALIFIERS.isdisjoint(words) for word in words
    ]
    return keywords, "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", ""))
    )


def _is_boilerplate(tag: str, keywords: list[str], scope: int) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return scope == _ARTICLE or "comment" in keywords
    if tag == "header" or keywords in (["header"], ["site", "header"]):
        return scope == _BODY
    return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(keywords)
