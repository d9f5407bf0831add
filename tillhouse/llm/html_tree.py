"""Parse HTML into a tree of blocks, tolerating malformed markup as browsers do.

Inline markup is flattened into the text of its block, so an unclosed `<b>` has no effect.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"

# Elements nested deeper than this become siblings; their text is preserved.
MAX_DEPTH = 100

# The HTML elements that start a new block of text.
_BLOCKS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate rather than article content.
_ASIDE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|textarea|template|noscript|iframe|svg)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node (tag `TEXT`) with `link_chars` characters of link text."""

    tag: str
    name: str = ""
    is_aside: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def walk(self, with_asides: bool = True) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if with_asides or not node.is_aside:
                yield node
                stack.extend(reversed(node.children))


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    builder.end_text()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("body")]
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if text:
            self._parts.append(unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)))
            self._link_chars += self._in_link * len(self._parts[-1].strip())

    def end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.path[-1].children.append(Node(TEXT, text=text, link_chars=link_chars))
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in _VOID or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        name, is_aside = _parse_attributes(attributes)
        # An inline element gets a node only if it is an aside, or nested in one with the same tag.
        if tag in _BLOCKS or is_aside or tag == self.path[-1].tag:
            self.end_text()
            if tag in _BLOCKS:
                self._close("p")
            while self.path[-1].tag in _IMPLIED_ENDS.get(tag, ()):
                self.path.pop()
            del self.path[MAX_DEPTH:]
            node = Node(tag, name, is_aside or tag in _ASIDE_TAGS)
            self.path[-1].children.append(node)
            self.path.append(node)

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCKS:
            self._in_link = False
        if tag == "p":
            self.end_text()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag == tag:
                self.end_text()
                del self.path[depth:]
                return


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class or id, and whether it is hidden or marked as boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [values.get(attribute, "") for attribute in ("class", "id", "role")]
    words = map(str.lower, re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", " ".join(names)))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return names[0] or names[1], is_hidden or not _ASIDE_WORDS.isdisjoint(words)
