"""HTML tokenizer that splits a page into tags and text runs, each labelled with its page zone."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, elements whose content is never rendered as text, tags, and declarations.
# Each may be truncated by the end of the page, so the scan never backtracks.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects very long integer strings, and eight digits already exceed every code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*(\d{8})\d*")

# Tags grouped by layout role. Any tag that is not a block is treated as inline.
TEXT_BLOCK_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
BLOCK_TAGS = TEXT_BLOCK_TAGS | set(
    "address article aside body caption center dd details dialog div dl dt fieldset footer form "
    "head header hr html li main menu nav ol section summary table tbody td th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords commonly found in the class names, ids and roles of boilerplate elements.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A name with one of these modifiers is not boilerplate itself, e.g. "has-sidebar" or "tag-social".
MODIFIER_KEYWORDS = set("category has no tag with".split())
ARTICLE_CONTAINER_NAMES = set(
    "article article-body article-content articlebody entry entry-content post post-body "
    "post-content story story-body".split()
)
MAIN_CONTAINER_NAMES = set("content main main-content".split())

# Container ranks: how strongly the markup indicates that an element holds the main text.
_UNDECLARED, _AREA, _ARTICLE = range(3)

ZONES = ("article", "inset", "unmarked", "outside", "furniture")
WORD_KINDS = ("link", "short", "medium", "long")
TAG_KINDS = ("<inline>", "<link>", *(f"<{name}>" for name in sorted(BLOCK_TAGS)))
MEDIUM_WORDS, LONG_WORDS = 8, 25


class _Element(NamedTuple):
    name: str
    rank: int = _UNDECLARED
    furniture_depth: int = 0


@dataclass(slots=True)
class Token:
    """A tag, or a run of ``n_words`` words between tags. ``zone`` and ``kind`` select its weight.

    A tag's ``text`` is a newline if the tag separates two blocks.
    """

    element: _Element
    position: int
    text: str
    kind: str
    n_words: int = 0
    zone: str = "unmarked"

    @property
    def count(self) -> int:
        """Weight multiplier: the word count for a text run, or 1 for a tag."""
        return self.n_words if self.kind in WORD_KINDS else 1


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in linear time, tolerating malformed HTML.

    The zone is ``article`` inside an article container, ``outside`` beyond the best-ranked content
    container, and ``unmarked`` where the markup gives no hint. Boilerplate such as menus and ads is
    ``furniture``, or ``inset`` within that container. Text runs are classified per block.
    """
    tokens, block = _scan(page), []
    for token in tokens:
        if token.text != "\n":
            block.append(token)
        elif block:
            _classify_block(block)
            block = []
    _classify_block(block)

    # A content container inside boilerplate (e.g. a form) still counts if no words lie outside
    # that boilerplate.
    text_elements = {token.element for token in tokens if token.n_words}
    candidates = [
        element
        for element in text_elements
        if element.rank or not element.furniture_depth
    ]
    best = max(
        candidates,
        key=lambda element: (-element.furniture_depth, element.rank),
        default=_Element(""),
    )
    for token in tokens:
        _, rank, boilerplate_depth = token.element
        if boilerplate_depth > best.furniture_depth:
            token.zone = "inset" if rank >= best.rank > _UNDECLARED else "furniture"
        elif rank < best.rank:
            token.zone = "outside"
        elif rank == _ARTICLE:
            token.zone = "article"
    return tokens


def _scan(page: str) -> list[Token]:
    tokens, stack, open_counts, offset, after_br = (
        [],
        [_Element("")],
        Counter(),
        0,
        False,
    )

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                return element

    def add_text_token(text: str) -> int:
        text = (
            html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"\1", text))
            if "&" in text
            else text
        )
        kind = "link" if open_counts["a"] else "short"
        n_words = len(text.split())
        tokens.append(Token(stack[-1], offset, text.replace("\n", " "), kind, n_words))
        return n_words

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset and add_text_token(page[offset : match.start()]):
            after_br = False
        offset = match.end()
        _, closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing_slash:
            element = close_element(name) if open_counts[name] else stack[-1]
        else:
            if name in BLOCK_TAGS and open_counts["p"]:
                close_element("p")
            if name in IMPLICITLY_CLOSED_TAGS and name == stack[-1].name:
                close_element(name)
            element = _open_element(stack[-1], name, attributes)
            if name not in VOID and not attributes.endswith(('"/', "'/", " /")):
                stack.append(element)
                open_counts[name] += 1
        if name in BLOCK_TAGS:
            tokens.append(Token(element, match.start(), "\n", f"<{name}>"))
        else:
            # A single <br> is whitespace; two in a row start a new block.
            text = "" if name != "br" else "\n" if after_br else " "
            tokens.append(Token(element, match.start(), text, "<inline>"))
        after_br = name == "br"
    add_text_token(page[offset:])
    return tokens


def _classify_block(block: list[Token]) -> None:
    n_words = sum(token.n_words for token in block)
    kind = (
        "short"
        if n_words < MEDIUM_WORDS
        else "medium" if n_words < LONG_WORDS else "long"
    )
    if 2 * sum(token.n_words for token in block if token.kind == "link") >= n_words:
        kind = "link"
    for token in block:
        if token.kind in WORD_KINDS:
            token.kind = kind
        elif kind == "link":
            token.kind = "<link>"


def _open_element(parent: _Element, name: str, attributes: str) -> _Element:
    """Build the element for an opening tag, deriving its container rank and boilerplate depth."""
    names, is_boilerplate = {name}, False
    if attributes and name not in ("html", "body"):
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        identifiers = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        names = {name, *identifiers}
        is_boilerplate = is_hidden or any(map(_is_boilerplate_name, identifiers))
    rank = (
        _ARTICLE
        if names & ARTICLE_CONTAINER_NAMES
        else _AREA if names & MAIN_CONTAINER_NAMES else _UNDECLARED
    )
    rank = max(rank, parent.rank)
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate |= (
        rank != _ARTICLE if "header" in names else name in BOILERPLATE_TAGS
    )
    return _Element(
        name, rank, 0 if name == "main" else parent.furniture_depth + is_boilerplate
    )


def _is_boilerplate_name(name: str) -> bool:
    words = re.split("[-_]", name)
    return MODIFIER_KEYWORDS.isdisjoint(words) and not BOILERPLATE_KEYWORDS.isdisjoint(
        words
    )
