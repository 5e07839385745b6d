"""Extract leaf text blocks and their language-independent features from an HTML page.

A leaf block is the text between two block-level tags. The parser tolerates malformed markup:
missing end tags are implied, and unmatched ones are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML element categories: void elements, block-level elements, and those whose content is ignored.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
IGNORED_TAGS = {"template", "svg", "select", "button"}
# Matches comments, raw text elements, tags and declarations. As in a browser, an unterminated
# construct extends to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])"
    r".*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id or role keywords that commonly identify a page section.
SECTION_KEYWORDS = {
    "article": "article main content post entry story text prose",
    "menu": "nav navbar navigation menu breadcrumb pagination pager toolbar topbar tag",
    "header": "header masthead logo",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending",
    "notice": "dialog notice cookie consent gdpr alert popup modal overlay disclaimer",
    "advert": "ad advert advertisement advertising banner promo sponsor sponsored",
    "form": "form search login signup subscribe newsletter share sharing social",
    "comment": "comment reply replies respond discussion",
}
SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
SENTENCE_ENDS = tuple('.!?…。！？"”')
MAX_INHERITED = 64
# Down-weights text in non-article sections when selecting the highest-weight element.
ASIDE_WEIGHT = 0.1


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    # Propagated to descendants: ancestor tag and section features, and the innermost section.
    inherited: frozenset[str]
    part: str
    names: list[str]
    unread: bool
    # Non-link character count of its own and its descendants' blocks, weighted by depth.
    weight: float = 0.0
    in_heaviest: bool = False
    has_title: bool = False


@dataclass(slots=True)
class _Block:
    text: str
    link_share: float
    element: _Element


def extract_leaf_blocks(html: str) -> tuple[list[str], list[list[str]]]:
    """Return the whitespace-normalised text and features of each leaf block in document order."""
    parser = _BlockParser(html)
    for block in parser.blocks:
        element, weight = block.element, len(block.text) * (1 - block.link_share)
        weight *= ASIDE_WEIGHT if "set_aside" in element.inherited else 1
        for depth_factor in (0.5, 1.0, 0.3):
            element.weight += weight * depth_factor
            element.has_title |= block.element.tag == "h1" and depth_factor >= 0.5
            if not (element := element.parent):
                break
    main_element = max(parser.elements, key=lambda element: element.weight)
    for element in parser.elements:
        element.in_heaviest = (
            element is main_element or (element.parent or element).in_heaviest
        )
    features = [
        _extract_features(block, main_element.part == "article")
        for block in parser.blocks
    ]
    return [block.text for block in parser.blocks], features


def _extract_features(block: _Block, main_is_article: bool) -> list[str]:
    element, text = block.element, block.text
    parent = element.parent or element
    in_article = "within=article" in element.inherited
    length_bucket = min(len(text).bit_length(), 10)
    link_bucket = round(block.link_share * 3)
    content_features = [
        f"length={length_bucket}",
        f"links={link_bucket}",
        f"sentence={text.endswith(SENTENCE_ENDS)}",
        f"heaviest={element.in_heaviest}",
        f"titled={parent.has_title or (parent.parent or parent).has_title}",
    ]
    return [
        f"tag={element.tag}",
        f"parent={parent.tag}",
        f"part={element.part}",
        f"part={element.part}&title={element.tag == 'h1'}&article={in_article}",
        *element.inherited,
        *element.names,
        *content_features,
        # Give the content features more weight when the markup identifies no section.
        *(
            ()
            if element.part
            else (
                f"unnamed&{feature}" for feature in (*content_features, main_is_article)
            )
        ),
    ]


class _BlockParser:
    def __init__(self, html: str) -> None:
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None, frozenset(), "", [], False)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        while self._current.unread:
            self._pop()
        self._end_block()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        )
        ignored = bool(tag in IGNORED_TAGS or hidden) and not raw_attrs.endswith("/")
        if tag == "a":
            self._in_link = "href" in attrs
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._current.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or ignored or self._current.unread
        ):
            self._push(tag, attrs, ignored)

    def _end_tag(self, tag: str) -> None:
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._current.unread:
            text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _push(self, tag: str, attrs: dict[str, str], ignored: bool) -> None:
        parent = self._current
        # Classes on <html> and <body> describe page layout (e.g. "has-sidebar"), not a section.
        name_attrs = () if tag in ("html", "body") else ("class", "id", "role")
        tokens = [
            token.lower()
            for key in name_attrs
            for token in NAME_TOKEN_PATTERN.findall(attrs.get(key, ""))
        ]
        sections = {
            SECTION_BY_KEYWORD.get(token)
            or SECTION_BY_KEYWORD.get(token.removesuffix("s"))
            for token in [tag, *tokens]
        }
        section = "+".join(sorted(sections - {None})) or parent.part
        element_features = {
            f"under={tag}",
            *(f"within={name}" for name in sections - {None}),
        }
        element_features |= {"set_aside"} if sections - {None, "article"} else set()
        inherited = parent.inherited
        if not element_features <= inherited and len(inherited) < MAX_INHERITED:
            inherited = inherited | element_features
        name_features = [f"name={token}" for token in dict.fromkeys(tokens)]
        self._current = _Element(
            tag, parent, inherited, section, name_features, ignored or parent.unread
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _pop(self) -> str:
        element = self._current
        self._end_block()
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._current.unread:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(text, min(self._link_chars / len(text), 1), self._current)
            )
        self._pieces, self._link_chars = [], 0
