"""Strip HTML markup and extract one line of text per block, along with its position in the DOM."""

import html
import re
from collections import Counter
from dataclasses import dataclass


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tag names, grouped by how they affect text extraction.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _word_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
)
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = HEADING_TAGS | _word_set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table"
    " tbody tfoot th thead tr ul"
)
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer form header label menu nav noscript object select svg"
    " template video"
)
# Maps each start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# A class, id or role marks an element as boilerplate if it consists only of words from these two
# sets, with at least one from _BOILERPLATE_WORDS.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo promotion recommended related replies reply respond share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_LAYOUT_WORDS = _word_set(
    "area articles bar block bottom box buttons col column container form global inner item left"
    " links list main outer posts primary reader right secondary section site slot stories thread"
    " top unit user wrap wrapper"
)

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element in the parsed page.

    `block` is the nearest non-inline element, `box` the nearest layout container, and `landmark`
    the nearest article or main element. For a container, `depth` is its nesting level among
    containers and `path` is a hash of their tag names. `furniture` flags boilerplate, and `is_page`
    is true if the element contains all of the page's text.
    """

    name: str
    parent: "Element | None" = None
    furniture: bool = False
    in_link: bool = False
    has_title: bool = False
    has_layout: bool = False
    is_page: bool = True
    size: int = 0
    depth: int = 0
    path: int = 0
    block: "Element | None" = None
    box: "Element | None" = None
    table: "Element | None" = None
    landmark: "Element | None" = None


@dataclass(slots=True)
class Line:
    """The text of a block element and its number of characters outside links."""

    text: str
    unlinked: int
    block: Element


def extract_lines(page: str) -> list[Line]:
    """Return the page's text lines in document order, excluding those marked up as boilerplate."""
    parser, position = _PageParser(), 0
    for tag in _TAG_PATTERN.finditer(page):
        if tag.start() > position:
            parser.text(page[position : tag.start()])
        position = tag.end()
        if name := tag["name"]:
            if tag["slash"]:
                parser.close(name.lower())
            else:
                parser.open(name.lower(), tag["attributes"])
    parser.text(page[position:])
    return parser.lines()


class _PageParser:
    """Track the stack of open elements, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root.box = root.table = root
        self.elements = []
        self.stack = [root]
        self.open_names = Counter()
        self.blocks: list[list[tuple[str, Element]]] = [[]]

    def text(self, raw: str) -> None:
        if "&#" in raw:
            raw = _LONG_REFERENCE_PATTERN.sub(r"&#\1", raw)
        self.blocks[-1].append((html.unescape(raw), self.stack[-1]))
        self.stack[-1].size += len(raw.strip())

    def open(self, name: str, attributes: str) -> None:
        if name not in _INLINE_TAGS:
            self._break()
            if name not in _VOID_TAGS and self.stack[-1].block.name == "p":
                self.close("p")
            while self.stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
                self._pop()
            if self.stack[-1].block.name == "td" and name not in _VOID_TAGS:
                self.stack[-1].table.has_layout = True
        elif name == "a":
            self.close("a")
        if (
            name in _VOID_TAGS
            or attributes.rstrip().endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = _create_element(name, attributes, self.stack[-1])
        self.elements.append(element)
        self.stack.append(element)
        self.open_names[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_TAGS:
            self._break()
        if self.open_names[name]:
            while self._pop().name != name:
                pass

    def lines(self) -> list[Line]:
        while len(self.stack) > 1:
            self._pop()
        for element in self.elements:
            _finalize_element(element, page_size=self.stack[0].size)
        lines = []
        for block in self.blocks:
            parts = [
                (text, element) for text, element in block if not element.furniture
            ]
            if text := " ".join("".join(text for text, _ in parts).split()):
                link_chars = sum(
                    len(text) for text, element in parts if element.in_link
                )
                lines.append(
                    Line(text, max(0, len(text) - link_chars), parts[0][1].block)
                )
        return _select_main_lines(lines)

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _pop(self) -> Element:
        element = self.stack.pop()
        self.open_names[element.name] -= 1
        element.parent.size += element.size
        element.parent.has_title |= element.has_title
        return element


def _select_main_lines(lines: list[Line]) -> list[Line]:
    """Return the lines inside article or main elements.

    Falls back to all lines if there are none, or if the page's headline is outside those elements.
    """
    main_lines = [line for line in lines if line.block.landmark]
    h1_landmarks = [
        line.block.landmark
        for line in lines
        if line.block.name == "h1" and line.unlinked
    ]
    return (
        main_lines if main_lines and (any(h1_landmarks) or not h1_landmarks) else lines
    )


def _finalize_element(element: Element, page_size: int) -> None:
    """Set the fields that depend on an element's content. Its parent must be finalized first."""
    parent = element.parent
    is_landmark = element.name in ("article", "main")
    # An element with the title and most of the text wraps the article, even if its name suggests
    # boilerplate.
    if (
        element.has_title
        and element.name != "header"
        and (is_landmark or 2 * element.size > page_size)
    ):
        element.furniture = False
    element.furniture |= parent.furniture
    element.is_page = element.size == page_size
    # Cells are layout containers if any cell in their table contains block elements. Otherwise they
    # are treated as paragraphs.
    is_container = (
        element.table.has_layout
        if element.name == "td"
        else element.name not in _PROSE_TAGS
    )
    element.box = element if is_container and element.block is element else parent.box
    element.depth, element.path = parent.box.depth + 1, hash(
        (parent.box.path, element.name)
    )


def _create_element(name: str, attributes: str, parent: Element) -> Element:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element = Element(
        name,
        parent,
        furniture=name not in ("html", "body") and _is_boilerplate(name, attrs, parent),
        in_link=parent.in_link or (name == "a" and "href" in attrs),
        has_title=name in ("h1", "main"),
    )
    is_landmark = name in ("article", "main") or attrs.get("role") == "main"
    element.landmark = element if is_landmark else parent.landmark
    element.block = parent.block if name in _INLINE_TAGS else element
    element.table = element if name == "table" else parent.table
    return element


def _is_boilerplate(name: str, attrs: dict[str, str], parent: Element) -> bool:
    # A header inside an article contains the title, so it is not boilerplate.
    allowed_names = {"header"} if parent.landmark else set()
    if name in _BOILERPLATE_TAGS and name not in allowed_names:
        return True
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return True
    if name in _INLINE_TAGS:
        return False
    labels = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
    # The id of a heading or article section is usually a slug of its title, so it is unreliable.
    id_is_slug = name in HEADING_TAGS or (name == "section" and parent.landmark)
    if "id" in attrs and (not id_is_slug or attrs["id"] == "comments"):
        labels.append(attrs["id"])
    keyword_sets = (
        {word.lower() for word in _WORD_PATTERN.findall(label)} - _LAYOUT_WORDS
        for label in labels
    )
    return any(
        words - allowed_names and words <= _BOILERPLATE_WORDS for words in keyword_sets
    )
