"""Split a web page into text blocks in linear time, tolerating malformed HTML."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements that begin and end a block.
_BLOCK_TAGS = _names(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul"
)
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_TAGS = _names("script style title textarea noscript iframe")
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": _names("li"),
    "dd": _names("dd dt"),
    "dt": _names("dd dt"),
    "td": _names("td th tr"),
    "th": _names("td th tr"),
    "tr": _names("tr"),
    "p": _BLOCK_TAGS,
}

# Boilerplate indicators: tags, landmark roles, and words in a class or id.
_BOILERPLATE_TAGS = _names(
    "nav aside footer form menu dialog button select template svg object"
)
_BOILERPLATE_WORDS = _names(
    "navigation banner contentinfo complementary search dialog alertdialog alert"
    " nav navbar menu breadcrumb breadcrumbs pagination pager toolbar masthead footer sidebar"
    " widget related recommended share sharing social ad ads advert adverts advertisement"
    " advertising sponsor sponsored promo cookie cookies consent notice popup modal newsletter"
    " gdpr topbar subscribe signup login comment comments reply replies"
)
_CONTENT_WORDS = _names("article main content post entry story articlebody")
# Classes such as has-sidebar or tag-cookies describe the page rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# Comment section headings in English, German, French and Spanish.
_COMMENT_WORD_PATTERN = r"(?:comments?|kommentare?|commentaires?|comentarios?)"
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:(?P<bare>{_COMMENT_WORD_PATTERN})|\d+ {_COMMENT_WORD_PATTERN}|{_COMMENT_WORD_PATTERN} \(\d+\)"
    r"|readers?'? comments|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
# A block needs more non-link characters than this to count as a full paragraph.
_MIN_PARAGRAPH_CHARS = 200

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<name>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")


class Region(Enum):
    """A block's role according to its enclosing markup. ``FURNITURE`` means boilerplate."""

    UNMARKED = auto()
    CONTENT = auto()
    FURNITURE = auto()


class Block(NamedTuple):
    text: str
    link_characters: int
    region: Region
    is_heading: bool


class _Element(NamedTuple):
    name: str
    region: Region
    # Tag name and region of the innermost block element.
    block: str
    block_region: Region
    # Counts of the elements, titles and non-link characters that precede this element.
    number: int = -1
    titles: int = 0
    characters: int = 0


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    A single line break becomes a space, and two in a row end the block. Inline boilerplate, such as
    a button, is omitted from its block.

    A form, or a class such as ``sidebar-left``, may wrap the article itself. Such an element is not
    treated as boilerplate if it contains a title (``h1``) and more text than would remain on the
    page after boilerplate removal.
    """
    first_pass = _run_splitter(page, wrappers=frozenset())
    non_boilerplate = (
        block for block in first_pass.blocks if block.region is not Region.FURNITURE
    )
    threshold = max(
        _MIN_PARAGRAPH_CHARS,
        sum(len(block.text) - block.link_characters for block in non_boilerplate),
    )
    wrappers = frozenset(
        index for index, size in first_pass.titled_furniture.items() if size > threshold
    )
    return _run_splitter(page, wrappers).blocks if wrappers else first_pass.blocks


def _run_splitter(page: str, wrappers: frozenset[int]) -> "_Splitter":
    splitter = _Splitter(wrappers)
    for text, is_end_tag, name, attributes in _tokenize_html(page):
        if text:
            splitter.add_text(text)
        if is_end_tag:
            splitter.close(name)
        elif name:
            splitter.open(name, attributes)
    splitter.close_all()
    return splitter


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text run with the tag after it. Comments and similar markup have an empty name."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        is_end_tag = bool(tag["slash"])
        name = (tag["name"] or "").lower()
        if name in _RAW_TEXT_TAGS:
            if not is_end_tag and not tag["attributes"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            yield text, False, "", ""
        else:
            yield text, is_end_tag, name, tag["attributes"]
    yield page[position:], False, "", ""


class _Splitter:
    def __init__(self, wrappers: frozenset[int]):
        self.blocks: list[Block] = []
        # Character count of each boilerplate element that contains a title, keyed by element number.
        self.titled_furniture: dict[int, int] = {}
        self._wrappers = wrappers
        self._elements = self._titles = self._characters = 0
        self._has_paragraph = False
        self._stack = [_Element("", Region.UNMARKED, "", Region.UNMARKED)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_characters = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if (
            element.region is Region.FURNITURE
            and element.block_region is not Region.FURNITURE
        ):
            return
        text = html.unescape(
            _OVERLONG_CHAR_REF_PATTERN.sub(r"\1", raw_text)
            if "&#" in raw_text
            else raw_text
        )
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._open["a"]:
            self._link_characters += len(" ".join(text.split()))

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._parts.append(" ")
            if self._after_break:
                self.end_block()
            self._after_break = True
        elif name == "a":
            self.close(name)
            if "href" not in attributes.lower():
                return
        elif name in _BLOCK_TAGS:
            self.end_block()
            while name in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
        if name in _VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            return
        parent = self._stack[-1]
        region = _classify_region(
            name, attributes, parent.region, self._elements in self._wrappers
        )
        block = (
            (name, region)
            if name in _BLOCK_TAGS
            else (parent.block, parent.block_region)
        )
        start_counts = self._elements, self._titles, self._characters
        self._stack.append(_Element(name, region, *block, *start_counts))
        self._open[name] += 1
        self._elements += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[name] - 1
        while 0 <= target_depth < self._open[name]:
            self._close_innermost()

    def close_all(self) -> None:
        self.end_block()
        while len(self._stack) > 1:
            self._close_innermost()

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block_tag = self._stack[-1].block
            region = self._stack[-1].block_region
            self.blocks.append(
                Block(text, self._link_characters, region, block_tag in _HEADING_TAGS)
            )
            non_link_chars = len(text) - self._link_characters
            self._has_paragraph |= (
                non_link_chars > _MIN_PARAGRAPH_CHARS and region is not Region.FURNITURE
            )
            self._characters += non_link_chars
            self._titles += block_tag == "h1"
        self._parts, self._link_characters, self._after_break = [], 0, False

    def _close_innermost(self) -> None:
        if self._stack[-1].name in _BLOCK_TAGS:
            self.end_block()
        element = self._stack.pop()
        self._open[element.name] -= 1
        non_link_chars = self._characters - element.characters
        if self._titles > element.titles:
            if element.region is Region.FURNITURE:
                self.titled_furniture[element.number] = non_link_chars
        elif (
            element.name in _HEADING_TAGS and non_link_chars and self._comments_begin()
        ):
            # The comment section extends to the end of the heading's parent element.
            boilerplate = Region.FURNITURE
            self.blocks[-1] = self.blocks[-1]._replace(region=boilerplate)
            self._stack[-1] = self._stack[-1]._replace(
                region=boilerplate, block_region=boilerplate
            )

    def _comments_begin(self) -> bool:
        """Return whether the last block, a heading, starts the comment section.

        A match before the first paragraph is just a comment count next to the title. Within marked
        content, a bare "Comments" heading may be a section of the article itself.
        """
        heading = self.blocks[-1]
        match = self._has_paragraph and _COMMENTS_HEADING_PATTERN.fullmatch(
            heading.text
        )
        return bool(match) and not (match["bare"] and heading.region is Region.CONTENT)


def _classify_region(
    name: str, attributes: str, parent_region: Region, is_wrapper: bool
) -> Region:
    # A main element overrides inherited boilerplate, even inside a wrapper that has no title.
    if (parent_region is Region.FURNITURE and name != "main") or name in (
        "html",
        "body",
    ):
        return parent_region
    is_hidden, words = (
        _parse_attribute_hints(attributes) if attributes else (False, frozenset())
    )
    if is_wrapper:
        name = "div" if name == "form" else name
        words = words - _BOILERPLATE_WORDS - {"header"}
    is_content_tag = name in ("article", "main")
    # A header inside the content holds the article title, so it is not a page header.
    is_page_header = (
        name == "header" or "header" in words
    ) and parent_region is not Region.CONTENT
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or (words & _BOILERPLATE_WORDS and name != "main")
    ):
        return Region.FURNITURE
    if (
        is_page_header
        and not is_content_tag
        and not words & {"article", "post", "entry"}
    ):
        return Region.FURNITURE
    return Region.CONTENT if is_content_tag or words & _CONTENT_WORDS else parent_region


def _parse_attribute_hints(attributes: str) -> tuple[bool, frozenset[str]]:
    """Return whether the element is hidden, and the words in its class, id, role and itemprop."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower()))
    )
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return is_hidden, _split_label_words(labels)


@lru_cache(maxsize=1024)
def _split_label_words(labels: str) -> frozenset[str]:
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", labels))
    return frozenset(map(str.lower, words))
