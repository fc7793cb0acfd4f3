"""Parse an HTML page into blocks of visible text, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: void elements, elements without visible text, block-level elements,
# containers that split the page into regions, and boilerplate around the article.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Article elements that contain little prose and are wrapped in a div only for styling.
_INSET_TAGS = frozenset("blockquote dl figure ol pre table ul".split())

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark a class as a layout modifier rather than boilerplate, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate numeric character references. Eight digits already exceed the Unicode range, and
# Python raises an error when parsing an integer with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """Path from the root to a block. Elements with matching tags and classes share one path."""

    tag: str = ""
    labels: tuple[str, ...] = ()
    # Path of the enclosing article, or of the enclosing container if there is no article.
    region: "TagPath | None" = None
    in_article: bool = False
    in_main: bool = False
    # Boilerplate markers (tags and label words) accumulated along the path.
    marks: frozenset[str] = frozenset()
    # Innermost enclosing div within an article, unless the element is inside an inset.
    outer_division: "TagPath | None" = None
    in_inset: bool = False
    _steps: dict[tuple, "TagPath"] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.region = self.region or self

    @property
    def division(self) -> "TagPath | None":
        """The div within an article that this path's text belongs to, if any."""
        if self.in_inset or not self.in_article:
            return None
        return self if self.tag == "div" else self.outer_division

    def step(self, tag: str, labels: tuple, markers: frozenset[str]) -> "TagPath":
        """Return the path for a child element, creating and caching it if needed."""
        if (tag, labels, markers) not in self._steps:
            opens_region = self.tag in _CONTAINER_TAGS and not self.region.in_article
            self._steps[tag, labels, markers] = TagPath(
                tag,
                labels,
                self if opens_region else self.region,
                self.in_article or tag == "article",
                self.in_main or tag == "main",
                self._marks_within(tag) | markers,
                self.division,
                self.in_inset or (self.in_article and tag in _INSET_TAGS),
            )
        return self._steps[tag, labels, markers]

    def _marks_within(self, tag: str) -> frozenset[str]:
        """Return the boilerplate markers that a child element inherits.

        So that wrappers do not mark content as boilerplate, `main` clears all markers and a
        top-level `article` clears "form". A nested article is treated as a comment.
        """
        if tag == "article":
            return (
                self.marks | {"comment"} if self.in_article else self.marks - {"form"}
            )
        return frozenset() if tag == "main" else self.marks


@dataclass(frozen=True)
class Block:
    """Text between block-level tags, with the fraction of it that is outside links."""

    path: TagPath
    text: str
    unlinked: float


def parse_page_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass(frozen=True, slots=True)
class _Element:
    tag: str
    path: TagPath
    unseen: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", TagPath(), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tag = _normalise_tag(tag)
        if tag in _BLOCK_TAGS and not any(map(self._open_tags.get, _IGNORED_TAGS)):
            self.end_block()
            while (
                parent_tag := self._open[-1].path.tag
            ) == "p" or parent_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(parent_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "h1":
            self._single_out_container()
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        labels, markers = _extract_labels(tag, attributes)
        hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            path = parent.path.step(tag, labels, markers | (_BOILERPLATE_TAGS & {tag}))
        else:
            path = parent.path
            hidden = hidden or (bool(markers) and parent.path.tag != "pre")
        self._open.append(
            _Element(tag, path, hidden, parent.linked or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        tag = _normalise_tag(tag)
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _single_out_container(self) -> None:
        """Give the title's container its own path, since unlabelled ones would share a path."""
        element = self._open[-1]
        if element.tag in ("div", "td") and not element.path.labels:
            self._open[-1] = replace(
                element, path=replace(element.path, labels=("h1",), _steps={})
            )

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            non_link_ratio = max(0.0, 1 - self._linked / len(text))
            self.blocks.append(Block(self._open[-1].path, text, non_link_ratio))
        self._pieces, self._linked = [], 0


def _normalise_tag(tag: str) -> str:
    """Map custom elements (hyphenated tag names) to `div`."""
    return "div" if "-" in tag else tag


def _extract_labels(
    tag: str, attributes: dict[str, str]
) -> tuple[tuple[str, ...], frozenset[str]]:
    """Return the words in an element's class, role and id, and the boilerplate markers among them.

    A heading's id is skipped because it only repeats the heading text.
    """
    labels, markers = [], set()
    for name in ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id"):
        for label in attributes.get(name, "").split():
            words = [word.lower() for word in _LABEL_WORD.findall(label)]
            labels += words
            if _MODIFIER_WORDS.isdisjoint(words):
                markers.update(_BOILERPLATE_WORDS.intersection(words))
    return tuple(labels), frozenset(markers)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or ("style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"])))
    )
