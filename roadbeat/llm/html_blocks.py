"""Parse an HTML page into text blocks, each associated with its container's tag-class path."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Container tags group blocks; other block tags only delimit them. All remaining tags are inline.
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header main "
    "menu nav ol section table td th ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These tags carry no structural information and are often misnested or left unclosed.
_IGNORED_TAGS = frozenset("b body em font head html i s strong u".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles and keywords in class names or ids that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ad|advert[a-z]*|banner|breadcrumb|comment|consent|cookie|footer|masthead|menu|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor[a-z]*"
    r"|subscribe)s?(?![a-z])"
)

# Every alternative can match to the end of a truncated page, so none needs to backtrack.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


@dataclass(eq=False, repr=False)
class Container:
    """A node representing all elements of a page that share the same normalised path.

    A `step` is a tag plus its first class, with numbers replaced by `#`, such as `div.post-#`.
    """

    step: str
    parent: "Container | None"
    children: dict[str, "Container"] = field(default_factory=dict)


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    parent: "_Element | None"
    container: Container
    is_furniture: bool
    looks_like_furniture: bool


class Block(NamedTuple):
    """A block of text; `linked` is the number of its characters inside links."""

    text: str
    linked: int
    container: Container


class Page:
    """A parsed page with its `containers` (parents first) and non-boilerplate text `blocks`."""

    def __init__(self, markup: str):
        self.containers = [Container("body", None)]
        self._elements = [_Element("body", None, self.containers[0], False, False)]
        self._top = self._elements[0]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[list[tuple[str, bool, _Element]]] = [[]]
        offset = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match["tag"] and (tag := match["tag"].lower()) not in _IGNORED_TAGS:
                self._add_tag(tag, bool(match["end"]), match["attributes"])
        self._add_text(markup[offset:])
        self.blocks = list(self._visible_blocks())

    def _add_text(self, text: str) -> None:
        if text:
            self._runs[-1].append(
                (html.unescape(text), self._open_tags["a"] > 0, self._top)
            )

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            if self._runs[-1]:
                self._runs.append([])
        if is_end or (tag in _IMPLICITLY_CLOSED_TAGS and self._top.tag == tag):
            self._close(tag)
        if (
            not is_end
            and tag not in _VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            pairs = _ATTRIBUTE_PATTERN.findall(attributes.lower())
            self._open(tag, {name: "".join(values) for name, *values in pairs})

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        container = self._top.container
        if tag in _CONTAINER_TAGS:
            step = ".".join(
                [tag, *re.sub(r"\d+", "#", attributes.get("class", "")).split()[:1]]
            )
            if step not in container.children:
                container.children[step] = Container(step, container)
                self.containers.append(container.children[step])
            container = container.children[step]
        in_article = self._open_tags["article"] > 0
        self._top = _Element(
            tag,
            self._top,
            container,
            *_classify_boilerplate(tag, attributes, in_article),
        )
        self._elements.append(self._top)
        self._open_tags[tag] += 1
        if self._open_tags[tag] == 1 and (
            tag == "main" or (tag == "h1" and in_article)
        ):
            # The article's ancestors are layout, not boilerplate, even a form or "sidebar-left".
            ancestor = self._top
            while ancestor:
                ancestor.looks_like_furniture, ancestor = False, ancestor.parent

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self._top.tag] -= 1
            self._top = self._top.parent

    def _visible_blocks(self) -> Iterator[Block]:
        for element in self._elements[1:]:
            element.is_furniture |= (
                element.looks_like_furniture or element.parent.is_furniture
            )
        for run in self._runs:
            visible = [fragment for fragment in run if not fragment[2].is_furniture]
            if text := " ".join("".join(text for text, _, _ in visible).split()):
                n_link_chars = sum(
                    len(" ".join(text.split()))
                    for text, in_link, _ in visible
                    if in_link
                )
                yield Block(text, n_link_chars, visible[0][2].container)


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[bool, bool]:
    """Return whether an element is definite boilerplate and whether it is suspected boilerplate."""
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS or (
        tag == "header" and not in_article
    )
    if not attributes:
        return is_boilerplate_tag, tag == "form"
    names = f"{attributes.get('class', '')} {attributes.get('id', '') * (tag in _CONTAINER_TAGS)}"
    is_hidden = "hidden" in attributes or re.search(
        r"display:\s*none", attributes.get("style", "")
    )
    is_header = not in_article and {"header", "site-header"} & set(names.split())
    return (
        bool(
            is_boilerplate_tag
            or is_hidden
            or attributes.get("role") in _BOILERPLATE_ROLES
        ),
        bool(tag == "form" or is_header or _BOILERPLATE_NAME_PATTERN.search(names)),
    )
