"""Parse HTML into lines of text, dropping elements whose tag or attributes mark them as boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "body main article section div center td nav aside header footer form".split()
)
BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        """p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption details
    summary fieldset hgroup menu dialog hr""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open blocks that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "p": HEADINGS}

BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select label svg canvas audio video object template".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager header masthead banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising sponsor sponsored promo adsbygoogle topnav sidenav subnav
    comment comments commentlist reply replies respond disqus""".split()
)
# Classes that describe an article's state or topic, such as "has-sidebar", rather than its role in the layout.
DESCRIPTIVE_CLASS = re.compile(r"\S*?(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")

# Every alternative can terminate at the end of input, so malformed markup is parsed in linear time.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An open HTML element and the context it inherits from its ancestors."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None" = None
    ) -> None:
        self.tag = tag
        self.classes = attributes.get("class", "")
        self.parent = parent
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_main = tag == "main" or attributes.get("role") == "main"
        self.block = self if tag in BLOCKS else parent.block
        self.container = self if tag in CONTAINERS else parent.container
        self.look = hash((parent and parent.look, tag, self.classes))
        self.article = parent and parent.article or (self if is_article else None)
        self.in_main = is_main or bool(parent and parent.in_main)
        self.link = self if "href" in attributes else parent and parent.link
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        in_content = self.in_main or bool(self.article)
        is_boilerplate = not (is_main or self.in_code) and _is_boilerplate(
            tag, attributes, in_content
        )
        self.furniture = self if is_boilerplate else parent and parent.furniture


@dataclass(frozen=True)
class Line:
    """The text of one block element.

    ``weight`` is the number of characters outside links, with a minimum of 1. ``furniture`` is the nearest
    enclosing boilerplate element, if any.
    """

    text: str
    weight: int
    block: Element
    furniture: Element | None

    @property
    def is_heading(self) -> bool:
        return self.block.tag in HEADINGS


def strip_markup(html: str) -> list[Line]:
    """Return candidate content lines, excluding boilerplate and limited to the page's marked main content, if any."""
    lines = list(_iter_lines(html))
    content = [line for line in lines if not line.furniture]
    if not any(line.block.article for line in content):
        wrappers = _find_content_wrappers(lines)
        content = [line for line in lines if line.furniture in wrappers]
    for marked in (
        [line for line in content if line.block.article],
        [line for line in content if line.block.in_main],
    ):
        if marked and (
            any(line.block.tag == "h1" for line in marked)
            or 4 * _total_weight(marked) >= _total_weight(content)
        ):
            return marked
    container_lines = _filter_to_headline_container(content)
    return (
        container_lines
        if 2 * _total_weight(container_lines) > _total_weight(content)
        else content
    )


def _filter_to_headline_container(lines: list[Line]) -> list[Line]:
    """Return the lines inside the headline's container, or inside a container with the same class."""
    headline = find_headline(lines)
    if not headline:
        return []
    container = headline.block.container
    in_container: dict[Element | None, bool] = {None: False}
    for line in lines:
        path = [line.block]
        while path[-1] not in in_container:
            path.append(path[-1].parent)
        for element in reversed(path[:-1]):
            is_match = (
                element.look == container.look
                if container.classes
                else element is container
            )
            in_container[element] = is_match or in_container[element.parent]
    return [line for line in lines if in_container[line.block]]


def find_headline(lines: list[Line]) -> Line | None:
    """Return the ``h1`` line with the most non-link text, or None if there is no ``h1``."""
    return max(
        (line for line in lines if line.block.tag == "h1"),
        key=lambda line: line.weight,
        default=None,
    )


def _find_content_wrappers(lines: list[Line]) -> set[Element | None]:
    """Find elements flagged as boilerplate that actually wrap the content, such as a page-wide form.

    A wrapper contains a headline or main content, and more text than lies outside boilerplate. The result always
    includes None, which represents non-boilerplate lines.
    """
    weights = Counter()
    for line in lines:
        weights[line.furniture] += line.weight
    candidates = (
        line.furniture for line in lines if line.block.tag == "h1" or line.block.in_main
    )
    wrapper = max([None, *candidates], key=weights.__getitem__)
    wrappers = {None}
    while wrapper and not wrapper.in_main:
        wrappers.add(wrapper)
        wrapper = wrapper.parent.furniture
    return wrappers


def _iter_lines(html: str) -> Iterator[Line]:
    for text_nodes in _iter_blocks(html):
        block = text_nodes[0][1].block
        text_nodes = [
            (text, element)
            for text, element in text_nodes
            if element.furniture is block.furniture
        ]
        text = " ".join("".join(text for text, _ in text_nodes).split())
        non_link_text = " ".join(
            "".join(text for text, element in text_nodes if not element.link).split()
        )
        num_links = len({element.link for _, element in text_nodes} - {None})
        is_prose = (
            block.tag in HEADINGS
            or block.tag == "p"
            and num_links == 1
            or any(map(str.isalnum, non_link_text))
        )
        if text and (is_prose or not num_links):
            yield Line(text, max(len(non_link_text), 1), block, block.furniture)


def _iter_blocks(html: str) -> Iterator[list[tuple[str, Element]]]:
    """Yield the decoded text nodes between consecutive block boundaries, each paired with its parent element."""
    stack = [Element("body", {})]
    open_counts = Counter()
    text_nodes = []
    position = 0

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for match in MARKUP.finditer(html + "<br>"):
        if match.start() > position:
            text_nodes.append(
                (
                    unescape(
                        OVERLONG_REFERENCE.sub("�", html[position : match.start()])
                    ),
                    stack[-1],
                )
            )
        position, tag = match.end(), (match["tag"] or "").lower()
        if text_nodes and (tag in BLOCKS or tag == "br" or position > len(html)):
            yield text_nodes
            text_nodes = []
        if match["closing"]:
            close_tag(tag)
        elif tag not in ("", "html", "head", "body"):
            if tag in BLOCKS or tag == "a":
                close_tag("a" if tag == "a" else "p")
            while stack[-1].block.tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].block.tag)
            if tag not in VOID_TAGS and (
                tag in BLOCKS or tag == "a" or not match["attributes"].endswith("/")
            ):
                pairs = ATTRIBUTE.findall(match["attributes"])
                stack.append(
                    Element(
                        tag,
                        {name.lower(): value.strip("\"'") for name, value in pairs},
                        stack[-1],
                    )
                )
                open_counts[tag] += 1


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    """Return whether an element is hidden or has a boilerplate tag, class, id or role.

    A header inside the content is exempt because it contains the headline.
    """
    names = {tag} & BOILERPLATE_TAGS
    if attributes:
        if "hidden" in attributes or HIDING_STYLE.search(attributes.get("style", "")):
            return True
        labels = (
            label
            for key in ("class", "id", "role")
            for label in attributes.get(key, "").split()
        )
        words = NAME_WORD.findall(
            " ".join(label for label in labels if not DESCRIPTIVE_CLASS.match(label))
        )
        names |= (
            set()
            if tag in HEADINGS
            else BOILERPLATE_NAMES.intersection(map(str.lower, words))
        )
    return bool(names - {"header"} if in_content else names)


def _total_weight(lines: list[Line]) -> int:
    return sum(line.weight for line in lines)
