"""Parse HTML into one line of text per block element, dropping boilerplate identified by markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Every alternative also terminates at end of input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:(?<=--)>|\Z)
      | <(?P<raw>script|style|textarea|title|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No valid code point needs more digits, and Python rejects integer strings with thousands of them.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = set(
    "article aside div footer form header main nav section td".split()
)
_BLOCK_TAGS = set(
    "address body details dl figure hr html ol summary table tr ul".split()
)
_BLOCK_TAGS |= _PROSE_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
}
_IMPLIED_END_TAGS |= {"th": ["td", "th"], "tr": ["td", "th", "tr"]}
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = set("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe toolbar widget
    """.split())
# Classes that contain a keyword but are not boilerplate, such as `has-sidebar` or `entry-header`.
_BOILERPLATE_EXCEPTIONS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header"
)


class Line(NamedTuple):
    """The text and tag of a block element.

    `depth` is the number of enclosing containers, such as divs, and `joint_depth` is how many of
    them also enclose the previous line. An article element counts as a single container,
    regardless of any nested inside it.
    """

    text: str
    tag: str
    depth: int
    joint_depth: int
    in_article: bool
    in_main: bool

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    depth: int = 0
    furniture: bool = False
    article: bool = False
    main: bool = False
    link: bool = False


def page_lines(html: str) -> list[Line]:
    """Return the candidate article lines in document order.

    Drops scripts, hidden elements, boilerplate elements, and link-only blocks outside an article.
    If the page has article or main elements, only their content and the headline are returned,
    unless the articles are just teasers: lacking a headline and shorter than the remaining text.
    """
    lines = _LineParser(trust_articles=False).read(html)
    if not any(line.is_prose for line in lines):
        # The whole page is nested in apparent boilerplate, such as a form or an unclosed menu.
        lines = _LineParser(trust_articles=True).read(html)
    lines = [line for line in lines if line.in_main] or lines

    headline_in_article = [line.in_article for line in lines if line.tag == "h1"]
    article_chars = sum(len(line.text) for line in lines if line.in_article)
    non_article_chars = sum(
        len(line.text) for line in lines if line.tag == "p" and not line.in_article
    )
    if any(headline_in_article):
        return [line for line in lines if line.in_article]
    if article_chars > non_article_chars:
        return [line for line in lines if line.in_article or line.tag == "h1"]
    return lines


class _LineParser:
    """Stack-based HTML parser. With `trust_articles`, articles don't inherit the boilerplate flag."""

    def __init__(self, trust_articles: bool):
        self.trust_articles = trust_articles
        self.open = [_Element()]
        self.open_tags = Counter()
        self.parts: list[tuple[str, bool]] = []
        self.first, self.joint_depth = _Element(), 0
        self.lines: list[Line] = []

    def read(self, html: str) -> list[Line]:
        position = 0
        for match in _MARKUP.finditer(html):
            self.add_text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self.end(match["tag"].lower())
            elif match["tag"]:
                self.start(match["tag"].lower(), match["attributes"].lower())
        self.add_text(html[position:])
        self.end_line()
        return self.lines

    def add_text(self, text: str) -> None:
        element = self.open[-1]
        if text and not element.furniture:
            self.first = self.first if self.parts else element
            self.parts.append(
                (unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)), element.link)
            )

    def end_line(self) -> None:
        if self.parts and (
            text := " ".join("".join(part for part, _ in self.parts).split())
        ):
            element = self.first
            if element.article or not _is_link_only(self.parts):
                line = Line(
                    text,
                    element.block,
                    element.depth,
                    self.joint_depth,
                    element.article,
                    element.main,
                )
                self.lines.append(line)
                self.joint_depth = element.depth
        self.parts = []

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.end_line()
        elif tag in _BLOCK_TAGS:
            self.end_line()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.open[-1].block == implied_end_tag:
                    self.end(implied_end_tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _BOILERPLATE_TAGS
        ):
            parent = self.open[-1]
            if tag == "article" and self.trust_articles and not parent.article:
                parent = parent._replace(furniture=False)
            self.open.append(_build_child_element(parent, tag, attributes))
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if (
                tag not in _BLOCK_TAGS
                and tag not in _BOILERPLATE_TAGS
                and self.open[-1].tag in _BLOCK_TAGS
            ):
                break
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
        self.joint_depth = min(self.joint_depth, self.open[-1].depth)


def _is_link_only(parts: list[tuple[str, bool]]) -> bool:
    if not any(is_link for _, is_link in parts):
        return False
    return not any(
        char.isalnum() for part, is_link in parts if not is_link for char in part
    )


def _build_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    role = tag
    is_hidden = False
    if attribute_text and tag not in ("html", "body"):
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z]+", _BOILERPLATE_EXCEPTIONS.sub("", identifiers))
        )
        role = (
            "article"
            if attrs.get("itemprop") == "articlebody"
            else attrs.get("role", tag)
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
    if parent.article or parent.main:
        boilerplate_markers.discard("header")
    is_main = "main" in (tag, role)
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.depth + (tag in _CONTAINER_TAGS and not parent.article),
        is_hidden or not is_main and (parent.furniture or bool(boilerplate_markers)),
        parent.article or "article" in (tag, role),
        parent.main or is_main,
        parent.link or tag == "a" and "href" in attribute_text,
    )
