"""Parse HTML into text blocks annotated with markup features. Tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python raises an error when parsing very long integers, and no valid code point has that many digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_AUTO_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Tags, and words in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
# A class such as `has-sidebar` describes the surrounding layout, not the element itself.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\w+")


class Element(NamedTuple):
    """A block-level element with its tag, class label and block index range from `first` to `end` (exclusive)."""

    tag: str
    label: str
    parent: int
    first: int
    end: int
    is_furniture: bool
    is_article: bool


class Block(NamedTuple):
    """Text between block-level tags, with the `tags` since the previous block, its link count and link text length."""

    text: str
    tags: str
    element: int
    n_links: int
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements in pre-order, starting with the page root, and its text blocks in document order.

    Scripts, styles, comments, the title and inline boilerplate such as buttons produce no text. Character
    references are decoded, and runs of whitespace are collapsed to a single space.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.close("")
    return [Element(*element) for element in parser.elements], parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.elements: list[list] = [["", "", -1, 0, 0, False, False]]
        self.blocks: list[Block] = []
        # One entry per open tag: its name, the index of the element its text belongs to, and whether to suppress that text.
        self._stack = [("", 0, False)]
        self._open = Counter([""])
        self._texts: list[str] = []
        self._tags: list[str] = []
        self._n_links = self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1][2]:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            if self._open["a"]:
                self._n_links += 1
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            if tag != "br":
                self.close("p")
        if tag in _AUTO_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        label, is_boilerplate, is_article = self._describe(tag, attributes)
        _, element_index, is_suppressed = self._stack[-1]
        if is_block:
            self.elements.append(
                [
                    tag,
                    label,
                    element_index,
                    len(self.blocks),
                    0,
                    is_boilerplate,
                    is_article,
                ]
            )
            element_index = len(self.elements) - 1
            self._tags.append(f"<{tag}.{label}>")
        self._stack.append(
            (tag, element_index, is_suppressed or (is_boilerplate and not is_block))
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open tag with this name, if any, along with all open tags nested inside it."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, element_index, _ = self._stack[-1]
            if closed_tag in _BLOCK_TAGS or not closed_tag:
                self._end_block()
                self.elements[element_index][4] = len(self.blocks)
                self._tags.append(f"</{closed_tag}>")
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                tags, self._tags = " ".join(self._tags), []
                self.blocks.append(
                    Block(
                        text, tags, self._stack[-1][1], self._n_links, self._link_chars
                    )
                )
            self._texts, self._n_links, self._link_chars = [], 0, 0

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Return an element's class label without digits, and whether it is marked as boilerplate or as an article."""
        attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        classes = _tokenize_attribute(attrs.get("class"))
        words = {
            *classes,
            *_tokenize_attribute(attrs.get("id")),
            *_tokenize_attribute(attrs.get("role")),
        }
        boilerplate_markers = (
            words & _BOILERPLATE_WORDS
            if tag in _BLOCK_TAGS and tag not in ("html", "body", "main")
            else set()
        )
        if tag in _BOILERPLATE_TAGS:
            boilerplate_markers.add(tag)
        if self._open["article"] or self._open["main"] or words & _ARTICLE_WORDS:
            # A header within an article contains its title, so it is not boilerplate.
            boilerplate_markers.discard("header")
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_article = tag == "article" or "article" in attrs.get("role", "") + attrs.get(
            "itemprop", ""
        )
        return "-".join(classes), bool(boilerplate_markers) or is_hidden, is_article


def _tokenize_attribute(value: str | None) -> list[str]:
    return (
        [
            word.lower()
            for word in re.findall(
                "[A-Z]?[a-z]+|[A-Z]+", _QUALIFIER_PATTERN.sub("", value)
            )
        ]
        if value
        else []
    )
