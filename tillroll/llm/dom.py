"""Parse the block structure of HTML pages into flat arrays.

Nodes are block elements and, as their leaves, the runs of visible text between block boundaries and line breaks.
Inline elements only propagate their link state and attribute tokens to the text inside them. Malformed markup is
tolerated as in browsers: end tags may be missing, unmatched or truncated. Parsing is iterative, so nesting depth is
unlimited.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# Block elements by kind. Any other element is inline.
TAGS_BY_KIND = {
    "text": "",
    "page": "body",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre address figcaption caption summary legend",
    "item": "li dt dd",
    "cell": "td th",
    "list": "ul ol dl menu",
    "table": "table thead tbody tfoot tr",
    "inset": "blockquote figure details",
    "article": "article",
    "main": "main",
    "box": "div section center hgroup header footer nav aside form fieldset dialog",
}
# Tag names and tokens of class, id and role attributes that hint at a page section.
TOKENS_BY_HINT = {
    "content": "article main content post entry story text prose body",
    "menu": "nav navbar navigation menu menubar topnav breadcrumb breadcrumbs crumbs pagination pager toolbar links",
    "header": "header masthead topbar banner logo brand hdr",
    "footer": "footer foot contentinfo colophon copyright legal ftr",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted",
    "form": "form fieldset label search newsletter subscribe signup login",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "social": "share sharing social tags follow",
}
KIND_IDS = {name: index for index, name in enumerate(TAGS_BY_KIND)}
HINT_FLAGS = {name: 1 << index for index, name in enumerate(TOKENS_BY_HINT)}
# In training pages, this attribute is 1 on main content elements, and 0 on boilerplate nested inside them.
LABEL_ATTRIBUTE = "data-main"

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_TOKEN = {
    token: HINT_FLAGS[name]
    for name, tokens in TOKENS_BY_HINT.items()
    for token in tokens.split()
}
_IGNORED_TAGS = {
    *"html head b i u s em strong font tt code sub sup area base col embed img link meta param".split()
}
_IGNORED_TAGS |= {"source", "track", "wbr"}
_CONTROLS = {"input", "button", "select"}
_HIDDEN_TAGS = {
    "button",
    "select",
    "datalist",
    "template",
    "svg",
    "object",
    "video",
    "audio",
    "canvas",
}
# The open blocks that a start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_IMPLIED_END_TAGS |= {tag: {"dt", "dd"} for tag in ("dt", "dd")} | {
    tag: {"td", "th"} for tag in ("td", "th")
}
_MAX_CAPTION_CHARS = 30

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*>?
    | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
    | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes, such as "has-comments", which describe a property of the element rather than its role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class DomForest:
    """The nodes of several pages in document order. The subtree of node ``i`` is the slice ``i:end[i]``.

    A page's root is its own parent. ``caption`` holds the hint flags extracted from very short texts, and ``controls``
    counts the form controls directly inside a block.
    """

    parent: np.ndarray
    end: np.ndarray
    controls: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    caption: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    labelled_main: np.ndarray
    texts: list[str]


def parse_pages(pages: Iterable[str]) -> DomForest:
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html)
    return DomForest(
        *np.array(builder.nodes, np.int64).reshape(-1, 9).T.copy(), builder.texts
    )


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its contents."""

    tag: str
    block: int
    block_tag: str
    inline_hints: int = 0
    unseen: bool = False
    in_link: bool = False
    labelled_main: bool = False


class _ForestBuilder:
    _END, _CONTROLS = 1, 2

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._stack: list[_OpenElement] = []
        self._n_open: Counter = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def add_page(self, html: str) -> None:
        self._push(
            _OpenElement("", self._add_node(len(self.nodes), KIND_IDS["page"]), "")
        )
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if slash:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._add_text(text)
        self._end_tag("")

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _CONTROLS:
            self.nodes[self._stack[-1].block][self._CONTROLS] += 1
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self._end_run()
        kind = _KIND_BY_TAG.get(tag)
        if tag in ("br", "hr", "input") or (
            kind is None and tag != "a" and attributes.endswith("/")
        ):
            return
        hints, is_hidden, label = _parse_attributes(tag, attributes)
        if kind is not None:
            while (
                open_block := self._stack[-1].block_tag
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(open_block)
        parent = self._stack[-1]
        hints = hints | parent.inline_hints
        block = parent.block
        block_tag = parent.block_tag
        if kind is not None:
            self._end_run()
            hints, block, block_tag = 0, self._add_node(parent.block, kind, hints), tag
        elif tag in _HIDDEN_TAGS:
            block_tag = tag
        label = parent.labelled_main if label is None else label
        self._push(
            _OpenElement(
                tag,
                block,
                block_tag,
                hints,
                is_hidden or parent.unseen,
                tag == "a" or parent.in_link,
                label,
            )
        )

    def _end_tag(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag in ("p", "br"):
                self._end_run()
            return
        while True:
            closed = self._stack.pop()
            self._n_open[closed.tag] -= 1
            if not self._stack or closed.block != self._stack[-1].block:
                self._end_run()
                self.nodes[closed.block][self._END] = len(self.nodes)
            if closed.tag == tag:
                return

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._run.append((unescape(text), self._stack[-1]))

    def _end_run(self) -> None:
        if not self._run:
            return
        run, self._run = self._run, []
        if text := " ".join("".join([fragment for fragment, _ in run]).split()):
            hints, link_chars, labelled_main = -1, 0, False
            for fragment, element in run:
                if fragment := fragment.strip():
                    hints &= element.inline_hints
                    link_chars += element.in_link * len(fragment)
                    labelled_main |= element.labelled_main
            self._add_node(
                run[0][1].block,
                KIND_IDS["text"],
                hints,
                text,
                min(link_chars, len(text)),
                labelled_main,
            )

    def _add_node(
        self,
        parent: int,
        kind: int,
        hints=0,
        text="",
        link_chars=0,
        labelled_main=False,
    ) -> int:
        node_id = len(self.nodes)
        caption_hints = (
            _extract_hints(text) if 0 < len(text) <= _MAX_CAPTION_CHARS else 0
        )
        self.nodes.append(
            [
                parent,
                node_id + 1,
                0,
                kind,
                hints,
                caption_hints,
                len(text),
                link_chars,
                labelled_main,
            ]
        )
        self.texts.append(text)
        return node_id

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._n_open[element.tag] += 1


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> tuple[int, bool, bool | None]:
    """Return an element's hint flags, whether it is hidden, and its training label (None if unlabelled)."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = " ".join(
        [
            tag,
            *(
                values.get(name, "")
                for name in ("class", "id", "role", "itemprop", "aria-label")
            ),
        ]
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    label = values[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in values else None
    return _extract_hints(_MODIFIER.sub("", hint_text)), is_hidden, label


def _extract_hints(text: str) -> int:
    hints = 0
    for token in _TOKEN.findall(text):
        hints |= _HINT_BY_TOKEN.get(token.lower(), 0)
    return hints
