"""Synthetic labelled pages for training the default extractor when a corpus has no labelled pages of its own.

The pages combine common layouts at random: semantic tags or plain divs, informative or uninformative class names,
and boilerplate around and inside the article. The text is filler, since the model only sees structure and lengths.
"""

import math
import random
from collections.abc import Callable

from tillroll.llm.dom import TOKENS_BY_HINT, LABEL_ATTRIBUTE

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna a".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NAME_PATTERNS = ("{}", "{}", "{}", "site-{}", "{}-box", "{} wide", "x_{}_1")


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> list[str]:
    """Generate HTML pages with the main text marked by ``LABEL_ATTRIBUTE``. The output is deterministic."""
    return [_PageGenerator(f"{seed}/{i}").page() for i in range(n_pages)]


class _PageGenerator:
    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._semantic = self._one_of(0, 0, 0.5, 1, 1)
        self._telling = self._one_of(0, 0.6, 1, 1)
        self._busy = self._one_of(0, 0.3, 0.3, 0.6, 0.6, 1, 1, 1.3, 1.3)

    def page(self) -> str:
        if self._chance(0.05):
            builders = (self._notice, self._advert, self._sidebar, self._footer)
            parts = [
                self._menu(),
                self._one_of(self._form(), "<article></article>"),
                *(fn(True) for fn in builders),
            ]
            return self._wrapped("".join(part for part in parts if self._chance(0.7)))
        if self._chance(0.02):
            return f'<span {LABEL_ATTRIBUTE}="1">' + self._one_of(
                "{}", "<p>{}</p>"
            ).format(self._words(1, 200))
        trailing = self._some(
            self._social, self._sidebar, self._advert, self._form, chance=0.2
        )
        content = self._article() + trailing + self._some(self._comments, chance=0.5)
        if self._chance(0.5):
            tag = "main" if self._chance(self._semantic) else "div"
            content = self._element(
                tag, self._some(self._menu, chance=0.3) + content, self._name("content")
            )
        columns = [
            self._some(self._sidebar, chance=0.25),
            content,
            self._some(self._sidebar, chance=0.5),
        ]
        top = self._some(self._header, self._menu, chance=0.7) + self._some(
            self._notice, self._advert, chance=0.4
        )
        bottom = self._some(
            self._advert, self._form, self._notice, chance=0.2
        ) + self._some(self._footer, chance=1.5)
        body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.12):
            layout = self._one_of(
                "{}<table><tr>{}</table>{}",
                "<table><tr><td>{}</td><tr>{}<tr><td>{}</table>",
            )
            body = layout.format(
                top,
                "".join(f"<td>{column}</td>" for column in columns if column),
                bottom,
            )
        return self._one_of(*["<html><body>{}</body></html>"] * 5, "{}").format(
            self._wrapped(body)
        )

    def _article(self) -> str:
        paragraph_template = self._one_of(
            *["<p>{}</p>"] * 7, "<p>{}", "<div>{}</div>", "{}<br><br>"
        )
        max_words = self._one_of(4, 25, 80, 150, 150, 400)

        def build_blocks(max_paragraphs: int) -> str:
            blocks = [
                paragraph_template.format(self._prose(1 + max_words // 8, max_words))
            ]
            for _ in range(self._count(1, max_paragraphs) - 1):
                blocks.append(self._inset() if self._chance(0.2 * self._busy) else "")
                blocks.append(
                    self._intruder() if self._chance(0.12 * self._busy) else ""
                )
                blocks.append(
                    paragraph_template.format(
                        self._prose(self._one_of(1, 1 + max_words // 8), max_words)
                    )
                )
            return "".join(blocks)

        if self._chance(0.3):
            tag, attrs = self._one_of("section", "div", "div"), self._one_of(
                "", self._name("content")
            )
            heading = self._one_of("", "<h2>{}</h2>")
            sections = (
                heading.format(self._words(1, 8)) + build_blocks(5)
                for _ in range(self._count(2, 5))
            )
            body = "".join(
                self._element(tag, s, attrs) + self._some(self._intruder, chance=0.2)
                for s in sections
            )
        else:
            body = build_blocks(30)
        if self._chance(0.35):
            body = self._element("div", body, self._name("content"))

        title = self._one_of(
            *["<h1>{}</h1>"] * 7, "<h1><a>{}</a></h1>", "<h2>{}</h2>", ""
        ).format(self._words(1, 16))
        title += self._some(
            lambda: self._element(self._one_of("p", "div"), self._words(3, 30)),
            chance=0.25,
        )
        if "<h1>" in title and self._chance(0.25):
            title = self._element(
                "header" if self._chance(self._semantic) else "div",
                title,
                self._name("header"),
            )
        leading = self._some(self._intruder, chance=0.1)
        trailing = self._some(
            self._intruder, lambda: self._footer(True), self._comments, chance=0.15
        )
        tag = (
            self._one_of("article", "article", "article", "main")
            if self._chance(self._semantic)
            else "div"
        )
        # A span is not a block element, so it can label an article that has no container of its own.
        tag, attrs = (
            ("span", "") if self._chance(0.06) else (tag, self._name("content"))
        )
        if self._chance(0.06):
            attrs = f' class="post {self._one_of("comments-open", "ad-free", "sidebar-left", "share-ready")}"'
        return self._element(
            tag, leading + title + body + trailing, f'{attrs} {LABEL_ATTRIBUTE}="1"'
        )

    def _inset(self) -> str:
        """Generate main text other than a plain paragraph, such as a heading, list or table."""
        return self._one_of(
            lambda: self._element(self._one_of("h2", "h3"), self._words(1, 9)),
            lambda: self._element(
                "h2",
                (
                    self._words(1, 9)
                    if self._chance(0.8)
                    else self._caption("comments", 1)
                ),
            ),
            lambda: self._element(
                "ul", self._several(2, 7, lambda: f"<li>{self._prose(1, 25)}</li>")
            ),
            lambda: self._element(
                "blockquote", self._one_of("{}", "<p>{}</p>").format(self._words(5, 60))
            ),
            lambda: f"<p><a>{self._words(2, 20)}</a> {self._words(1, 6)}</p>",
            lambda: "<p>"
            + self._several(
                2, 5, lambda: f"{self._words(1, 5)} <a>{self._words(2, 8)}</a> "
            )
            + ".</p>",
            lambda: self._element("pre", self._words(3, 50)),
            lambda: f"<figure><img><figcaption>{self._words(3, 20)}</figcaption></figure>",
            lambda: self._element(
                "table",
                self._several(2, 4, lambda: "<tr>" + f"<td>{self._words(1, 6)}" * 3),
            ),
        )()

    def _intruder(self) -> str:
        """Generate in-article boilerplate, which must be identifiable by its tag, class, links or form controls."""
        builders = (self._advert, self._advert, self._notice, self._sidebar)
        return (
            self._one_of(*builders)(True)
            if self._chance(0.6)
            else self._one_of(self._social, self._menu, self._form)()
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _social(self) -> str:
        return self._part(
            "social",
            self._one_of("", self._caption("social") + " ")
            + self._links(self._one_of(2, 9)),
        )

    def _header(self) -> str:
        site_name = self._one_of("{}", "<a>{}</a>").format(self._words(1, 4))
        logo = self._element(self._one_of("h1", "div", "div"), site_name)
        extras = self._some(
            lambda: f"<p>{self._words(3, 20)}</p>", self._menu, self._form, chance=0.4
        )
        return self._part("header", logo + extras)

    def _footer(self, force_hint: bool = False) -> str:
        template = self._one_of("{}", "<p>{}</p>")
        lines = self._several(1, 3, lambda: template.format(self._prose(3, 50)))
        return self._part(
            "footer", self._some(self._menu, chance=0.4) + lines, force_hint
        )

    def _notice(self, force_hint: bool = False) -> str:
        action = self._one_of("<button>OK</button>", f" <a>{self._words(1, 3)}</a>", "")
        return self._part(
            "notice",
            self._one_of("{}", "<p>{}</p>").format(self._words(6, 70)) + action,
            force_hint,
        )

    def _advert(self, force_hint: bool = False) -> str:
        text = self._one_of(
            "{}", "<p>{}</p>", "<a>{}</a>", "<p>{} <a>sit amet</a></p>"
        ).format(self._words(2, 50))
        return self._part(
            "advert",
            self._one_of("", "", f"<div>{self._caption('advert')}</div>") + text,
            force_hint,
        )

    def _form(self) -> str:
        fields = (
            self._several(1, 3, lambda: f"<label>{self._words(1, 4)}</label><input>")
            + "<button>OK</button>"
        )
        return self._part(
            "form", self._one_of("", f"<p>{self._words(4, 40)}</p>") + fields
        )

    def _sidebar(self, force_hint: bool = False) -> str:
        tag = self._one_of("div", "li", "article" if self._semantic else "div")

        def build_teaser() -> str:
            return self._element(
                tag, f"<h4><a>{self._words(3, 9)}</a></h4><p>{self._words(8, 45)}</p>"
            )

        def build_widget() -> str:
            paragraphs = self._several(1, 3, lambda: f"<p>{self._prose(10, 90)}</p>")
            inner_html = self._one_of(
                self._links(10),
                self._links(4),
                self._several(2, 4, build_teaser),
                paragraphs,
            )
            return self._one_of("", f"<h3>{self._caption('sidebar')}</h3>") + inner_html

        return self._part(
            "sidebar",
            self._several(1, 2, lambda: self._wrapped(build_widget())),
            force_hint,
        )

    def _comments(self) -> str:
        tag = self._one_of("div", "div", "li", "article" if self._semantic else "div")
        attrs = self._one_of("", self._name("comments"))
        body_attrs = self._name("content")
        author = self._one_of(
            "<div>{}</div>",
            "<div><a>{}</a></div>",
            "<b>{}</b>",
            "<h4>{}</h4>",
            "<p>{}</p>",
            "",
        )
        body = self._one_of("{}", "{}", f"<div{body_attrs}>{{}}</div>")
        reply = self._one_of("", "", "<a>Reply</a>")

        def build_comment() -> str:
            text = self._several(1, 2, lambda: f"<p>{self._words(4, 130)}</p>")
            return self._element(
                tag, author.format(self._words(1, 5)) + body.format(text) + reply, attrs
            )

        thread = self._several(1, 9, build_comment)
        heading = self._one_of("", "<h2>{}</h2>", "<h3>{}</h3>").format(
            self._caption("comments")
        )
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._part(
            "comments",
            heading + thread + self._some(self._form, chance=0.3),
            not author + reply + attrs,
        )

    def _part(self, role: str, inner_html: str, force_hint: bool = False) -> str:
        tag = (
            _SEMANTIC_TAGS.get(role, self._one_of("div", "section"))
            if self._chance(self._semantic)
            else "div"
        )
        attrs = self._name(role, force_hint and tag in ("div", "section"))
        return self._element(tag, inner_html, f'{attrs} {LABEL_ATTRIBUTE}="0"')

    def _name(self, role: str, force_hint: bool = False) -> str:
        if force_hint or self._chance(self._telling):
            patterns = (
                _NAME_PATTERNS
                if role == "content"
                else (*_NAME_PATTERNS, "post-{}", "{}-content")
            )
            return f' class="{self._one_of(*patterns).format(self._one_of(*TOKENS_BY_HINT[role].split()))}"'
        return ""

    def _wrapped(self, html: str) -> str:
        """Wrap the HTML in a random number of layout divs, occasionally with a misleading class name."""
        while html and self._chance(0.3):
            role = self._one_of(
                "content", "content", "sidebar", "form", "advert", "menu"
            )
            html = self._element(
                "div", html, self._name(role) if self._chance(0.4) else ""
            )
        return html

    def _links(self, max_words: int) -> str:
        container, item = self._one_of(
            *[("<ul>{}</ul>", "<li>{}</li>")] * 2, ("{}", "{} | "), ("<p>{}</p>", "{} ")
        )
        return container.format(
            self._several(
                2, 7, lambda: item.format(f"<a>{self._words(1, max_words)}</a>")
            )
        )

    def _caption(self, role: str, chance: float = 0.6) -> str:
        return (
            self._one_of(*TOKENS_BY_HINT[role].split()).title()
            if self._chance(chance)
            else self._words(1, 3)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        if len(words) > 4 and self._chance(0.3 * self._busy):
            for i in self._random.sample(
                range(len(words)), self._count(1, len(words) // 3)
            ):
                words[i] = f"<a>{words[i]}</a>"
        return " ".join(words)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER_WORDS, k=self._count(min_words, max_words))
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self._count(min_count, max_count)))

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(
            builder() for builder in builders if self._chance(chance * self._busy)
        )

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution, which favours small values."""
        return max(
            min_count,
            int(
                math.exp(
                    self._random.uniform(math.log(min_count), math.log(max_count + 1))
                )
            ),
        )

    def _one_of(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, inner_html: str, attrs: str = "") -> str:
        return f"<{tag}{attrs}>{inner_html}</{tag}>"
