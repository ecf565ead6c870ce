"""Generate synthetic labeled pages to train the extractor when a corpus has no labeled data.

Each page is a random layout of common site sections filled with placeholder text. A section may
have a semantic tag, a descriptive class name or neither, so the model learns from structure and
text density as well as from names.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from modulelake.llm.dom import LABEL_ATTRIBUTE
from modulelake.sources.records import expand_records, register_pickle_by_value

# Maps each page section to its semantic tag (if any) and its typical CSS class names.
_PAGE_SECTIONS = {
    "article": ("article", "post entry article-body story post-content content"),
    "main": ("main", "main content main-column"),
    "menu": ("nav", "menu main-nav breadcrumbs pagination"),
    "header": ("header", "site-header masthead topbar"),
    "footer": ("footer", "site-footer footer-content copyright"),
    "side": ("aside", "sidebar related-posts widget"),
    "form": ("form", "newsletter search-box signup"),
    "advert": (None, "ad ad-slot sponsored-content promo banner"),
    "notice": (None, "cookie-banner consent notice"),
    "comments": (None, "comments post-comments discussion"),
    "extra": (None, "share post-meta byline tags"),
}
_NEUTRAL_NAMES = ("", "", "box", "row", "col-8", "wrap", "x1f")
_WRAPPER_NAMES = (
    *_NEUTRAL_NAMES,
    "page has-sidebar",
    "site-content",
    "nav-open",
    "main",
)


class _SyntheticPage:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.tagged = self.random.choice([0, 0, 0.6, 1, 1])
        self.named = self.random.choice([0, 0.7, 1, 1])
        self.box = self.random.choice(("div",) * 6 + ("section", "td"))
        self.busy = self.random.choice([0.25, 0.6, 1])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def sometimes(self, probability: float, render) -> str:
        return render() if self.chance(probability * self.busy) else ""

    def several(self, low: int, high: int, render) -> str:
        return "".join(render() for _ in range(self.number(low, high)))

    def number(self, low: int, high: int) -> int:
        """Sample a log-uniform integer in [low, high], favoring small values."""
        return int(low * ((high + 1) / low) ** self.random.random())

    def words(self, low: int, high: int) -> str:
        return " ".join(
            self.random.choices(("of", "word", "syllable"), k=self.number(low, high))
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(2, 8, lambda: self.link(max_words))
        return (
            f"<ul>{self.several(1, 8, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def line(self, low: int, high: int) -> str:
        text = self.words(low, high) + self.link() * self.chance(0.3)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def part(
        self, section: str, inner_html: str, main: bool = False, telling: bool = False
    ) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        tag = tag if tag and self.chance(self.tagged) else self.box
        use_semantic_class = (
            self.chance(0.3) if tag != self.box else telling or self.chance(self.named)
        )
        classes = self.random.choice(
            classes.split() if use_semantic_class else _NEUTRAL_NAMES
        )
        element = f'<{tag} class="{classes}" {LABEL_ATTRIBUTE}="{main:d}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def wrapped(
        self, inner_html: str, classes: tuple[str, ...] = _NEUTRAL_NAMES
    ) -> str:
        while self.chance(0.25):
            inner_html = (
                f'<div class="{self.random.choice(classes)}">{inner_html}</div>'
            )
        return inner_html

    def form(self, telling: bool = False) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        return self.part("form", self.line(3, 25) + fields, telling=telling)

    def side(self, telling: bool = False) -> str:
        def render_widget() -> str:
            heading = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6)
            body = self.links(10) if self.chance(0.6) else self.line(5, 90)
            return self.wrapped(heading + body)

        return self.part("side", self.several(1, 3, render_widget), telling=telling)

    def comments(self, telling: bool = False) -> str:
        tag = self.random.choice(("div", "li", "article" if self.tagged else "div"))
        class_name = "comment" * self.chance(self.named * 0.7)
        author = self.random.choice(
            ["", self.link(), "<b>word</b> ", "<div>of syllable</div>"]
        )

        def render_comment() -> str:
            body = self.several(1, 2, lambda: self.line(3, 150))
            return f'<{tag} class="{class_name}">{author}{body}</{tag}>'

        heading = f"<h2>{self.words(1, 2)}</h2>" * self.chance(0.6)
        return self.part(
            "comments", heading + self.several(1, 8, render_comment), telling=telling
        )

    def insert(self) -> str:
        """Generate in-article boilerplate that can be identified only by its markup."""
        return self.random.choice(
            [
                lambda: self.part("advert", self.line(2, 60), telling=True),
                lambda: self.part("notice", self.line(5, 40), telling=True),
                lambda: self.part(
                    "extra",
                    self.links() if self.chance(0.5) else self.line(2, 9),
                    telling=True,
                ),
                lambda: self.part("footer", self.line(2, 30), telling=True),
                lambda: self.part("menu", self.links(8)),
                lambda: self.side(telling=True),
                lambda: self.form(telling=True),
                lambda: f'<p class="ad" {LABEL_ATTRIBUTE}="0">{self.words(2, 40)}</p>',
                lambda: f'<div hidden {LABEL_ATTRIBUTE}="0">{self.line(2, 60)}</div>',
            ]
        )()

    def block(self, tag: str) -> str:
        draw = self.random.random()
        if draw < 0.08:
            return f"<h2>{self.words(1, 10)}</h2>"
        if draw < 0.13:
            return f"<ul>{self.several(1, 6, lambda: f'<li>{self.words(1, 60)}</li>')}</ul>"
        if draw < 0.16:
            return f"<blockquote>{self.line(4, 80)}</blockquote>"
        if draw < 0.18:
            return f"<table><tr>{self.several(1, 6, lambda: f'<td>{self.words(1, 30)}')}</table>"
        if draw < 0.2:
            return f"<figure><img><figcaption>{self.words(2, 20)}</figcaption></figure>"
        text = self.words(1, 200) if self.chance(0.3) else self.words(15, 200)
        while self.chance(0.2):
            text += f" {self.link(8)}{self.words(1, 30)}"
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<br>"

    def article(self) -> str:
        tag = self.random.choice(("p",) * 6 + ("div", ""))
        title_tag = "h1" if self.chance(0.85) else "h2"
        title = (
            f'<{title_tag} {LABEL_ATTRIBUTE}="1">{self.words(1, 14)}</{title_tag}>'
            * self.chance(0.88)
        )
        if title and self.chance(0.2):
            title = self.part(
                "header", title + self.part("extra", self.line(2, 8), telling=True)
            )

        def render_blocks(max_blocks: int) -> str:
            return self.several(
                1,
                max_blocks,
                lambda: self.block(tag) + self.sometimes(0.2, self.insert),
            )

        has_sections = self.chance(0.2)
        body = (
            self.several(2, 6, lambda: f"<div>{render_blocks(4)}</div>")
            if has_sections
            else render_blocks(16)
        )
        body = self.wrapped(body, (*_NEUTRAL_NAMES, "entry-content"))
        body += self.sometimes(0.2, lambda: self.comments(telling=True))
        if self.chance(0.12):
            return title + self.part("article", body, main=True)
        return self.part("article", title + body, main=True)

    def html(self) -> str:
        def render_ad() -> str:
            return self.part("advert", self.line(2, 60))

        def render_notice() -> str:
            return self.part(
                "notice", self.line(6, 50) + "<button>of</button>" * self.chance(0.5)
            )

        def render_header() -> str:
            logo = f"<h1>{self.link()}</h1>" if self.chance(0.3) else self.line(1, 15)
            return self.part(
                "header", logo + self.part("menu", self.links()) * self.chance(0.5)
            )

        content = self.article() * self.chance(0.96) + self.sometimes(
            0.6, self.comments
        )
        columns = [
            self.part("main", content) if self.chance(0.4) else self.wrapped(content)
        ]
        top_sections = [
            self.part("menu", self.links()) * self.chance(0.8),
            render_ad() * self.chance(0.5),
        ]
        top_sections += [
            self.sometimes(1, render_header),
            self.sometimes(0.4, render_notice),
        ]
        columns += [self.sometimes(0.8, self.side), self.sometimes(0.3, render_ad)]
        self.random.shuffle(top_sections)
        self.random.shuffle(columns)
        footer = self.several(1, 2, lambda: self.line(3, 60)) + self.sometimes(
            0.6, self.links
        )
        page = "".join(top_sections) + self.wrapped("".join(columns), _WRAPPER_NAMES)
        page += self.sometimes(0.4, self.form) + self.part(
            "footer", footer
        ) * self.chance(0.9)
        page = self.wrapped(page, _WRAPPER_NAMES) + self.sometimes(0.3, render_notice)
        return f"<html><body>{f'<form>{page}</form>' if self.chance(0.04) else page}</body></html>"


def generate_synthetic_page(seed: int) -> str:
    """Generate one labeled HTML page, deterministic for a given seed."""
    return _SyntheticPage(seed).html()


def generate_synthetic_pages(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with ``count`` labeled pages in an ``html`` column."""
    return expand_records(
        spark.range(count),
        lambda seed: [{"html": generate_synthetic_page(seed)}],
        ["id"],
        [],
        "html STRING",
    )


register_pickle_by_value(__name__)
