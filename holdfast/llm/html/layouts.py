"""Synthetic training pages with known main text, for layouts that cannot be labelled from markup."""

import random
import string
from collections.abc import Callable

# Semantic tag and common class names for each page region.
_REGIONS = {
    "menu": ("nav", "menu nav navbar main-menu site-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar page-header banner"),
    "footer": ("footer", "footer site-footer copyright legal post-footer"),
    "sidebar": ("aside", "sidebar side widget related related-posts trending"),
    "notice": ("dialog", "cookie-notice consent alert notice modal disclaimer"),
    "advert": ("aside", "ad ads advert ad-slot sponsored-content promo text-ad"),
    "form": ("form", "newsletter signup search-form login subscribe"),
    "share": ("aside", "share social share-buttons post-share"),
    "comments": ("section", "comments comment-list discussion replies post-comments"),
    "comment": ("article", "comment comment-body reply item c"),
    "article": (
        "article",
        "content post entry-content article-body story main-content text",
    ),
    "main": ("main", "main content primary container"),
    "headline": ("header", "entry-header post-title headline"),
    "frame": ("div", "page wrapper container row layout site-content with-sidebar"),
}


def made_up_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and main-text blocks."""
    page = _SyntheticPage(seed)
    return page.html(), page.main_blocks


class _SyntheticPage:
    def __init__(self, seed: int) -> None:
        self.draws = random.Random(seed)
        self.main_blocks: list[str] = []
        self.style = self.draws.choice(
            ["tags", "tags", "names", "names", "mixed", "mixed", "bare"]
        )
        self.paragraph_tag = self.draws.choice(["p"] * 7 + ["div"])
        self.paragraph_words = self.draws.choice([4, 15, 40, 40, 80, 150])
        self.vocabulary = [
            "".join(self.draws.choices(string.ascii_lowercase, k=2 + i % 8))
            for i in range(200)
        ]

    def html(self) -> str:
        if self.chance(0.1):
            return self.note()
        main_column = (
            self.article() if self.style == "bare" or self.chance(0.95) else ""
        )
        if self.chance(0.06):
            return main_column
        main_column = self.some(0.15, self.advert, self.menu) + main_column
        main_column += self.some(
            0.25, self.share, self.advert, self.comments, self.form
        )
        if self.chance(0.45):
            main_column = self.region("main", main_column)
        columns = [
            self.some(0.25, self.sidebar),
            main_column,
            self.some(0.35, self.sidebar),
        ]
        if self.chance(0.12):
            cells = "".join(f"<td>{column}</td>" for column in columns if column)
            columns = [f"<table><tr>{cells}</tr></table>"]
        elif self.chance(0.3):
            columns = [self.region("frame", "".join(columns))]
        before = self.some(0.55, self.notice, self.header, self.menu, self.advert)
        after = self.some(0.2, self.comments, self.form, self.notice) + self.some(
            0.8, self.footer
        )
        body = before + "".join(columns) + after
        if self.chance(0.03):
            return f"<form>{body}</form>"
        return self.region("frame", body) if self.chance(0.3) else body

    def chance(self, probability: float) -> bool:
        return self.draws.random() < probability

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def several(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self.draws.randint(1, max_count)))

    def words(self, max_words: int) -> str:
        count = self.draws.randint(1 + max_words // 8, max_words)
        return " ".join(self.draws.choices(self.vocabulary, k=count))

    def prose(self, length_hint: int) -> str:
        clauses = [
            self.words(min(length_hint, 14))
            for _ in range(self.draws.randint(1, 1 + length_hint // 8))
        ]
        return ", ".join(clauses) + self.draws.choice([".", ".", ""])

    def region(self, kind: str, inner_html: str, marked: bool = False) -> str:
        """Wrap a region in its semantic tag, an element with a typical class name, or a plain div."""
        tag, class_names = _REGIONS[kind]
        style = self.style
        if style == "mixed":
            style = self.draws.choice(["tags", "tags", "names", "names", "bare"])
        if style == "bare" and not marked:
            return f"<div>{inner_html}</div>"
        if style == "tags" and tag != "section" and self.chance(0.6):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if style == "tags" and self.chance(0.5) else "div"
        return f'<{tag} class="{self.draws.choice(class_names.split())}">{inner_html}</{tag}>'

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.draws.randint(2, 8))]
        if self.chance(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.draws.choice([" ", " | "]).join(links)

    def blurb(self, length_hint: int = 30) -> str:
        text = f"{self.prose(length_hint)} {self.some(0.3, self.link)}"
        return f"<p>{text}</p>" if self.chance(0.6) else text

    def caption(self) -> str:
        return f"<h3>{self.words(3)}</h3>"

    def button(self) -> str:
        return f"<button>{self.words(2)}</button>"

    def menu(self) -> str:
        return self.region("menu", self.links())

    def header(self) -> str:
        site_name = self.link() if self.chance(0.5) else self.words(4)
        tag = self.draws.choice(["h1", "h2", "div"])
        extras = self.some(0.4, lambda: self.blurb(10), self.menu)
        return self.region("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def footer(self) -> str:
        return self.region(
            "footer", self.several(2, self.blurb) + self.some(0.5, self.links)
        )

    def sidebar(self, marked: bool = False) -> str:
        def build_teaser() -> str:
            return self.region("article", f"<h3>{self.link(8)}</h3>{self.blurb(15)}")

        builders = [
            lambda: self.links(8),
            lambda: self.blurb(70),
            lambda: self.several(4, build_teaser),
        ]
        inner_html = self.some(0.6, self.caption) + self.several(
            2, self.draws.choice(builders)
        )
        return self.region("sidebar", inner_html, marked)

    def notice(self, marked: bool = False) -> str:
        return self.region(
            "notice", self.blurb(45) + self.some(0.5, self.button), marked
        )

    def advert(self, marked: bool = False) -> str:
        return self.region(
            "advert", self.link(10) if self.chance(0.3) else self.blurb(), marked
        )

    def share(self, marked: bool = False) -> str:
        return self.region("share", self.links(), marked)

    def form(self, marked: bool = False) -> str:
        fields = self.several(3, lambda: f"<label>{self.words(3)}</label><input>")
        return self.region(
            "form", self.some(0.5, self.blurb) + fields + self.button(), marked
        )

    def comments(self, marked: bool = False) -> str:
        def build_comment() -> str:
            author = self.some(0.7, lambda: f"<div>{self.link()} {self.words(3)}</div>")
            return self.region(
                "comment", author + self.several(2, lambda: self.blurb(90))
            )

        inner_html = self.some(0.6, self.caption) + self.several(8, build_comment)
        return self.region("comments", inner_html, marked or self.chance(0.85))

    def main_text(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if self.chance(0.25):
            start = self.draws.randrange(len(words))
            end = start + self.draws.randint(0, min(len(words) // 2, 10))
            words[start:end] = ['<a href="/">', *words[start:end], "</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<hr>"

    def paragraph(self) -> str:
        return self.main_text(self.paragraph_tag, self.prose(self.paragraph_words))

    def note(self) -> str:
        return self.main_text(
            self.draws.choice(["", "p", "div"]), self.prose(self.paragraph_words)
        )

    def section(self) -> str:
        heading = self.some(0.6, lambda: self.main_text("h2", self.words(7)))
        text = self.several(4, self.paragraph if self.chance(0.7) else self.note)
        return f"<section>{heading}{text}</section>"

    def passage(self) -> str:
        def build_table_row() -> str:
            return f"<tr>{self.several(4, lambda: self.main_text('td', self.words(3)))}</tr>"

        boilerplate_builders = [
            self.advert,
            self.share,
            self.sidebar,
            self.form,
            self.notice,
        ]
        block_builders = [
            lambda: self.main_text("h2", self.words(7)),
            lambda: self.main_text("h3", self.words(4)),
            lambda: self.main_text("pre", self.words(30)),
            self.note,
            lambda: f"<ul>{self.several(6, lambda: self.main_text('li', self.words(12)))}</ul>",
            lambda: f"<table>{self.several(4, build_table_row)}</table>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            self.section,
            lambda: self.draws.choice(boilerplate_builders)(marked=True),
            lambda: self.advert(marked=True),
        ]
        return (
            self.paragraph()
            if self.chance(0.7)
            else self.draws.choice(block_builders)()
        )

    def article(self) -> str:
        if self.chance(0.12):
            body = self.note()
        elif self.chance(0.15):
            body = self.section() + self.several(3, self.section)
        else:
            body = self.paragraph() + self.several(
                self.draws.choice([1, 4, 8, 20]), self.passage
            )
        if self.chance(0.25):
            body = self.region("article", body)
        heading_tag = self.draws.choice(["h1"] * 4 + ["h2"])
        title = self.some(0.85, lambda: self.main_text(heading_tag, self.words(10)))
        if self.chance(0.08):
            return title + body
        if body.startswith("<section>") and self.chance(0.5):
            title, body = "", body.replace("<section>", f"<section>{title}", 1)
        if title and self.chance(0.2):
            title = self.region("headline", title)
        footer = self.some(0.12, lambda: self.share(True), lambda: self.comments(True))
        return self.region(
            "article" if self.chance(0.85) else "main", title + body + footer
        )
