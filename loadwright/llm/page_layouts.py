"""Synthetic pages in common layouts, for training the extraction model without labelled data.

Each page uses semantic tags, descriptive class names, a mix of both, or opaque names, so the model
must learn an article's structure as well as its markup. Some names are misleading, such as a post
whose classes list its topics or a wrapper named after the sidebar. The text is placeholder content,
since the model only uses its length.
"""

import random

from loadwright.llm.page_features import WORD_GROUPS

# The attribute that marks an element of a labelled page as main text.
MAIN_CONTENT_ATTRIBUTE = "data-main"


def generate_synthetic_pages(count: int) -> list[str]:
    return [_LayoutGenerator(seed).page() for seed in range(count)]


class _LayoutGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._tags, self._names = self.choice(
            [(1, 0), (1, 0.9), (0, 1), (0.6, 0.6), (0, 0.4), (0, 0)]
        )
        self._clutter = self.choice([0.1, 0.5, 1, 1, 1])
        self._paragraph_tag = "p" if self._chance(0.85) else "div"
        self._misleading = self.choice([0, 0, 0.25, 0.7])

    def page(self) -> str:
        main_column = self._some(
            0.15, self._menu, self._advert
        ) + self._article() * self._chance(0.97)
        main_column += self._some(
            0.35, self._related, self._comments, self._form, self._advert
        )
        main_column = (
            self._box("main", "content", main_column)
            if self._chance(0.5)
            else main_column
        )
        columns = [
            main_column,
            self._some(0.55, self._sidebar),
            self._some(0.15, self._sidebar),
        ]
        columns = list(filter(None, self.sample(columns, 3)))
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = self._some(0.55, self._notice, self._masthead, self._menu, self._advert)
        body += self._wrapped("".join(columns), 0.45)
        body += self._some(0.2, self._advert, self._notice) + self._some(
            0.85, self._footer
        )
        if self._chance(0.04):
            body = f"<form>{body}</form>"
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def _article(self) -> str:
        tag = self.choice(["h1"] * 6 + ["h2"])
        title = self._headline(tag, 14) if self._chance(0.85) else ""
        count = self.choice([0 if title else 1, 1, 1, 2, 3, 4, 5, 6, 8, 12, 25])
        blocks = [
            self._paragraph() if self._chance(0.8) else self._inset()
            for _ in range(count)
        ]
        if count > 3 and self._chance(0.35):
            make_boilerplate = self.choice([self._advert, self._related, self._form])
            blocks.insert(
                self.randrange(1, count), make_boilerplate(force_semantic=True)
            )
        if count > 3 and self._chance(0.15):
            tag = self.choice(["section", "div"])
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + 3])}</{tag}>"
                for i in range(0, count, 3)
            ]
        while self._chance(0.3):
            blocks.insert(self.randint(len(blocks) // 2, len(blocks)), self._chapter())
        body = "".join(blocks)
        body = self._box("div", "content", body) if self._chance(0.3) else body
        for factory in (self._menu, self._footer, self._related, self._comments):
            body += factory(force_semantic=True) if self._chance(0.12) else ""
        if not self._tags and self._chance(0.25):
            return title + body
        if self._chance(0.1):
            return title + self._box("article", "content", body)
        title = (
            self._box("header", "header", title)
            if title and self._chance(0.15)
            else title
        )
        return self._wrapped(self._box("article", "content", title + body))

    def _headline(self, tag: str, max_words: int) -> str:
        return f"<{tag}{self._anchor()} {MAIN_CONTENT_ATTRIBUTE}>{self._text(1, max_words, 0.2)}</{tag}>"

    def _chapter(self) -> str:
        content = self._headline(self.choice(["h2", "h3"]), 6) * self._chance(0.85)
        content += self._repeat(1, 3, self._paragraph)
        tag = self.choice(["section", "section", "div", None])
        return f"<{tag}{self._anchor()}>{content}</{tag}>" if tag else content

    def _anchor(self) -> str:
        """Generate an optional heading slug id, which may contain boilerplate keywords."""
        words = self.choice([WORD_GROUPS["furniture"], "topic"]).split()
        return (
            f' id="{self.choice(words)}{"-topic" * self.randint(1, 2)}"'
            * self._chance(0.5)
        )

    def _paragraph(self) -> str:
        text = self._text(
            *self.choice([(1, 8), (8, 40), (20, 90), (20, 90), (60, 300)]), 0.9
        )
        if self._chance(0.25):
            text = f"{self._text(3, 30, 0)} {self._link(1, 6)} {text}"
        return f"<{self._paragraph_tag} {MAIN_CONTENT_ATTRIBUTE}>{text}</{self._paragraph_tag}>"

    def _inset(self) -> str:
        def make_row() -> str:
            return f"<tr>{self._repeat(2, 3, lambda: f'<td>{self._text(1, 5, 0)}</td>')}</tr>"

        tag, content = self.choice(
            [
                ("h2", self._text(1, 9, 0.2)),
                ("h3", self._text(1, 9, 0.2)),
                (
                    "ul",
                    self._repeat(2, 5, lambda: f"<li>{self._text(2, 25, 0.5)}</li>"),
                ),
                ("blockquote", f"<p>{self._text(5, 50)}</p>"),
                (
                    self.choice(["pre", "blockquote", "div", "span"]),
                    self._text(10, 120, 0.7),
                ),
                ("figure", f"<img><figcaption>{self._text(3, 15)}</figcaption>"),
                ("table", self._repeat(2, 3, make_row)),
            ]
        )
        return f"<{tag} {MAIN_CONTENT_ATTRIBUTE}>{content}</{tag}>"

    def _masthead(self) -> str:
        tag = self.choice(["h1", "h2", "div", "p"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._text(1, 4, 0)
        content = f"<{tag}>{site_name}</{tag}>" + self._some(
            0.4, self._remark, self._menu, self._form
        )
        return self._box("header", "header", content)

    def _menu(self, force_semantic: bool = False) -> str:
        return self._box("nav", "furniture", self._links(3), force_semantic)

    def _related(self, force_semantic: bool = False) -> str:
        def make_teaser() -> str:
            return f"<div><h4>{self._link(3, 10)}</h4>{self._remark()}</div>"

        content = (
            self._links(12) if self._chance(0.6) else self._repeat(2, 4, make_teaser)
        )
        return self._box(
            "aside",
            "furniture",
            self._some(0.7, self._heading) + content,
            force_semantic,
        )

    def _sidebar(self) -> str:
        parts = self._some(
            0.45, self._related, self._advert, self._form, self._remark, self._heading
        )
        return self._box(
            "aside", "furniture", parts + self._some(0.8, lambda: self._links(5))
        )

    def _advert(self, force_semantic: bool = False) -> str:
        content = self.choice([self._text(2, 40), self._link(3, 12), self._remark()])
        return self._box(
            self.choice(["div", "div", "aside"]), "furniture", content, force_semantic
        )

    def _notice(self) -> str:
        content = self.choice([self._remark(), self._text(6, 45)]) + self._some(
            0.5, self._link
        )
        return self._box("div", "furniture", content)

    def _form(self, force_semantic: bool = False) -> str:
        content = self._some(0.5, self._heading, self._remark)
        content += f"<label>{self._text(1, 4, 0)}</label>"
        return f"<form>{content}<input><button>Send</button></form>"

    def _comments(self, force_semantic: bool = False) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        make_byline = self.choice([self._link, lambda: self._text(1, 5, 0), str])
        make_reply_link = self.choice([self._link, str])

        def make_comment() -> str:
            body = self._repeat(1, 2, lambda: f"<p>{self._text(3, 80)}</p>")
            return self._box(
                tag, "comments", f"<div>{make_byline()}</div>{body}{make_reply_link()}"
            )

        content = self._some(0.7, self._heading) + self._repeat(1, 6, make_comment)
        return self._box(
            "section", "comments", content + self._some(0.3, self._form), force_semantic
        )

    def _footer(self, force_semantic: bool = False) -> str:
        content = self._some(0.5, lambda: self._links(3), self._remark) + self._text(
            2, 35, 0.6
        )
        return self._box("footer", "furniture", content, force_semantic)

    def _box(
        self, tag: str, group: str, content: str, force_semantic: bool = False
    ) -> str:
        """Build an element that may have a semantic tag or name; `force_semantic` ensures one."""
        tag = tag if self._chance(self._tags) else "div"
        name = f"x{self.randrange(99)}"
        if (
            self._chance(self._names)
            or (force_semantic or self._tags == 1)
            and tag in ("div", "section")
        ):
            name = self.choice(WORD_GROUPS[group].split())
            if self._chance(0.25):
                suffix_group = self.choice(["layout", "content", group])
                name += "-" + self.choice(WORD_GROUPS[suffix_group].split())
        if group == "content":
            return f'<{tag} class="{self._misnamed(name)}">{self._wrapped(content, 0.15)}</{tag}>'
        name += " x" * self.choice([0, 0, 0, 1, 3])
        # Avoid multi-word ids, which would look like article section anchors.
        attribute = "id" if name.isalpha() and self._chance(0.3) else "class"
        return (
            f'<{tag} {attribute}="{name}">{self._wrapped(content, 0.15, False)}</{tag}>'
        )

    def _wrapped(
        self, content: str, probability: float = 0.35, allow_misleading: bool = True
    ) -> str:
        while self._chance(probability):
            names = [*WORD_GROUPS["layout"].split(), "content", "has-sidebar"]
            name = self.choice(names) if self._chance(self._names) else "x"
            name = self._misnamed(name) if allow_misleading else name
            content = f'<div class="{name}">{content}</div>'
        return content

    def _misnamed(self, name: str) -> str:
        if not self._chance(self._misleading):
            return name
        word = self.choice(
            WORD_GROUPS[self.choice(["furniture"] * 3 + ["comments"])].split()
        )
        return self.choice(
            [f"{name} x-{word}", f"{name} {word}-x", f"{name}-{word}", f"{word} x"]
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(2, 8, lambda: self._link(1, max_words) + " | ")
        return f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4, 0.1)}</h3>"

    def _remark(self) -> str:
        return f"<p>{self._text(4, 45)}</p>"

    def _link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f'<a href="#">{self._text(min_words, max_words, 0.15)}</a>'

    def _text(
        self, min_words: int, max_words: int, period_probability: float = 0.85
    ) -> str:
        words = self.choices(
            ["so", "text", "filler", "placeholder"],
            k=self.randint(min_words, max_words),
        )
        return " ".join(words) + "." * self._chance(period_probability)

    def _some(self, probability: float, *factories) -> str:
        """Join fragments in random order, including each with `probability` times `_clutter`."""
        shuffled = self.sample(factories, len(factories))
        return "".join(
            factory()
            for factory in shuffled
            if self._chance(probability * self._clutter)
        )

    def _repeat(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
