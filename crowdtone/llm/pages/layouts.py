"""Synthetic training data for the default extractor: common page layouts with random words.

Pages vary in their sections, in section order and size, and in how informative the markup is:
landmark elements, semantic class names, or unlabeled containers.
"""

import random
import string
from collections.abc import Callable, Iterator

from crowdtone.llm.pages.features import CUES

_NAMES = {
    section: [word for word in words.split() if word[0] != "<"]
    for section, words in CUES.items()
}
_LANDMARKS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
}
_WRAPPER_NAMES = [
    "",
    "",
    "container",
    "page",
    "wrap",
    "row",
    "content",
    "main",
    "sidebar-right",
]


def generate_annotated_layouts(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `count` synthetic pages as `(html, main_text)` pairs."""
    rng = random.Random(seed)
    word_lengths = rng.choices(range(3, 9), k=5000)
    lexicon = [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in word_lengths
    ]
    for _ in range(count):
        page = _SyntheticPage(rng, lexicon)
        yield page.html(), " ".join(page.main_text)


class _SyntheticPage:
    def __init__(self, rng: random.Random, lexicon: list[str]) -> None:
        self._draws, self._lexicon = rng, lexicon
        self._landmarks = rng.choice([0, 0, 0.5, 1, 1])
        self._telling_names = rng.choice([0, 0, 0.6, 1, 1, 1])
        self._paragraph_words = rng.choice([4, 15, 40, 80, 150, 600])
        self.main_text: list[str] = []

    def html(self) -> str:
        top = self._some(
            {self._notice: 0.3, self._header: 0.6, self._menu: 0.7, self._advert: 0.3}
        )
        after_article = self._some(
            {self._meta: 0.2, self._related: 0.3, self._comments: 0.4}
        )
        columns = [
            self._wrap(self._article() + after_article),
            self._some({self._sidebar: 0.5}),
        ]
        self._draws.shuffle(columns)
        bottom = self._some({self._advert: 0.2, self._form: 0.2, self._footer: 0.8})
        if self._maybe(0.04):
            self.main_text.clear()
            return self._menu() + top + self._some({self._sidebar: 0.4}) + bottom
        if self._maybe(0.12):
            rows = (top, "<td>".join(columns), bottom)
            return f"<table>{''.join(f'<tr><td>{row}' for row in rows if row)}</table>"
        middle = self._wrap("".join(columns))
        if self._maybe(0.08):
            self.main_text.clear()
            return self._some({self._headline: 0.5}) + self._body()
        return self._wrap(top + middle + bottom + self._some({self._notice: 0.15}))

    def _article(self) -> str:
        head = self._some({self._headline: 0.85, self._meta: 0.2})
        if head and self._maybe(0.2):
            head = self._part("header", head)
        body = self._body()
        if self._maybe(0.3):
            body = self._named("div", "content", body)
        tail = self._some({self._meta: 0.15, self._footer: 0.1, self._comments: 0.15})
        article = self._part("content", head + body + tail)
        if self._maybe(0.1):
            article += self._some({self._advert: 0.7}) + self._part(
                "content", self._body()
            )
        return (
            f"<main>{article}</main>" if self._maybe(0.3 * self._landmarks) else article
        )

    def _body(self) -> str:
        tag = self._draws.choice(["p"] * 8 + ["div", ""])
        blocks = []
        for _ in range(self._draws.choice([1, 1, 2, 3, 4, 6, 10, 24])):
            text = self._main(3 if self._maybe(0.15) else self._paragraph_words)
            blocks.append(f"<{tag}>{text}</{tag}>" if tag else f"{text}<br>")
            blocks.append(self._some({self._inset: 0.25, self._interruption: 0.12}))
        return (
            f"<section>{''.join(blocks)}</section>"
            if self._maybe(0.1)
            else "".join(blocks)
        )

    def _inset(self) -> str:
        outer, inner, max_items = self._draws.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("{}", "<blockquote>{}</blockquote>", 1),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 5),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4),
                ("<table>{}</table>", "<tr><td>{}</td></tr>", 4),
            ]
        )
        max_words = self._draws.choice([2, 8, 25])
        return outer.format(
            self._several(lambda: inner.format(self._main(max_words)), max_items)
        )

    def _interruption(self) -> str:
        """Generate in-article boilerplate that only its markup distinguishes from the main text."""
        saved_probability, self._telling_names = self._telling_names, 1
        factories = [
            self._advert,
            self._advert,
            self._related,
            self._form,
            self._notice,
            self._sidebar,
        ]
        html, self._telling_names = self._draws.choice(factories)(), saved_probability
        return html

    def _headline(self) -> str:
        tag = self._draws.choice(["h1"] * 5 + ["h2"])
        return f"<{tag}>{self._main(12)}</{tag}>"

    def _main(self, max_words: int) -> str:
        self.main_text.append(self._words(max_words))
        words = self.main_text[-1].split()
        if self._maybe(0.2):
            num_links = round(
                len(words) * self._draws.choice([0.1, 0.1, 0.2, 0.3, 0.6, 1])
            )
            for index in self._draws.sample(range(len(words)), num_links):
                words[index] = f"<a>{words[index]}</a>"
        return " ".join(words)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        brand = self._draws.choice(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "{}"]
        )
        extra_html = self._some({lambda: self._blurb(12): 0.4, self._menu: 0.5})
        return self._part("header", brand.format(self._words(3)) + extra_html)

    def _footer(self) -> str:
        legal_notice = self._blurb(25, self._draws.choice(["© ", ""]))
        return self._part(
            "footer", self._some({lambda: self._links(2): 0.4}) + legal_notice
        )

    def _sidebar(self) -> str:
        widget_probabilities = {
            self._title: 0.6,
            lambda: self._blurb(70): 0.6,
            self._advert: 0.2,
        }
        return self._part(
            "sidebar", self._some({**widget_probabilities, lambda: self._links(6): 0.7})
        )

    def _related(self) -> str:
        def make_teaser() -> str:
            tag = "article" if self._maybe(0.3 * self._landmarks) else "div"
            return f"<{tag}><h3><a>{self._words(8)}</a></h3>{self._blurb(25)}</{tag}>"

        entries = self._several(make_teaser, 3) if self._maybe(0.4) else self._links(8)
        return self._part("sidebar", self._some({self._title: 0.7}) + entries)

    def _comments(self) -> str:
        tag = self._draws.choice(["div", "div", "li", "article"])
        author = self._draws.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        reply = self._draws.choice(["", "<a>Reply</a>"])
        max_words = self._draws.choice([15, 50, 150])
        section = self._draws.choice(["comments", None])

        def make_comment() -> str:
            content = author.format(self._words(2)) + self._blurb(max_words)
            return self._named(tag, section, content + reply)

        thread = self._several(make_comment, 5)
        if section and self._telling_names == 1 and self._maybe(0.2):
            return thread
        thread = self._some({self._title: 0.6}) + thread + self._some({self._form: 0.2})
        return self._named(self._draws.choice(["div", "section"]), "comments", thread)

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(45) + self._some({lambda: self._links(2): 0.3})
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._blurb(30) if self._maybe(0.7) else self._links(8)
        )

    def _form(self) -> str:
        return f"<form>{self._some({self._title: 0.4})}{self._blurb(25)}<input></form>"

    def _meta(self) -> str:
        class_name = self._draws.choice(_NAMES["meta"])
        if self._maybe(0.4):
            return self._part("meta", self._links(1))
        tag = self._draws.choice(["p", "div"])
        return f'<{tag} class="{class_name}">{self._words(6)}</{tag}>'

    def _title(self) -> str:
        return "<{0}>{1}</{0}>".format(self._draws.choice(["h2", "h3"]), self._words(3))

    def _blurb(self, max_words: int, prefix: str = "") -> str:
        text = prefix + self._words(max_words)
        return f"<p>{text}</p>" if self._maybe(0.7) else text

    def _links(self, max_words: int) -> str:
        inline_templates = [("<p>{}</p>", "<a>{}</a> | "), ("{}", "<a>{}</a> ")]
        outer, inner = self._draws.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>"), *inline_templates]
        )
        return outer.format(
            self._several(lambda: inner.format(self._words(max_words)), 6)
        )

    def _part(self, section: str, inner_html: str) -> str:
        if section in _LANDMARKS and self._maybe(self._landmarks):
            return "<{0}>{1}</{0}>".format(
                self._draws.choice(_LANDMARKS[section]), inner_html
            )
        return self._named("div", section, inner_html)

    def _named(self, tag: str, section: str | None, inner_html: str) -> str:
        class_name = (
            self._draws.choice(_NAMES[section])
            if section and self._maybe(self._telling_names)
            else ""
        )
        if class_name and self._maybe(0.2):
            class_name = f"{self._draws.choice(_NAMES['content'])}-{class_name}"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        while self._maybe(0.3):
            inner_html = (
                f'<div class="{self._draws.choice(_WRAPPER_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._draws.choices(self._lexicon, k=self._draws.randint(1, max_words))
        )

    def _several(self, factory: Callable[[], str], max_items: int) -> str:
        return "".join(factory() for _ in range(self._draws.randint(1, max_items)))

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            factory()
            for factory, probability in probabilities.items()
            if self._maybe(probability)
        )

    def _maybe(self, probability: float) -> bool:
        return self._draws.random() < probability
