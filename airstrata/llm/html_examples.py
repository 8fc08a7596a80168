"""Generate a small labelled dataset of synthetic pages in common layouts to bootstrap the main-text classifier.

A page marks its regions with HTML5 elements or classes, either fully, partially or not at all. The text is filler, as
the classifier uses only word counts. To cover other layouts, add labelled pages from your own crawl.
"""

from __future__ import annotations

import random
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_PAGES_SCHEMA = "html string, text string"

# Start tags that identify each kind of region.
_REGIONS = {
    "menu": (
        "nav",
        'div class="menu"',
        'div role="navigation"',
        'div class="breadcrumbs"',
    ),
    "header": ("header", 'div id="header"', 'div class="masthead"'),
    "notice": ('div class="cookie-notice"', 'div role="alert"', "dialog open"),
    "advert": (
        'div class="ad"',
        'div class="sponsored box"',
        'aside class="promo"',
        'p class="advert"',
    ),
    "main": ("main", 'div id="content"', 'div role="main"'),
    "article": (
        "article",
        "article",
        'div class="post"',
        'div class="entry-content"',
        "main",
        'div id="content"',
    ),
    "comments": (
        'section id="comments"',
        'div class="comment-list"',
        'div class="replies"',
    ),
    "sidebar": ("aside", 'div class="sidebar"', 'div class="related"'),
    "teasers": ('div class="related-posts"', 'section class="recommended"'),
    "form": ("form", 'div class="newsletter"'),
    "footer": ("footer", 'div id="footer"', 'div class="copyright"'),
}
_FILLER_WORDS = "the river and a quiet town of seven bridges kept its market open during long winter evenings".split()


def generate_training_pages(
    spark: SparkSession, num_pages: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate one row per page with its `html` and its main `text`, in which blank lines separate the blocks."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_PageGenerator(rng).row() for _ in range(num_pages)]),
        LABELLED_PAGES_SCHEMA,
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._serial = count()
        self._main = []
        self._naming = rng.choice((1, 1, 0.6, 0, 0))

    def row(self) -> dict[str, str]:
        rng = self._chance
        if rng.random() < 0.03:
            return {
                "html": self._content(rng.choice(("br", "br", "p")), 10, 200),
                "text": self._main[0],
            }
        before = self._some(notice=0.4, header=0.7, menu=0.9, advert=0.5, sidebar=0.2)
        article = self._article() if rng.random() < 0.95 else ""
        after = self._some(menu=0.4, advert=0.2, teasers=0.3, comments=0.45, form=0.3)
        middle = (
            self._region("main", article + after)
            if rng.random() < 0.3
            else article + after
        )
        body = (
            before + middle + self._some(sidebar=0.4, footer=0.9, notice=0.15)
            if rng.random() < 0.9
            else article
        )
        body = (
            f"<form>{body}</form>" if self._naming == 1 and rng.random() < 0.1 else body
        )
        head = f"<head><title>{self._words(3, 8)}</title><script>var end = '</p>';</script></head>"
        return {
            "html": f"<!DOCTYPE html><html>{head}<body>{body}</body></html>",
            "text": "\n\n".join(self._main),
        }

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._around(kind)
            for kind, probability in probabilities.items()
            if self._chance.random() < probability
        )

    def _region(self, kind: str, inner_html: str, named: bool = False) -> str:
        tag = (
            self._chance.choice(_REGIONS[kind])
            if named or self._chance.random() < self._naming
            else "div"
        )
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text ending in a sequence number, which makes each block unique within its page."""
        filler = self._chance.choices(
            _FILLER_WORDS, k=self._chance.randint(min_words, max_words) - 1
        )
        return " ".join([*filler, f"n{next(self._serial)}"])

    def _line(self, min_words: int, max_words: int) -> str:
        return self._chance.choice(("<p>{}</p>", "<div>{}</div>")).format(
            self._words(min_words, max_words)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self._chance.randint(3, 7))]
        if self._chance.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _around(self, kind: str, named: bool = False) -> str:
        """Generate a boilerplate region of the given kind."""
        choice = self._chance.choice
        item_range = range(self._chance.randint(1, 5))
        site_title = choice((self._link(), self._link(), self._words(1, 4)))
        length_factor = choice((1, 1, 1, 4))

        def make_comment() -> str:
            tag = choice(("div", "div", "article")) if self._naming == 1 else "div"
            byline = f"<div>{self._link()} {self._words(1, 5)}</div>"
            return f"<{tag}>{byline}{self._line(2, 60 * length_factor)}{self._link(1)}</{tag}>"

        def make_teaser() -> str:
            return f"<div><h3>{self._link(10)}</h3>{self._line(8, 35)}</div>"

        builders = {
            "menu": self._links,
            "header": lambda: choice(("<div>{}</div>", "<h1>{}</h1>", "{}")).format(
                site_title
            )
            + self._line(2, 9),
            "notice": lambda: f"{self._words(8, 40 * length_factor)} {choice(('', self._link()))}",
            "advert": lambda: choice(
                (self._words(1, 30 * length_factor), self._link(12), self._line(4, 40))
            ),
            "comments": lambda: f"<h3>{self._words(1, 3)}</h3>"
            + "".join(make_comment() for _ in item_range),
            "sidebar": lambda: f"<h3>{self._words(1, 3)}</h3>{self._links(9)}"
            + choice(("", self._line(8, 40 * length_factor))),
            "teasers": lambda: "".join(make_teaser() for _ in item_range),
            "form": lambda: f"{self._line(3, 20)}<label>{self._words(1, 3)}</label><input><button>Go</button>",
            "footer": lambda: choice(("", self._links()))
            + choice((self._words(1, 30 * length_factor), self._line(3, 40))),
        }
        return self._region(kind, builders[kind](), named)

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record a main-text block, which occasionally contains a link."""
        self._main.append(self._words(min_words, max_words))
        words = self._main[-1].split()
        if self._chance.random() < 0.2 and (
            num_linked := len(words) if tag == "h1" else min(len(words) // 2, 6)
        ):
            words[:num_linked] = [f'<a href="/">{" ".join(words[:num_linked])}</a>']
        return (
            f"{' '.join(words)}<br><br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _article(self) -> str:
        rng = self._chance
        is_named = self._chance.random() < self._naming
        paragraph_tag = rng.choice(("p", "p", "p", "p", "div", "br"))
        builder_weights = {
            lambda: self._content(paragraph_tag, 20, 160): 10,
            lambda: self._content(paragraph_tag, 1, 20): 6,
            lambda: self._content(rng.choice(("h2", "h3")), 1, 8): 2,
            lambda: self._content(rng.choice(("blockquote", "pre")), 3, 50): 1,
            lambda: f"<ul>{''.join(self._content('li', 1, 15) for _ in range(3))}</ul>": 1,
            lambda: f"<table><tr>{''.join(self._content('td', 1, 4) for _ in range(3))}</table>": 0.5
            * is_named,
            lambda: self._around(
                rng.choice(("advert", "sidebar", "form")), named=True
            ): self._naming,
            lambda: self._links(8): 0.3,
        }
        parts = [self._content("h1", 1, 16)] if rng.random() < 0.85 else []
        outer_headline = (
            parts.pop() if parts and is_named and rng.random() < 0.15 else ""
        )
        if parts and is_named and rng.random() < 0.25:
            parts = [f"<div>{parts[0]}</div>"]
        num_sections = rng.choice((1, 1, 3, 8)) if is_named else 1
        for _ in range(num_sections):
            section_length = rng.choice((1, 2, *range(1, 4 + 9 // num_sections)))
            section = "".join(
                builder()
                for builder in rng.choices(
                    [*builder_weights], builder_weights.values(), k=section_length
                )
            )
            related_links = self._links(8) if rng.random() < 0.2 else ""
            parts.append(
                f"<section>{section}{related_links}</section>"
                if num_sections > 1
                else section
            )
        if self._naming and rng.random() < 0.2:
            parts.append(self._around(rng.choice(("footer", "comments")), named=True))
        inner_html = "".join(parts)
        return (
            outer_headline + self._region("article", inner_html, named=True)
            if is_named
            else f"<div>{inner_html}</div>"
        )
