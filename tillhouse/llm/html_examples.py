"""Synthetic labelled pages used as the default training set for the main-text decision tree.

Each page surrounds an article with typical site boilerplate. The layouts range from fully semantic
markup to plain `div` elements with no attributes.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import literal_frame

PAGES_PER_LAYOUT = 24

# In each layout, the {headline} and {body} placeholders make up the main text.
MARKED_LAYOUTS = (
    """<header><h1>{label}</h1><p>{line}</p><nav>{menu}</nav></header><div>{prose}</div>
    <article>{headline}{body}</article><div>{line}</div><aside><h3>{label}</h3><p>{prose}</p>
    </aside><footer>{line}</footer>""",
    """<nav>{menu}</nav><div class="ad">{prose}</div><div>{line}</div><main>
    <article><header>{headline}<p>{label}</p></header>{body}<div class="ad">{prose}</div>{menu}
    <footer>{line}</footer></article><section><h2>{label}</h2><p>{prose}</p><p>{line}</p></section>
    </main><footer><p>{prose}</p></footer>""",
    """<div class="cookie-notice">{prose}</div><header>{menu}</header><main>{headline}
    <article>{body}<aside><h2>{label}</h2>{line}</aside><section id="comments"><h2>{label}</h2>
    <article><p>{label}</p><p>{prose}</p></article><form>{line}</form></section></article></main>
    <div>{prose}</div>""",
    """<div id="header"><h1>{label}</h1>{menu}</div><div>{line}</div><div class="post">{headline}
    {body}<div class="share">{label}</div>{menu}</div><div>{prose}</div><div class="sidebar">{prose}
    </div><div class="comment"><p>{prose}</p></div><div>{line}</div>""",
    """<div class="masthead"><h1>{label}</h1></div><div id="content"><header>{headline}</header>
    {body}</div><div><h3>{label}</h3><p>{prose}</p><p>{prose}</p></div>
    <div id="footer">{line}</div>""",
    "<div>{prose}</div><article>{body}</article>",
    "{menu}<main>{body}</main>{menu}",
    "{menu}<article>{body}</article>{menu}",
    "{menu}<article>{body}</article>",
    "{menu}<main>{body}</main>",
    "<article>{body}</article>",
)
UNMARKED_LAYOUTS = (
    """<div class="menu">{menu}</div><div class="banner">{line}</div><div>{headline}{body}</div>
    <div class="comments"><p>{prose}</p></div><div class="footer">{line}</div>""",
    """<div>{label}</div><div>{menu}</div><div>{headline}{body}</div><div>{menu}</div>
    <div>{line}</div>""",
    """<div><p>{prose}</p></div><div>{menu}</div><div><div>{headline}{body}</div><div>
    <h3>{label}</h3><div><p>{line}</p></div><div><p>{prose}</p></div></div></div>{line}""",
    "{menu}<p>{label}</p>{menu}{headline}{body}{menu}<p>{line}</p>",
    "<header><h1>{label}</h1></header>{menu}<div>{body}</div>{menu}<div>{line}</div>",
    "{headline}{body}",
    "{brief}",
    """<div>{line}</div><table><tr><td>{menu}<td>{headline}{body}<td>{menu}<h4>{label}</h4>{menu}
    </table><p>{label} <a href="/">{label}</a> <a href="/">{label}</a></p><p>{line}</p>""",
)


def generate_example_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate a DataFrame with each synthetic page's `html` and expected main `text`."""
    rng, pages = Random(seed), []
    for layout in (*MARKED_LAYOUTS, *UNMARKED_LAYOUTS):
        for _ in range(PAGES_PER_LAYOUT):
            filler = _LayoutFiller(rng, marked=layout in MARKED_LAYOUTS)
            pages.append((layout.format_map(filler), "\n".join(filler.main_text)))
    return literal_frame(spark, pages, "html string, text string")


class _LayoutFiller:
    """Fills each layout placeholder with random words and records the main text."""

    def __init__(self, rng: Random, marked: bool):
        self.random, self.marked = rng, marked
        self.main_text: list[str] = []

    def __getitem__(self, placeholder: str) -> str:
        return getattr(self, placeholder)()

    def _filler(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(f"w{self.random.randrange(10**6)}" for _ in range(count))

    def _main(self, tag: str, text: str, n_link_words: int = 0) -> str:
        self.main_text.append(text)
        words = text.split()
        link = " ".join(words[:n_link_words])
        rest = " ".join(words[n_link_words:])
        return f'<{tag}><a href="/">{link}</a> {rest}</{tag}>'

    def label(self) -> str:
        return self._filler(1, 4)

    def line(self) -> str:
        return self._filler(3, 18)

    def prose(self) -> str:
        return self._filler(20, self.random.choice([40, 160]))

    def menu(self) -> str:
        links = (self._filler(1, 8) for _ in range(self.random.randint(3, 6)))
        return f"<ul>{''.join(f'<li><a href=/>{link}</a></li>' for link in links)}</ul>"

    def headline(self) -> str:
        return self._main("h1", self._filler(1, 14), self.random.choice([0, 0, 20]))

    def brief(self) -> str:
        count = self.random.randint(1, 3)
        return "".join(self._main("p", self._filler(1, 12)) for _ in range(count))

    def body(self) -> str:
        """Generate paragraphs, subheadings and lists. Unmarked bodies start and end with prose."""
        text_generators = [self.label, self.line, self.prose]
        generate_boundary_text = (
            self.random.choice(text_generators) if self.marked else self.prose
        )
        blocks = [self._main("p", generate_boundary_text())]
        for _ in range(self.random.randrange(5)):
            tag, count, n_link_words = self.random.choice(
                [("h2", 1, 0), ("li", 3, 0), ("p", 1, 0), ("p", 2, 0), ("p", 1, 20)]
            )
            for _ in range(count):
                text = self.random.choice([self.label, self.line])()
                blocks.append(self._main(tag, text, n_link_words))
            if self.marked and self.random.random() < 0.4:
                blocks.append(self._main("p", generate_boundary_text()))
            else:
                blocks.append(
                    self._main("p", self.prose(), self.random.choice([0, 0, 3, 8]))
                )
        return "".join(blocks)
