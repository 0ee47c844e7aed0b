"""Generate labelled synthetic pages in common layouts to train the block classifier.

The classifier only uses lengths, links and markup, so all words are random filler. Each page marks
up its sections with semantic HTML tags, with descriptive class names, or not at all.
"""

import random
from collections.abc import Iterator

N_EXAMPLE_PAGES = 900
MARKUP_STYLES = ("tags", "classes", "bare")


def generate_example_pages(
    n_pages: int = N_EXAMPLE_PAGES, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield an ``(html, main_text)`` pair for each synthetic page."""
    for i in range(n_pages):
        generator = _PageGenerator(
            random.Random(f"{seed}:{i}"), MARKUP_STYLES[i % len(MARKUP_STYLES)]
        )
        yield generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    """Generates one page in document order and records its article blocks in ``main_text``."""

    def __init__(self, draws, style):
        self.draws = draws
        self.style = style
        self.main_text = []

    def page(self):
        headline = self.words(1, 12)
        masthead = f"<h2>{self.link(1, 3)}</h2><p>{self.words(2, 9)}</p>"
        top = self.some(
            0.6, self.part("header", "header", masthead), self.menu(), self.notice()
        )
        middle = self.some(0.5, self.advert()) + self.article(headline)
        middle += self.some(0.5, self.comments(), self.related())
        bottom = self.some(0.6, self.sidebar(), self.form(), self.advert())
        footer = self.part(
            "footer", "footer", f"<p>{self.words(3, 40)}</p>{self.links()}"
        )
        body = top + self.part("main", "wrapper", middle) + bottom + footer
        return f"<html><head><title>{headline}</title></head><body>{body}</body></html>"

    def article(self, headline):
        self.main_text.append(headline)
        header = f"<h1>{headline}</h1>"
        if self.style != "bare" and self.draws.random() < 0.4:
            byline = f"<p>{self.words(1, 4)} {self.some(0.5, self.link(1, 3))}</p>"
            header = self.part("header", "post-header", header + byline)
        has_lead = self.draws.random() < 0.3
        if has_lead:
            header += self.kept("p", 1, 60)
        body = "".join(self.article_part() for _ in range(self.draws.randint(1, 14)))
        body += self.kept("p", 1, 90) + self.some(0.15, self.comments(), self.related())
        is_wrapped = self.draws.random() < 0.4
        content = header + (f"<div>{body}</div>" if is_wrapped else body)
        return self.part("article", "post", content)

    def article_part(self):
        builder_weights = {
            lambda: self.kept("p", 10, 150): 8,
            lambda: self.kept("p", 1, 9): 4,
            self.linking_paragraph: 3,
            lambda: self.kept("h2", 1, 8) + self.kept("p", 1, 90): 2,
            lambda: f"<ul>{''.join(self.kept('li', 1, 15) for _ in range(3))}</ul>": 1,
            lambda: self.kept("blockquote", 3, 50): 1,
            lambda: f"<div>{self.kept('h3', 1, 6)}{self.kept('p', 1, 90)}</div>": 1,
            self.links: 1,
            self.advert: 1,
        }
        return self.draws.choices(list(builder_weights), builder_weights.values())[0]()

    def linking_paragraph(self):
        before = self.words(1, 25)
        link_text = self.words(1, 6)
        after = self.words(1, 25)
        self.main_text.append(f"{before} {link_text} {after}")
        return f'<p>{before} <a href="/">{link_text}</a> {after}</p>'

    def kept(self, tag, min_words, max_words):
        self.main_text.append(self.words(min_words, max_words))
        return f"<{tag}>{self.main_text[-1]}</{tag}>"

    def comments(self):
        entries = (
            f"<div>{self.some(0.5, self.link(1, 2))} {self.words(1, 4)}</div>"
            f"<p>{self.words(2, 90)}</p>{self.some(0.5, self.link(1, 1))}"
            for _ in range(self.draws.randint(1, 5))
        )
        comments_html = "".join(self.part("div", "comment", entry) for entry in entries)
        return self.part(
            "div", "comments", f"<h3>{self.words(1, 3)}</h3>{comments_html}"
        )

    def related(self):
        teasers = "".join(
            f"<li>{self.link(3, 9)}<p>{self.words(4, 25)}</p></li>" for _ in range(3)
        )
        return self.part(
            "aside", "related", f"<h3>{self.words(1, 3)}</h3><ul>{teasers}</ul>"
        )

    def sidebar(self):
        about = f"<h3>{self.words(1, 3)}</h3><p>{self.words(5, 60)}</p>"
        return self.part("aside", "sidebar", about + self.links())

    def menu(self):
        return self.part("nav", "menu", self.links())

    def notice(self):
        return self.part(
            "dialog", "cookie-notice", f"{self.words(8, 45)} {self.link(1, 3)}"
        )

    def advert(self):
        return self.part("aside", "ad", self.words(1, 30))

    def form(self):
        return f"<form><label>{self.words(2, 20)}</label><input><button>Send</button></form>"

    def links(self):
        links = [self.link(1, 7) for _ in range(self.draws.randint(2, 6))]
        if self.draws.random() < 0.5:
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return f"<div>{self.some(0.5, self.words(1, 2))} {' | '.join(links)}</div>"

    def link(self, min_words, max_words):
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def part(self, tag, css_class, content):
        if self.style == "bare":
            return f"<div>{content}</div>"
        if self.style == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{css_class}">{content}</div>'

    def some(self, probability, *parts):
        return "".join(part for part in parts if self.draws.random() < probability)

    def words(self, min_words, max_words):
        count = self.draws.randint(min_words, max_words)
        return " ".join(f"{self.draws.getrandbits(24):x}" for _ in range(count))
