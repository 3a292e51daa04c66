"""Synthetic HTML pages with known article text. The default block classifier is trained on ``TRAINING_TEMPLATES``."""

from __future__ import annotations

import random
from functools import reduce

from tests.llm.corpus import random_text

# Each placeholder names a page part. The article consists of the title, story, more, nested, lines and brief parts.
TRAINING_TEMPLATES = (
    "<header><h1>{words}</h1></header><nav>{links}</nav><article>{title}{story}</article><footer>{text}</footer>",
    "{notice}<main><article>{title}{story}</article>{comments}{teasers}</main><aside>{box}</aside><div>{text}</div>",
    "<div><div>{links}</div><div class=entry-content>{title}{story}</div><div class=sidebar>{box}</div></div>{credit}",
    "<div>{links}</div><div>{words}</div><div>{title}{story}</div><div>{box}</div>{credit}",
    "<table><tr><td>{links}<td>{title}{story}<td>{box}<tr><td>{words}</table>",
    "<form><div class=menu>{links}</div><div>{title}{story}</div>{comments}<div id=footer>{text}{text}</div></form>",
    "<div class=sidebar-layout><div>{title}</div><article class='post share-enabled'>{story}</article>{box}</div>",
    "<nav>{links}</nav><div>{text}</div><main>{title}{story}<form>{text}</form>{comments}</main><div>{text}</div>",
    "{links}<div><div>{title}<section>{story}</section><section>{more}</section></div></div>{credit}",
    "<div class=page-header>{words}</div><div class='post comments-on'>{title}{story}</div>{comments}<div>{text}</div>",
    "{links}<article><header>{title}</header><div><div>{story}</div></div>{advert}<div>{more}</div></article>{teasers}",
    "<div>{links}</div><div>{lines}</div><div>{words}.</div>",
    "<div>{text}</div>{advert}<article>{title}{brief}</article><div>{text}</div>",
    "<div>{words}</div><article>{title}{nested}{advert}{nested}</article><div>{text}</div>",
    "<div>{box}</div><main>{title}{nested}{comments}</main>{credit}",
    "<div>{links}</div><div id=content>{title}{nested}</div><div>{text}</div>",
    "<div><div>{title}{story}</div><div>{box}{box}</div></div><div>{words}.</div>",
    "<div>{words}!</div><section>{box}</section><section>{title}{story}</section>{credit}",
)
HELD_OUT_TEMPLATES = (
    "<div class=content-sidebar-wrap><article>{title}{story}</article><div class=widgets>{box}</div></div>{comments}",
    "{notice}<div class=row><div class=col-3>{box}</div><div class=col-9>{title}{story}</div></div>{credit}",
    "<div role=banner>{words}{links}</div><div role=main>{title}<div>{story}</div></div><div role=contentinfo>{text}",
    "<center><table><tr><td><table><tr><td>{links}</table><td><div>{lines}</div></table>{words}</center>",
    "<div class=topbar>{links}</div>{title}<div id=story>{story}{advert}{more}</div>{teasers}<footer>{links}</footer>",
    "<div id=wrap><div class=hd>{words}{links}</div><div class=bd>{title}{story}</div><div>{box}</div></div>{credit}",
    "<aside>{teasers}</aside><section class=main-column>{title}<div>{story}</div>{comments}</section>{notice}",
    "<main><div class=breadcrumbs>{links}</div><div><article>{title}{story}</article></div><div>{box}</div></main>",
)


class _TemplateParts(dict):
    """Generates the HTML for each template placeholder on lookup and records the article's lines in ``article``."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)
        self.article = []

    def __missing__(self, placeholder: str) -> str:
        return getattr(self, placeholder)()

    def words(self, min_words: int = 2, max_words: int = 6) -> str:
        return random_text(
            self.chance.getrandbits(40),
            self.chance.randint(min_words, max_words),
            per_line=max_words,
        )

    def said(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.article.append(self.words(min_words, max_words) + suffix)
        return self.article[-1]

    def some(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.chance.randint(min_count, max_count))
        )

    def named(self, content: str, *names: str) -> str:
        attribute = f"{self.chance.choice(['class', 'id'])}={self.chance.choice(names)}"
        skip_wrapper = content.startswith("<p>") and self.chance.random() < 0.5
        return (
            f"<p {attribute}{content[2:]}"
            if skip_wrapper
            else f"<div {attribute}>{content}</div>"
        )

    def text(self) -> str:
        markup, max_words = self.chance.choice(
            [("<p>{}.</p>", 60), ("<p>{}</p>", 40), ("{}.<br>", 60), ("<h3>{}</h3>", 4)]
        )
        return markup.format(self.words(2, max_words))

    def links(self) -> str:
        return (
            "<ul>"
            + self.some(lambda: f"<li><a href=/x>{self.words(1, 4)}</a>", 2, 7)
            + "</ul>"
        )

    def credit(self) -> str:
        return f"<div>&copy; {self.words(3, 14)}.</div>"

    def box(self) -> str:
        return f"<div><h3>{self.words()}</h3>{self.links()}<p>{self.words(5, 18)}.</p>{self.links()}</div>"

    def advert(self) -> str:
        return self.named(
            self.text(), "ad", "ad-slot", "sponsored", "werbung", "dfp-ad", "promo-box"
        )

    def notice(self) -> str:
        return self.named(
            self.text(), "cookie-banner", "consent", "alert", "modal", "cc-cookies"
        )

    def comments(self) -> str:
        markup = self.chance.choice(
            ["<article>{}</article>", "<div>{}</div>", "<li>{}</li>"]
        )
        entries = self.some(
            lambda: markup.format(f"<b>{self.words()}</b><p>{self.words(5, 90)}.</p>"),
            1,
            6,
        )
        return self.named(
            entries,
            "comments",
            "comment-list",
            "user-comments",
            "disqus_thread",
            "replies",
        )

    def teasers(self) -> str:
        return self.some(
            lambda: f"<article><h3><a href=/x>{self.words()}</a></h3>{self.words(5, 16)}…</article>",
            1,
            3,
        )

    def title(self) -> str:
        return f"<h1>{self.said(2, 9)}</h1>"

    def brief(self) -> str:
        return self.chance.choice(["<p>{}</p>", "{}"]).format(self.said(1, 5))

    def lines(self) -> str:
        return self.some(
            lambda: self.said(*self.chance.choice([(1, 5), *[(30, 80, ".")] * 2]))
            + "<br>",
            5,
            9,
        )

    def paragraph(self) -> str:
        first_word, _, rest = self.said(
            *self.chance.choice([(2, 8), (20, 90), (20, 90)]), "."
        ).partition(" ")
        first_word_html = self.chance.choice(
            ["{}", "{}", "<a href=/x>{}</a>", "<em>{}</em>"]
        ).format(first_word)
        return f"<p>{first_word_html} {rest}</p>"

    def nested(self) -> str:
        def make_nested_block() -> str:
            tags = self.chance.choices(
                ["div", "div", "section", "blockquote", "figure"],
                k=self.chance.randint(1, 5),
            )
            inner = (
                self.paragraph()
                if self.chance.random() < 0.4
                else self.said(3, 70, ".")
            )
            return reduce(
                lambda html, tag: f"<{tag}>{html}</{tag}>", tags, inner + self.insert()
            )

        return self.some(make_nested_block, 3, 7)

    def story(self) -> str:
        return f"<p>{self.said(40, 90, '.')}</p>" + self.some(
            lambda: self.insert() + self.paragraph(), 2, 7
        )

    more = story

    def insert(self) -> str:
        anchor = self.chance.choice(
            [
                "search-methods",
                "social-history",
                "discussion",
                "side-notes",
                "cookie-dough",
            ]
        )
        factories = [
            lambda: f"<h2>{self.said(2, 6)}</h2>",
            lambda: f"<h2 id={anchor}>{self.said(2, 6)}</h2>",
            lambda: f"<section id={anchor}><h2>{self.said(2, 6)}</h2>{self.paragraph()}</section>",
            lambda: "<ul>"
            + self.some(lambda: f"<li>{self.said(2, 12)}", 2, 4)
            + "</ul>",
            lambda: "<table><tr>"
            + self.some(lambda: f"<td>{self.said(2, 3)}", 2, 4)
            + "</table>",
            lambda: f"<p><a href=/x>{self.said(3, 8)}</a></p>",
            lambda: f"<div>{self.said(1, 6)}</div>",
            lambda: f"<aside>{self.text()}</aside>",
            lambda: self.named(
                self.links(),
                "share-buttons",
                "related-posts",
                "jp-related",
                "social-follow",
            ),
            lambda: self.named(
                self.text(), "subscribe-box", "newsletter", "notice", "disclaimer"
            ),
            self.advert,
        ]
        return self.chance.choice([*factories, *[str] * 4])()


def generate_pages(
    templates: tuple[str, ...], pages_per_template: int
) -> list[dict[str, str]]:
    """Generate pages from each template, returning the ``html`` and expected article ``text`` of each page."""
    pages = [
        (template, _TemplateParts(seed))
        for seed, template in enumerate(templates * pages_per_template)
    ]
    return [
        {
            "html": f"<body>{template.format_map(parts)}",
            "text": "\n".join(parts.article),
        }
        for template, parts in pages
    ]
