"""Synthetic training pages with known main content, for layouts that corpus markup doesn't label.

The tree model only uses lengths, structure and a few stock phrases, so all other text is filler:
one lowercase letter for main content and another for boilerplate, which is enough to derive labels.
Stock phrases are uppercased so that they contain neither letter.
"""

from __future__ import annotations

import random

from tableferry.llm.html.features import (
    CAPTIONS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    BOILERPLATE_PHRASES,
)

MAIN_LETTER, _OTHER_LETTER = "m", "x"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}
_GENERIC_CLASS_NAMES = "block box col container grid inner item panel row wrap".split()


def generate_page(seed: int) -> str:
    """Generate a page of random boilerplate, usually surrounding an article.

    The markup uses semantic tags, descriptive class names, both or neither.
    """
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._tagging, self._naming = self._random.choices(
            [(1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.6, 0.7), (0.0, 0.0)],
            [3, 3, 4, 3, 2],
        )[0]
        self._paragraph_chars = self._random.choice([25, 80, 250, 250, 500])
        self._is_flat = self._chance(0.05 if self._tagging or self._naming else 0.25)

    def page(self) -> str:
        after_article = self._some(
            comments=0.45, suggestions=0.2, sharing=0.15, form=0.15, advert=0.15
        )
        main_column = (
            self._some(menu=0.15, advert=0.1) + self._article() + after_article
        )
        if self._chance(0.4):
            main_column = self._content("main", main_column)
        columns = [main_column, self._some(sidebar=0.55), self._some(advert=0.2)]
        self._random.shuffle(columns)
        if not self._tagging and self._chance(0.25):
            cells = "".join(f"<td>{cell}</td>" for cell in columns)
            middle = f"<table><tr>{cells}</tr></table>"
        else:
            middle = self._wrapped("".join(columns))
        if self._is_flat:
            middle = self._article() + after_article
        top = self._some(header=0.6, menu=0.8, notice=0.3, advert=0.3)
        bottom = self._some(form=0.15, advert=0.15, notice=0.2) + self._some(
            footer=0.85
        )
        body = (
            self._wrapped(top + middle + bottom)
            if self._chance(0.94)
            else self._article()
        )
        if self._chance(0.08):
            body = self._wrapped(
                self._some(True, **dict.fromkeys(BOILERPLATE_WORDS, 0.3))
            )
        elif self._chance(0.04):
            body = f"<form>{body}</form>"
        misleading_class = self._random.choice(
            ["", "", "", "", "post", "has-sidebar", "nav-open"]
        )
        return f'<html><body class="{misleading_class}">{body}</body></html>'

    def _article(self) -> str:
        count = self._random.choice([0, 1, 1, 2, 3, 4, 6, 9, 14, 30])
        blocks = [self._paragraph(), *(self._main_block() for _ in range(count))]
        if self._chance(0.08):
            blocks = [f"<div>{self._prose(MAIN_LETTER, 250)}</div>" for _ in blocks]
        for kind in ("advert", "sidebar", "suggestions", "sharing", "form", "notice"):
            if self._chance(0.12):
                blocks.insert(
                    self._random.randint(0, len(blocks)), self._furniture(kind, True)
                )
        if self._chance(0.15):
            tag, step = self._random.choice(["section", "div"]), self._random.randint(
                1, 4
            )
            groups = (
                "".join(blocks[i : i + step]) for i in range(0, len(blocks), step)
            )
            blocks = [f"<{tag}>{group}</{tag}>" for group in groups]
        body = (
            self._content("div", "".join(blocks))
            if self._chance(0.3)
            else "".join(blocks)
        )
        level = 1 if self._chance(0.85) else 2
        title = f"<h{level}>{self._filler(MAIN_LETTER, 40)}</h{level}>" * self._chance(
            0.9
        )
        if self._chance(0.15 * max(self._tagging, self._naming)):
            tag, css_class = (
                ("header", "") if self._tagging else ("div", "entry-header")
            )
            title = f'<{tag} class="{css_class}">{title}</{tag}>'
        footer = self._some(True, footer=0.15, sharing=0.15, comments=0.15, menu=0.05)
        article = title + body + footer + self._some(suggestions=0.08)
        return (
            article
            if self._is_flat or self._chance(0.05)
            else self._content("article", article)
        )

    def _main_block(self) -> str:
        def make_items(template: str, chars: int) -> str:
            count = self._random.randint(2, 6)
            return "".join(
                template.format(self._prose(MAIN_LETTER, chars)) for _ in range(count)
            )

        if self._chance(0.75):
            return self._paragraph()
        text = self._prose(MAIN_LETTER, 120)
        rows = (f"<tr>{make_items('<td>{}</td>', 12)}</tr>" for _ in range(2))
        return self._random.choice(
            [
                *[f"<h2>{self._filler(MAIN_LETTER, 30)}</h2>"] * 4,
                *[f"<ul>{make_items('<li>{}</li>', 50)}</ul>"] * 2,
                f"<blockquote>{text}</blockquote>",
                f"<blockquote><p>{text}</p></blockquote>",
                f"<pre>{text}</pre>",
                f"<figure><figcaption>{text}</figcaption></figure>",
                f"<table>{''.join(rows)}</table>",
                f"<div>{text}</div>",
                text,
            ]
        )

    def _paragraph(self) -> str:
        if misleading_prefix := self._phrase(BOILERPLATE_PHRASES["footer"], 0.002):
            return f"<p>{misleading_prefix} {self._prose(MAIN_LETTER, 500)}</p>"
        return f"<p>{self._prose(MAIN_LETTER, self._paragraph_chars)}</p>"

    def _some(self, marked: bool = False, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        self._random.shuffle(kinds)
        return "".join(self._furniture(kind, marked) for kind in kinds)

    def _furniture(self, kind: str, marked: bool) -> str:
        """Generate a boilerplate element. If ``marked``, its tag or class always identifies it."""
        tag = _SEMANTIC_TAGS.get(kind, "div") if self._chance(self._tagging) else "div"
        tag = "form" if kind == "form" and self._chance(0.7) else tag
        inner_html = self._inside(kind)
        if tag == "div" and "<" not in inner_html and self._chance(0.5):
            tag = self._random.choice(["p", "p", "span"])
        marked = marked or self._chance(0.7 * self._tagging)
        needs_class = marked and tag in ("div", "section", "p", "span")
        css_class = self._name(
            BOILERPLATE_WORDS[kind], needs_class or self._chance(self._naming)
        )
        if css_class and self._chance(0.1 * self._naming):
            css_class = f"{self._random.choice(CONTENT_WORDS)}-{self._name(BOILERPLATE_WORDS[kind], True)}"
        return f'<hr><{tag} class="{css_class}">{inner_html}</{tag}><hr>'

    def _inside(self, kind: str) -> str:
        def text(chars: int) -> str:
            return self._prose(_OTHER_LETTER, chars)

        def link(chars: int) -> str:
            return f"<a>{self._filler(_OTHER_LETTER, chars)}</a>"

        choose = self._random.choice
        item_range = range(self._random.randint(1, 7))
        is_aside = kind in ("sidebar", "suggestions")
        links = [link(35 if is_aside else 8) for _ in range(len(item_range) + 1)]
        link_list = choose([" ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])
        caption = self._phrase(CAPTIONS.get(kind), 0.6) or self._filler(
            _OTHER_LETTER, 15
        )
        heading = "<{0}>{1}</{0}>".format(
            choose(["h2", "h3", "div"]), caption
        ) * self._chance(0.7)
        if kind == "comments":
            tag = choose(["div", "div", "li", "article" if self._tagging else "div"])
            css_class = self._name(BOILERPLATE_WORDS[kind], self._chance(self._naming))
            author = choose(["", f"<div>{link(10)}</div>", f"<b>{text(10)}</b>"])
            body = choose(["<p>{}</p>", '<div class="text"><p>{}</p></div>', " {}"])
            chars = choose([60, 150, 400])
            template = f'<{tag} class="{css_class}">{author}{body}</{tag}>'
            if heading and caption.isupper() and self._chance(0.4):
                template = "<p>{}</p>"
            return heading + "".join(template.format(text(chars)) for _ in item_range)
        if is_aside:
            tag = "article" if self._chance(self._tagging / 2) else "div"
            teasers = "".join(
                f"<{tag}><h4>{link(35)}</h4><p>{text(90)}</p></{tag}>"
                for _ in item_range
            )
            about = f"<p>{text(200)}</p>"
            return heading + choose(
                [link_list, link_list, teasers, about, about + link_list]
            )
        if kind == "header":
            brand = choose(
                [f"<h1>{link(15)}</h1>", f"<h1>{text(15)}</h1>", link(15), text(15)]
            )
            return brand + choose(["", link_list, f"<p>{text(50)}</p>"])
        if kind in ("menu", "sharing"):
            return choose([link_list] * 5 + [text(25)])
        message = f"{self._phrase(BOILERPLATE_PHRASES[kind], 0.5)} {text(choose([40, 70, 120]))}"
        body = choose(
            [message, message, f"<p>{message}</p>", f"{message} {link(12)}", link(40)]
        )
        if kind in ("form", "notice") and self._chance(0.6):
            body += "<input>" * (kind == "form") + "<button></button>"
        if kind in CAPTIONS and self._chance(0.3):
            body = heading + body
        return body + link_list * (kind == "footer" and self._chance(0.5))

    def _content(self, tag: str, inner_html: str) -> str:
        tag = tag if self._chance(self._tagging) else "div"
        css_class = self._name(CONTENT_WORDS, self._chance(self._naming))
        if "<h1>" in inner_html and self._chance(0.08):
            css_class += self._random.choice(
                [" has-comments", " no-ads", " with-sidebar", " tag-legal"]
            )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            words = [*CONTENT_WORDS, "content-sidebar", "with-sidebar"]
            css_class = self._name(words, self._chance(self._naming / 4))
            inner_html = f'<div class="{css_class}">{inner_html}</div>'
        return inner_html

    def _name(self, words: list[str], descriptive: bool) -> str:
        return self._random.choice(
            words if descriptive else ["", "", "", *_GENERIC_CLASS_NAMES]
        )

    def _phrase(self, phrases: list[str] | None, probability: float) -> str:
        return (
            self._random.choice(phrases).upper()
            if phrases and self._chance(probability)
            else ""
        )

    def _prose(self, letter: str, chars: int) -> str:
        text = self._filler(letter, chars)
        while self._chance(0.25):
            tag = self._random.choice("ab")
            text += f" <{tag}>{self._filler(letter, min(chars, 15))}</{tag}>"
        return text

    def _filler(self, letter: str, chars: int) -> str:
        return letter * (1 + int(chars * self._random.lognormvariate(-0.2, 0.7)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
