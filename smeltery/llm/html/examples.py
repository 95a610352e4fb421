"""Generate training examples for the block labeller without manual annotation.

Pages with semantic markup are weakly labelled from that markup. Their text is also used to fill synthetic
pages with varied layouts, where every block's label is known even if the markup does not reveal it. These
teach the labeller to rely on context: position, neighbouring blocks, length and links.
"""

from collections.abc import Sequence
from html import escape
from math import nan
from random import Random

from smeltery.llm.html.blocks import PROSE_TAGS, Block, Element, parse_blocks

# Maps each page section to its semantic HTML tags and commonly used class names.
PAGE_SECTIONS = {
    "article": ("article main", "article content main post entry story text body"),
    "menu": (
        "nav",
        "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tags",
    ),
    "header": ("header", "header head top masthead topbar banner logo brand"),
    "footer": ("footer", "footer foot bottom copyright legal contentinfo colophon"),
    "sidebar": (
        "aside",
        "sidebar side rail widget related popular recommended trending teaser complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal disclaimer share social",
    ),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form", "form search login newsletter subscribe signup"),
    "comments": (
        "section",
        "comments comment replies reply responses discussion thread",
    ),
}
LAYOUT_NAMES = "container wrapper wrap page row col inner box block grid item section site layout title".split()

_ARTICLE_TAGS, _ARTICLE_NAMES = (
    frozenset(words.split()) for words in PAGE_SECTIONS["article"]
)
_BOILERPLATE_TAGS = frozenset("nav footer aside dialog form button".split())
_BOILERPLATE_NAMES = (
    frozenset(name for _, names in PAGE_SECTIONS.values() for name in names.split())
    - _ARTICLE_NAMES
)
_ARTICLE_MARKER = "\N{INVISIBLE SEPARATOR}"

Example = tuple[list[Block], list[float]]


def weakly_label_page(html: str) -> Example:
    """Return a page's blocks with labels inferred from its markup. All labels are NaN if no article is found."""
    blocks = parse_blocks(html)
    labels = [_label_by_markup(block.path) for block in blocks]
    return blocks, labels if 1 in labels else [nan] * len(blocks)


def generate_synthetic_examples(
    texts: Sequence[str], num_pages: int, seed: int
) -> list[Example]:
    """Generate labelled pages with random layouts, filled with words from ``texts``."""
    generator = _SyntheticPageGenerator(
        " ".join(texts).split() or ["word"], Random(seed)
    )
    examples = []
    for _ in range(num_pages):
        blocks = parse_blocks(generator.page())
        unmarked_blocks = [
            block._replace(text=block.text.replace(_ARTICLE_MARKER, ""))
            for block in blocks
        ]
        examples.append(
            (
                unmarked_blocks,
                [float(_ARTICLE_MARKER in block.text) for block in blocks],
            )
        )
    return examples


def _label_by_markup(path: tuple[Element, ...]) -> float:
    """Label a block by its innermost recognized ancestor: 1 for article, 0 for boilerplate, NaN if unknown.

    Article text gets NaN if it is inside an unrecognized element or the article is nested in boilerplate.
    """
    in_prose = True
    for element in reversed(path):
        if element.tag in ("html", "body"):
            break
        if element.tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAMES.intersection(
            element.names
        ):
            return 0.0
        if element.tag in _ARTICLE_TAGS:
            ancestor_label = _label_by_markup(path[: path.index(element)])
            return 1.0 if in_prose and ancestor_label != 0 else nan
        in_prose &= element.tag in PROSE_TAGS and not element.names
    return nan


class _SyntheticPageGenerator:
    """Generates HTML pages in which each article text block starts with an invisible marker."""

    def __init__(self, words: list[str], rng: Random):
        self._words = [word.replace(_ARTICLE_MARKER, "-") for word in words]
        self._random = rng
        self._tag_rate = 1.0
        self._name_rate = 1.0
        self._in_table = False

    def page(self) -> str:
        self._tag_rate, self._name_rate = self._random.choices([0, 0.5, 1, 1], k=2)
        self._in_table = not self._tag_rate and self._chance(0.25)
        section_prob = self._random.choice([0, 0.4, 0.6, 0.6, 0.8, 0.8, 0.9])
        before_article = self._some(
            section_prob, "header", "menu", "notice"
        ) + self._some(section_prob / 2, "advert", "sidebar", "form")
        after_article = self._some(
            section_prob * 0.7, "comments", "sidebar", "advert", "form"
        )
        footer = self._some(section_prob + 0.1, "footer") + self._some(
            section_prob / 4, "notice"
        )
        if self._chance(0.03):
            return self._part("menu") + self._part("footer")
        content = self._article() + after_article
        content = (
            self._wrapped("article", content)
            if self._chance(0.3)
            else self._laid_out(content)
        )
        body = self._laid_out(before_article + content + footer)
        return f"<html><body>{body}</body></html>" if self._chance(0.8) else body

    def _article(self) -> str:
        heading_tag = self._random.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{heading_tag}>{_ARTICLE_MARKER}{self._text(1, 14)}</{heading_tag}>"
            * self._chance(0.85)
        )
        title = (
            f"<header>{title}</header>" if self._chance(0.2 * self._tag_rate) else title
        )
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        num_paragraphs = self._random.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])
        body = "".join(
            self._prose(paragraph_tag) + self._interruption()
            for _ in range(num_paragraphs)
        )
        body = (
            f"<div class={self._name('article')}>{body}</div>"
            if self._chance(0.3)
            else self._laid_out(body)
        )
        inner_html = (
            title + body + self._some(0.12, "notice", "menu", "comments", "footer")
        )
        return inner_html if self._chance(0.1) else self._wrapped("article", inner_html)

    def _interruption(self) -> str:
        """Generate occasional in-article boilerplate. Most in-article adverts are identifiable only by class name."""
        return self._some(0.1 if self._name_rate == 1 else 0.01, "advert") + self._some(
            0.02, "sidebar", "form"
        )

    def _prose(self, paragraph_tag: str) -> str:
        if self._chance(0.75):
            link = f"{self._link(1, 4)} " * self._chance(0.2)
            return f"<{paragraph_tag}>{_ARTICLE_MARKER}{link}{self._text(3 if link else 1, 120, 0.85)}</{paragraph_tag}>"
        tag_paths = [
            "h2",
            "h2",
            "h3",
            "h4",
            "pre",
            "blockquote",
            "blockquote p",
            "ul li",
            "ol li",
            "table tr td",
            "dl dd",
        ]
        *outer_tags, leaf_tag = self._random.choice(
            [*tag_paths, "table tr th", "figure figcaption"]
        ).split()
        items = "".join(
            f"<{leaf_tag}>{_ARTICLE_MARKER}{self._text(1, 20)}</{leaf_tag}>"
            for _ in self._times(1, 4 if outer_tags else 1)
        )
        return (
            "".join(f"<{tag}>" for tag in outer_tags)
            + items
            + "".join(f"</{tag}>" for tag in reversed(outer_tags))
        )

    def _part(self, section: str) -> str:
        level = self._random.choice("234")
        leaf_tag = self._random.choice(["p", "div", "span"])
        heading = f"<h{level}>{self._text(1, 3, 0)}</h{level}>" * self._chance(0.7)

        def build_text_block(max_words: int, prefix: str = "") -> str:
            return f"<{leaf_tag}>{prefix}{self._text(3, max_words, 0.8)} {self._link(1, 3) * self._chance(0.3)}</{leaf_tag}>"

        def build_comment() -> str:
            tag = self._random.choice(
                ["div", "li", "article"] if self._tag_rate else ["div"]
            )
            author = f"<div>{self._text(1, 4, 0)}</div>" * self._chance(0.8)
            return f"<{tag} class={self._name(section)}>{author}{build_text_block(60)}{self._link(1, 1) * self._chance(0.4)}</{tag}>"

        button = f"<button>{self._text(1, 2, 0)}</button>"
        builders = {
            "menu": lambda: self._links(2),
            "header": lambda: self._site_name()
            + build_text_block(12) * self._chance(0.4)
            + self._links(2) * self._chance(0.6),
            "footer": lambda: self._links(2) * self._chance(0.5)
            + build_text_block(30, "© " * self._chance(0.6)),
            "sidebar": lambda: heading
            + self._links(9) * self._chance(0.8)
            + build_text_block(45) * self._chance(0.5),
            "notice": lambda: build_text_block(40) + button * self._chance(0.5),
            "advert": lambda: (
                build_text_block(25) if self._chance(0.7) else self._link(2, 12)
            ),
            "form": lambda: heading + build_text_block(12) + "<input>" + button,
            "comments": lambda: heading
            + "".join(build_comment() for _ in self._times(1, 5)),
        }
        return self._wrapped(section, builders[section]())

    def _site_name(self) -> str:
        tag = self._random.choice(["h1", "div", "div"])
        return f"<{tag}>{self._link(1, 3) if self._chance(0.6) else self._text(1, 3, 0)}</{tag}>"

    def _wrapped(self, section: str, inner_html: str) -> str:
        tag = (
            self._random.choice(PAGE_SECTIONS[section][0].split())
            if self._chance(self._tag_rate)
            else self._plain_tag()
        )
        class_name = (
            self._name(section)
            if tag in ("div", "section") or self._chance(0.4)
            else '""'
        )
        if tag == "div" and self._in_table:
            return f"<table><tr><td class={class_name}>{inner_html}</table>"
        return f"<{tag} class={class_name}>{self._laid_out(inner_html)}</{tag}>"

    def _laid_out(self, inner_html: str) -> str:
        tag = self._plain_tag()
        return (
            f"<{tag} class={self._random.choice(LAYOUT_NAMES)}>{inner_html}</{tag}>"
            if self._chance(0.25)
            else inner_html
        )

    def _plain_tag(self) -> str:
        return self._random.choice(["div"] * 5 + ["section"])

    def _name(self, section: str) -> str:
        return self._random.choice(
            PAGE_SECTIONS[section][1].split()
            if self._chance(self._name_rate)
            else ['""']
        )

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._part(section)
            for section in self._random.sample(sections, len(sections))
            if self._chance(probability)
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._times(2, 7)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._text(min_words, max_words, 0.1)}</a>"

    def _text(self, min_words: int, max_words: int, full_stop_prob: float = 0.3) -> str:
        num_words = min_words + int(
            (max_words - min_words + 1) * self._random.random() ** 2
        )
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )
        return escape(text) + "." * self._chance(full_stop_prob)

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
