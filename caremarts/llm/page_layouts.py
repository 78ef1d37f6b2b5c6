"""Generate synthetic training pages with varied layouts and known main text.

Crawled pages can only be labelled when their markup identifies the article, so they provide no
training signal for pages without such markup. These layouts fill that gap. They use placeholder
text, since the extractor only considers structure and lengths.
"""

from functools import partial
from random import Random

from caremarts.llm.page_trees import PART_NAMES

_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "header": ["header"],
    "menu": ["nav"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "related": ["aside", "nav"],
    "form": ["form"],
}
# Wrapper templates for the two columns and the whole page, with their sampling weights.
_COLUMN_TEMPLATES = {
    "{}{}": 10,
    "<div>{}{}</div>": 5,
    "<div class='with-sidebar'>{}{}</div>": 1,
    "<table><tr><td>{}<td>{}</table>": 1,
}
_PAGE_TEMPLATES = {"{}": 20, "<div>{}</div>": 8, "<form>{}</form>": 1}


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from ``seed``."""
    page = _SyntheticLayout(seed)
    return page.html(), "\n".join(page.main_text)


class _SyntheticLayout:
    def __init__(self, seed: int):
        self._draw = Random(seed)
        self._semantic_share = self._draw.choice([0, 0.5, 1, 1])
        self._named_share = self._draw.choice([0, 0.8, 1, 1, 1])
        self._furniture_share = self._draw.choice([0, 0.3, 0.5, 0.7, 0.7, 0.9])
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _pick(self, weights: dict[str, int]) -> str:
        return self._draw.choices(list(weights), list(weights.values()))[0]

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._draw.random())
        return f"{self._draw.getrandbits(24):x}" + " lorem" * (count - 1)

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _box(self, part: str, inner: str, force_hint: bool = False) -> str:
        """Wrap ``inner`` in a container whose tag or class may identify the page part."""
        is_semantic = part in _SEMANTIC_TAGS and self._chance(self._semantic_share)
        tag = self._draw.choice(
            _SEMANTIC_TAGS[part] if is_semantic else ["div", "div", "section"]
        )
        has_class = (
            self._chance(0.3)
            if is_semantic
            else force_hint or self._chance(self._named_share)
        )
        class_name = self._draw.choice(PART_NAMES[part]) if has_class else ""
        prefix = "post-" if has_class and self._chance(0.15) else ""
        if self._chance(0.2):
            inner = f"<div class='{'content' if class_name and self._chance(0.3) else ''}'>{inner}</div>"
        return f"<{tag} class='{prefix}{class_name}'>{inner}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a href='/'>{self._words(1, max_words)}</a> "

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(1, 7, lambda: self._link(max_words))
        return f"<ul>{self._several(1, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _remark(self, max_words: int) -> str:
        text = self._words(1 + max_words // 20, max_words)
        text += self._maybe(0.3, f" {self._link()}")
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _comment(self) -> str:
        author = self._link() if self._chance(0.5) else self._words(1, 4)
        inner = self._maybe(0.7, f"<div>{author}</div>")
        inner += self._several(1, 2, lambda: self._remark(150))
        tag = "article" if self._chance(self._semantic_share / 3) else "div"
        return f"<{tag} class='{'comment' * self._chance(self._named_share / 2)}'>{inner}</{tag}>"

    def _furniture(self, part: str, force_hint: bool) -> str:
        heading = f"<h3>{self._words(1, 4)}</h3>" * self._chance(0.5)
        if part == "menu":
            inner = self._links(3)
        elif part == "header":
            tag = self._draw.choice(["h1", "div", "p"])
            site_name = self._link() if self._chance(0.5) else self._words(1, 8)
            inner = f"<{tag}>{site_name}</{tag}>" + self._some("menu form")
            inner += self._maybe(0.3, self._remark(15))
        elif part in ("sidebar", "related"):
            make_teaser = (
                self._comment if self._chance(0.2) else lambda: self._remark(80)
            )
            entries = (
                self._links(10)
                if self._chance(0.6)
                else self._several(1, 3, make_teaser)
            )
            inner = heading + entries
        elif part == "comments":
            inner = heading + self._several(1, 6, self._comment) + self._some("form")
        else:
            inner = self._several(1, 2, lambda: self._remark(45)) + self._maybe(
                0.2, self._links(3)
            )
        if part == "footer" and self._chance(0.6):
            inner = inner * self._chance(0.5) + f"© {self._words(2, 20)}"
        return self._box(part, inner, force_hint)

    def _some(self, parts: str, force_hint: bool = False, rate: float = 1.0) -> str:
        sampled = [
            part for part in parts.split() if self._chance(rate * self._furniture_share)
        ]
        return "".join(self._furniture(part, force_hint) for part in sampled)

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record a main text block. A few words, or rarely all, may be a link."""
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4)
        if self._chance(0.15):
            text = f"{text} " * self._chance(0.85)
            self.main_text.append(text + link_text)
            text += f"<a href='/'>{link_text}</a>"
        else:
            self.main_text.append(text)
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _passage(self, paragraph_tag: str, max_words: int) -> str:
        kind = self._pick(
            {"p": 14, "h2": 2, "ul": 1, "table": 1, "quote": 1, "insert": 2}
        )
        if kind == "ul":
            return f"<ul>{self._several(2, 5, lambda: self._block('li', 1, 25))}</ul>"
        if kind == "table":
            rows = (
                self._several(2, 3, lambda: self._block("td", 1, 5)) for _ in range(2)
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "quote":
            return f"<figure>{self._block('p', 3, 50)}</figure>"
        if kind == "insert":
            return self._some(
                self._draw.choice(["advert", "related", "form", "notice"]), True
            )
        if kind == "h2":
            return self._block("h2", 1, 8)
        return self._block(paragraph_tag, 2, max_words)

    def _article(self) -> str:
        tag = self._draw.choices(["p", "div", "br"], [10, 1, 1])[0]
        max_words = self._draw.choice([8, 80, 200, 400])
        title = (
            self._block(self._pick({"h1": 17, "h2": 3}), 1, 14)
            if self._chance(0.8)
            else ""
        )
        has_container = self._chance(0.85)
        if title and has_container and self._chance(0.2):
            title = self._box("header", title)
        make_passage = partial(self._passage, tag, max_words)
        sections = [
            self._block(tag, max_words // 8, max_words)
            + self._several(0, self._draw.choice([0, 4, 12]), make_passage)
            for _ in range(self._draw.choice([1, 1, 1, 2, 3]))
        ]
        if self._chance(0.3):
            class_name = "text" * self._chance(self._named_share / 2)
            sections = [
                f"<div class='{class_name}'>{section}</div>" for section in sections
            ]
        body = "".join(sections) + self._some("related footer comments", True, 0.3)
        if not has_container:
            return title + body
        if self._chance(0.9):
            return self._box("content", title + body)
        return title + self._box("content", body)

    def html(self) -> str:
        """Generate the page's HTML and populate ``main_text``."""
        content = self._some("menu advert", rate=0.5)
        if self._chance(0.95):
            content += self._article() + self._some("advert related comments", rate=0.7)
        if self._chance(0.4):
            content = (
                self._box("content", content)
                if self._chance(0.6)
                else f"<div>{content}</div>"
            )
        columns = [content, self._some("sidebar")]
        self._draw.shuffle(columns)
        column_template = self._pick(_COLUMN_TEMPLATES)
        page = self._some("notice header menu") + column_template.format(*columns)
        page += self._some("form notice", rate=0.3) + self._some("footer", rate=1.5)
        return self._pick(_PAGE_TEMPLATES).format(page)
