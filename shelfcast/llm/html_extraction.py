"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors with
decreasing weights. A container's score is discounted by its link density. The highest-scoring container is
kept, along with any siblings that appear to continue its content.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)
from shelfcast.llm.workers import as_strings, map_texts

COMMAS = ",،、，"
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_NAME_FACTOR = 3.0
ARTICLE_SCORE = 6.0
SIBLING_SCORE_RATIO = 0.2
SHORT_SIBLING_SCORE_RATIO = 0.6
SHORT_SIBLING_SCORE = 10.0
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.75
# Elements that structure body text. They propagate scores but are never selected as the article container.
FLOW_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure header hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = BLOCK_TAGS - FLOW_TAGS
MENU_TAGS = BLOCK_TAGS - PARAGRAPH_TAGS - {"td", "th", "tr"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each row of `pages` (`page_id`, `url`, `html`).

    `text` holds the article's blocks in page order, one per line, with character references decoded and whitespace
    collapsed; a `<br>` ends a block. It is empty for null or empty HTML and for pages containing only boilerplate.
    Ids and URLs pass through even if null or duplicated, and other columns are dropped.
    Pages are parsed in full regardless of length or nesting depth, and no shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html) for html in as_strings(batch["html"])]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": [len(t) for t in texts],
        }

    source = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return map_texts(
        source,
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
        "html",
    )


def main_text(html: str) -> str:
    """Extract the article text of one page. Ties between containers go to the first in page order."""
    elements, blocks = parse_page(html)
    if not blocks:
        return ""
    page = _ScoredPage(elements, blocks)
    content_elements = page.kept_elements()
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


class _ScoredPage:
    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.suspected = set()
        self.article_of = {}
        self.container_of = {}
        for element in elements:
            if element.suspect or element.parent in self.suspected:
                self.suspected.add(element)
            parent_article = (
                None if element.suspect else self.article_of.get(element.parent)
            )
            self.article_of[element] = (
                element if element.tag == "article" else parent_article
            )
            is_container = (
                element.parent is None
                or element.suspect
                or element.tag in CONTAINER_TAGS
            )
            self.container_of[element] = (
                element if is_container else self.container_of[element.parent]
            )
        self.chars = Counter()
        self.link_chars = Counter()
        self.points = Counter()
        for block in blocks:
            self.chars[block.element] += len(block.text)
            self.link_chars[block.element] += block.link_chars
            self._pass_up(block)
        for element in reversed(elements[1:]):
            if not element.suspect:
                self.chars[element.parent] += self.chars[element]
                self.link_chars[element.parent] += self.link_chars[element]

    def kept_elements(self) -> set[Element]:
        """Return the best container, its related siblings and their descendants, excluding boilerplate and menus."""
        best = self._best_container()
        if best is None:
            return set()
        selected = {
            best,
            *(
                e
                for e in self.elements
                if e.parent is best.parent and self._continues(e, best)
            ),
        }
        for element in self.elements:
            if (
                element.parent in selected
                and not element.suspect
                and not self._is_menu(element)
            ):
                selected.add(element)
        return selected

    def score(self, element: Element) -> float:
        is_content = element.named_content or self.article_of[element] is not None
        return (
            self.points[element]
            * (1 - self._link_density(element))
            * (CONTENT_NAME_FACTOR if is_content else 1)
        )

    def _pass_up(self, block: Block) -> None:
        """Propagate a block's score to its ancestor containers.

        Propagation stops at suspected boilerplate, so that a long sidebar cannot make its wrapper the top candidate.
        """
        length = len(block.text)
        score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + length / CHARS_PER_POINT
            + sum(map(block.text.count, COMMAS))
        )
        element = block.element
        for weight in ANCESTOR_WEIGHTS:
            element = self.container_of[element]
            self.points[element] += score * weight
            if element.suspect or element.parent is None:
                break
            element = element.parent

    def _best_container(self) -> Element | None:
        """Return the container most likely to hold the article, or None if there is no candidate.

        Suspected boilerplate may wrap the whole page, so its descendants are considered if nothing else qualifies.
        """
        candidates = [
            e
            for e in self.elements
            if self.points[e] and not e.suspect and not self._is_menu(e)
        ]
        likely_articles = [
            e for e in candidates if e.named_content or self.score(e) >= ARTICLE_SCORE
        ]
        all_in_boilerplate = likely_articles and self.suspected.issuperset(
            likely_articles
        )
        candidates = (
            likely_articles
            if all_in_boilerplate
            else [e for e in candidates if e not in self.suspected]
        )
        if not candidates:
            return None
        best = max(candidates, key=self.score)
        if self.article_of[best]:
            return self.article_of[best]
        while best.parent and not best.named_content and self._is_part_of_parent(best):
            best = best.parent
        return best

    def _is_part_of_parent(self, element: Element) -> bool:
        """Return whether the element holds all of its parent's text or is a section of a content container."""
        parent = element.parent
        if parent.suspect:
            return False
        return self.chars[parent] == self.chars[element] or (
            element.tag == "section" and parent.named_content
        )

    def _continues(self, sibling: Element, best: Element) -> bool:
        if sibling.suspect or not self.chars[sibling]:
            return False
        is_prose = self._link_density(sibling) <= PROSE_LINK_DENSITY
        if best.tag in ("article", "main"):
            is_similar = sibling.tag == best.tag and self.score(
                sibling
            ) >= SIBLING_SCORE_RATIO * self.score(best)
            return is_prose and (is_similar or sibling.tag == "h1")
        if sibling.tag in FLOW_TAGS:
            is_substantial = (
                self.chars[sibling] >= FULL_PARAGRAPH_CHARS or best.parent.named_content
            )
            return is_prose and (is_substantial or sibling.tag in HEADING_TAGS)
        min_ratio = (
            SHORT_SIBLING_SCORE_RATIO
            if self.score(sibling) < SHORT_SIBLING_SCORE
            else SIBLING_SCORE_RATIO
        )
        return is_prose and self.score(sibling) >= min_ratio * self.score(best)

    def _is_menu(self, element: Element) -> bool:
        """Return whether the element is a container made up mostly of links.

        Paragraphs, list items and table cells never count as menus; they are kept or dropped with their container.
        """
        return (
            element.tag in MENU_TAGS or element.parent is None
        ) and self._link_density(element) > MENU_LINK_DENSITY

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)
