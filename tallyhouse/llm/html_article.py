"""Extract a page's article text by removing template content and boilerplate elements."""

import re
from collections.abc import Callable, Set
from itertools import accumulate

from tallyhouse.llm.html_tree import Element, Page

# Tags, ARIA roles and class or id keywords that indicate non-article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" describe an element's features or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags used for page layout rather than for marking up text.
CONTAINER_TAGS = frozenset("article body center div form html main section".split())

# Recurring text keeps a small weight so that extraction still works on near-duplicate pages.
RECURRING_WEIGHT = 0.1
SOME, MOST = 0.15, 0.75


def extract_article_text(
    page: Page, recurring: Set[int] = frozenset(), site_wide: Set[int] = frozenset()
) -> str:
    """Return a page's article text, given the subtree hashes of its host's template."""
    return "\n".join(
        page.blocks[i] for i in _ArticleExtractor(page, recurring, site_wide).blocks()
    )


class _ArticleExtractor:
    """Scores page-specific text to locate the article container and select its content blocks."""

    def __init__(self, page: Page, recurring: Set[int], site_wide: Set[int]):
        self._page = page
        self._recurring = recurring
        self._site_wide = site_wide
        self._with_headline = _holders(page, self._is_headline)
        self._with_main = _holders(
            page, lambda element: _has_tag_or_role(element, "main")
        )
        self._elements, boilerplate = _walk(page.root, self._is_furniture)
        self._furniture = set(boilerplate)
        weights = [
            len(text) - link_chars
            for text, link_chars in zip(page.blocks, page.linked_chars)
        ]
        _, recurring_elements = _walk(
            page.root, lambda element: element.subtree in recurring
        )
        for element in recurring_elements + boilerplate:
            is_boilerplate = element.subtree in site_wide or element in self._furniture
            for block_index in range(element.start, element.stop):
                weights[block_index] *= 0 if is_boilerplate else RECURRING_WEIGHT
        self._weights = list(accumulate(weights, initial=0))

    def blocks(self) -> list[int]:
        article = self._declared_article()
        content_root, densest = (
            (article, article) if article else self._likeliest_holder()
        )
        content_blocks = dict.fromkeys(range(content_root.start, content_root.stop))
        paragraph_signatures = {
            _get_tag_and_class(element)
            for element in self._elements
            if element.start in content_blocks and not element.children
            if element.subtree not in self._recurring
        }

        def should_remove(element: Element) -> bool:
            if element.subtree in self._site_wide or element in self._furniture:
                return True
            is_recurring = element.subtree in self._recurring
            if article and not is_recurring:
                return False
            is_paragraph = (
                not element.children
                and _get_tag_and_class(element) in paragraph_signatures
            )
            is_body = self._weight(element) > MOST * self._weight(content_root)
            is_container = (
                element.name in CONTAINER_TAGS and not is_paragraph and not is_body
            )
            return (
                self._is_links(element)
                or is_container
                and (is_recurring or self._is_slot(element, densest))
            )

        for element in _walk(content_root, should_remove)[1]:
            for block_index in range(element.start, element.stop):
                del content_blocks[block_index]
        return list(content_blocks)

    def _declared_article(self) -> Element | None:
        """Return the highest-weight ``article`` element containing a headline.

        Falls back to articles with more than ``SOME`` of the page's weight, then to None.
        """
        articles = [
            element
            for element in self._elements
            if _has_tag_or_role(element, "article")
        ]
        min_weight = SOME * self._weight(self._page.root)
        headline_articles = [
            article for article in articles if article in self._with_headline
        ]
        large_articles = [
            article for article in articles if self._weight(article) > min_weight
        ]
        return max(headline_articles or large_articles, key=self._weight, default=None)

    def _likeliest_holder(self) -> tuple[Element, Element]:
        """Return the inferred content root and the densest container (highest direct weight).

        The content root is the smallest element enclosing that container, any siblings that
        continue the article, and the headline.
        """
        main_elements = (
            element for element in self._elements if _has_tag_or_role(element, "main")
        )
        content_root = max(main_elements, key=self._weight, default=self._page.root)
        candidates = _walk(content_root, self._furniture.__contains__)[0]
        containers = (
            element
            for element in candidates
            if element.name in CONTAINER_TAGS or element.name == "td"
        )
        densest = max(containers, key=self._direct_weight, default=content_root)
        path_to_densest = _holders(self._page, lambda element: element is densest)
        while content_root is not densest:
            next_root = next(
                child for child in content_root.children if child in path_to_densest
            )
            siblings = (
                child
                for child in content_root.children
                if _get_tag_and_class(child) == _get_tag_and_class(next_root)
            )
            combined_weight = sum(map(self._weight, siblings))
            if next_root.name == "section":
                spans_siblings = combined_weight > self._weight(next_root)
            else:
                spans_siblings = (
                    next_root not in self._with_headline
                    and MOST * combined_weight > self._weight(next_root)
                )
            if (
                spans_siblings
                or content_root in self._with_headline
                and next_root not in self._with_headline
            ):
                break
            content_root = next_root
        return content_root, densest

    def _is_slot(self, container: Element, densest: Element) -> bool:
        """Check for a template heading followed by per-page content, such as a comment section."""
        if (
            not container.children
            or container.start <= densest.start
            and densest.stop <= container.stop
        ):
            return False
        return (
            container.children[0].subtree in self._site_wide
            and container not in self._with_headline
        )

    def _is_furniture(self, element: Element) -> bool:
        """Check whether an element's markup identifies it as boilerplate.

        Keywords and ``form`` or ``header`` tags are ignored on elements that wrap the article.
        """
        tag, attributes = element.name, element.attributes
        if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
            return True
        is_flagged = tag in ("form", "header")
        if attributes and tag != "body" and tag not in HEADING_TAGS:
            is_flagged |= _has_boilerplate_keyword(
                f"{attributes.get('class')} {attributes.get('id')}"
            )
        return (
            is_flagged
            and element not in self._with_headline
            and element not in self._with_main
        )

    def _is_headline(self, element: Element) -> bool:
        """Check whether the element is an ``h1`` that is neither a link nor repeated site-wide."""
        is_page_heading = (
            element.name == "h1" and element.subtree not in self._site_wide
        )
        return is_page_heading and not self._is_links(element)

    def _is_links(self, element: Element) -> bool:
        page = self._page
        block_indices = range(element.start, element.stop)
        return all(
            page.linked_chars[i] > MOST * len(page.blocks[i]) for i in block_indices
        )

    def _weight(self, element: Element) -> float:
        return self._weights[element.stop] - self._weights[element.start]

    def _direct_weight(self, container: Element) -> float:
        """Return the weight of a container's direct paragraphs, excluding nested structures."""
        nested = (
            child
            for child in container.children
            if child.children or child.stop > child.start + 1
        )
        return self._weight(container) - sum(
            self._weight(child) for child in nested if child.name != "p"
        )


def _walk(
    root: Element, should_prune: Callable[[Element], bool]
) -> tuple[list[Element], list[Element]]:
    """Traverse breadth-first from ``root``, returning visited elements and pruned subtree roots."""
    visited, pruned = [root], []
    for parent in visited:
        for child in parent.children:
            (pruned if should_prune(child) else visited).append(child)
    return visited, pruned


def _holders(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching ``predicate`` and all of their ancestors."""
    matches = set(filter(predicate, page.elements))
    for element in [*page.elements, page.root] if matches else ():
        if not matches.isdisjoint(element.children):
            matches.add(element)
    return matches


def _has_boilerplate_keyword(class_and_id: str) -> bool:
    words = WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", class_and_id))
    return not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))


def _has_tag_or_role(element: Element, name: str) -> bool:
    return name in (element.name, element.attributes.get("role"))


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.name, element.attributes.get("class")
