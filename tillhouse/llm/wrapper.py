"""Wrapper induction from a site's pages, using simple tree matching (Yang, 1991).

The wrapper is a tree of slots. Each page is aligned with it and adds any missing slots. Text that
is constant in its slot is treated as template. Variable slots are also dropped if they are link
lists or marked as asides, since menus and adverts often change from page to page. The article is
the subtree in which the remaining text is concentrated.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import islice, pairwise

from xxhash import xxh3_64_intdigest

from tillhouse.llm.html_tree import Node

# Maximum children per slot to align by tree matching, which has quadratic cost.
# Additional children are matched by tag, name and position from the end.
MAX_CHILDREN = 64
# Subtree depth compared when matching siblings. The limit keeps deep pages cheap to align.
LOOKAHEAD = 3

# A slot is constant if at most this fraction of its pages have unique text in it.
CONSTANT_SHARE = 0.2
# Text in a variable slot is template only if all articles have it and there are at least this many.
MIN_ARTICLES = 5
# Minimum word overlap for two texts to count as near-duplicates.
DUPLICATE_THRESHOLD = 0.8
# Minimum words in a paragraph. Shorter blocks, such as dates or references, do not make an article.
PARAGRAPH_WORDS = 20
# Minimum fraction of the variable text a child needs to be the article, with or without a headline.
SHARE_WITH_HEADLINE, SHARE_WITHOUT = 0.25, 0.66

_REPEATING_TAGS = frozenset(["p", "li", "tr"])
_LAYOUT_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)


def extract_articles(
    pages: Sequence[Node], template_flags: Mapping[int, bool] | None = None
) -> list[str]:
    """Extract the article from each page of one site. For a single page, only its markup is used.

    `template_flags` classifies blocks site-wide and overrides what is inferred from these pages.
    """
    wrapper = Wrapper(pages)
    for page in pages:
        wrapper.weigh(page, template_flags or {})
    return [" ".join(wrapper.article(page)) for page in pages]


def count_template_votes(pages: Sequence[Node]) -> Counter[tuple[int, bool]]:
    """Count the pages on which each block is, and is not, classified as template."""
    wrapper = Wrapper(pages)
    return Counter(
        (block_hash, bool(nodes))
        for page in pages
        for block_hash, nodes in wrapper.judge(page)
    )


class Slot:
    """A position in the merged layout, with statistics on the page content aligned to it."""

    def __init__(self, node: Node):
        self.tag, self.name = node.tag, node.name
        self.children: list[Slot] = []
        self.further: dict[tuple[str, str, int], Slot] = {}
        self.articles: set[int] = set()
        self.articles_by_text: dict[str, set[int]] = defaultdict(set)
        self.chars = self.link_chars = self.content_chars = 0

    @cached_property
    def is_constant(self) -> bool:
        """Whether nearly all pages share their text in this slot with another page."""
        with_unique_text = set().union(
            *(ids for ids in self.articles_by_text.values() if len(ids) == 1)
        )
        return len(with_unique_text) <= CONSTANT_SHARE * len(self.articles)


class Wrapper:
    """The merged layout of a set of pages, with a mapping from each node to its slot."""

    def __init__(self, pages: Sequence[Node]):
        self._slots: dict[Node, Slot] = {}
        self._content: dict[Node, int] = {}
        for page in pages:
            _unmark_article_containers(page)
        root = Slot(Node("body"))
        article_ids = _assign_article_ids(pages)
        self._n_articles = len(set(article_ids))
        self._nodes = {page: _nodes_by_block(page) for page in pages}
        self._articles_by_block: dict[int, set[int]] = defaultdict(set)
        for page, article_id in zip(pages, article_ids):
            self._absorb(root, page, article_id)
            for block_hash in self._nodes[page]:
                self._articles_by_block[block_hash].add(article_id)

    def judge(self, page: Node) -> Iterator[tuple[int, list[Node]]]:
        """Yield each block hash in a page with the block's nodes that are classified as template."""
        for block_hash, nodes in self._nodes[page].items():
            # A block that follows articles of different lengths may be aligned to several slots.
            in_all_articles = (
                len(self._articles_by_block[block_hash])
                == self._n_articles
                >= MIN_ARTICLES
            )
            yield block_hash, list(filter(self._is_template, nodes)) or (
                nodes if in_all_articles else []
            )

    def weigh(self, page: Node, template_flags: Mapping[int, bool]) -> None:
        """Compute a page's content length per node. Call on every page before calling `article`."""
        template_nodes = set()
        for block_hash, flagged_nodes in self.judge(page):
            if template_flags.get(block_hash, bool(flagged_nodes)):
                template_nodes.update(flagged_nodes or self._nodes[page][block_hash])
        self._weigh(page, template_nodes)

    def article(self, node: Node) -> list[str]:
        """Return the text blocks of the article within a node."""
        children = [child for child in node.children if self._content.get(child)]
        body = self._body(node, children)
        if body is None:
            return self._blocks(node)
        blocks = []
        for child in children:
            if child is body or (
                child.name and (child.tag, child.name) == (body.tag, body.name)
            ):
                blocks += self.article(child)
            elif not blocks and not self._headline(body):
                blocks += self._headline(child)
        return blocks

    def _absorb(self, slot: Slot, node: Node, article_id: int) -> None:
        self._slots[node] = slot
        slot.articles.add(article_id)
        if node.text:
            slot.articles_by_text[node.text].add(article_id)
            slot.chars += len(node.text)
            slot.link_chars += node.link_chars
            return
        runs = _group_repeating_children(node)
        insert_at = 0
        remaining = Counter((run[0].tag, run[0].name) for run in runs)
        for run, child_slot in zip(
            runs, _align(slot.children, [run[0] for run in runs])
        ):
            key = run[0].tag, run[0].name
            remaining[key] -= 1
            if child_slot:
                insert_at = slot.children.index(child_slot) + 1
            elif len(slot.children) < MAX_CHILDREN:
                child_slot = Slot(run[0])
                slot.children.insert(insert_at, child_slot)
                insert_at += 1
            else:
                child_slot = slot.further.setdefault(
                    (*key, remaining[key]), Slot(run[0])
                )
            for child_node in run:
                self._absorb(child_slot, child_node, article_id)

    def _weigh(self, node: Node, template_nodes: set[Node]) -> int:
        """Count the content characters in each node's subtree and add them to the node's slot."""
        slot = self._slots[node]
        if (
            node.is_aside
            or node in template_nodes
            or 3 * slot.link_chars > 2 * slot.chars
        ):
            return 0
        child_chars = sum(self._weigh(child, template_nodes) for child in node.children)
        self._content[node] = len(node.text) + child_chars
        slot.content_chars += self._content[node]
        return self._content[node]

    def _is_template(self, node: Node) -> bool:
        slot = self._slots[node]
        article_count = len(slot.articles_by_text[node.text])
        in_all_articles = article_count == self._n_articles >= MIN_ARTICLES
        return in_all_articles or (article_count > 1 and slot.is_constant)

    def _body(self, node: Node, children: list[Node]) -> Node | None:
        """Select the child containing the article, if any, by its slot's mean content length."""
        if node.tag == "article" or any(child.tag == "p" for child in children):
            return None
        slots = {self._slots[child] for child in children}
        mean_chars = {slot: slot.content_chars / len(slot.articles) for slot in slots}
        total_chars = sum(sorted(mean_chars.values()))
        candidates = []
        for child in children:
            headline_chars = (
                sum(map(len, self._headline(child))) if child.tag in _LAYOUT_TAGS else 0
            )
            has_headline = 0 < 2 * headline_chars < self._content[child]
            share = mean_chars[self._slots[child]] / total_chars
            if child.tag in _LAYOUT_TAGS and share >= (
                SHARE_WITH_HEADLINE if has_headline else SHARE_WITHOUT
            ):
                candidates.append((has_headline, share, child))
        return (
            max(candidates, key=lambda candidate: candidate[:2])[2]
            if candidates
            else None
        )

    def _headline(self, node: Node) -> list[str]:
        h1_nodes = (
            n
            for n in node.walk(with_asides=False)
            if n.tag == "h1" and self._content.get(n)
        )
        return next(map(self._blocks, h1_nodes), [])

    def _blocks(self, node: Node) -> list[str]:
        return [
            n.text
            for n in node.walk(with_asides=False)
            if n.text and n in self._content
        ]


def _group_repeating_children(node: Node) -> list[list[Node]]:
    """Group a node's children into runs of consecutive repeating elements, such as paragraphs."""
    runs: list[list[Node]] = []
    for child in node.children:
        matches_previous = runs and (runs[-1][0].tag, runs[-1][0].name) == (
            child.tag,
            child.name,
        )
        if matches_previous and (child.name or child.tag in _REPEATING_TAGS):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def _align(slots: list[Slot], nodes: list[Node]) -> list[Slot | None]:
    """Return each node's slot in an optimal order-preserving alignment, or None if unmatched."""
    if len(slots) == len(nodes) == 1:
        return [slots[0] if slots[0].tag == nodes[0].tag else None]
    scores = _alignment_scores(slots, nodes, LOOKAHEAD)
    matched = [None] * len(nodes)
    i, j = len(slots), len(nodes)
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched[j] = slots[i]
    return matched


def _alignment_scores(
    slots: list[Slot], nodes: list[Node], levels: int
) -> list[list[int]]:
    """Build a matrix where [i][j] is the best score for the first i slots and first j nodes."""
    scores = [[0] * (len(nodes) + 1)]
    for slot in slots:
        prev_row, row = scores[-1], [0]
        for j, node in enumerate(nodes):
            match_score = (
                prev_row[j] + _score(slot, node, levels) if slot.tag == node.tag else 0
            )
            row.append(max(row[j], prev_row[j + 1], match_score))
        scores.append(row)
    return scores


def _score(slot: Slot, node: Node, levels: int) -> int:
    """Score the similarity of two trees with the same root tag; minimal if class or id differs."""
    if slot.name != node.name:
        return 1
    if not (levels and slot.children and node.children):
        return 3
    return (
        3
        + _alignment_scores(
            slot.children,
            [run[0] for run in _group_repeating_children(node)],
            levels - 1,
        )[-1][-1]
    )


def _nodes_by_block(page: Node) -> dict[int, list[Node]]:
    """Group text nodes by a hash of their text and ancestor path, which is stable across pages."""
    nodes, stack = defaultdict(list), [(page, 0)]
    while stack:
        node, parent_hash = stack.pop()
        block_hash = (
            xxh3_64_intdigest(
                f"{node.tag} {node.name} {node.text}".encode(), parent_hash
            )
            >> 1
        )
        if node.text:
            nodes[block_hash].append(node)
        stack += [(child, block_hash) for child in node.children if not child.is_aside]
    return nodes


class _Candidate:
    """A page's candidate article text: the text in `<article>`, falling back to all its prose."""

    def __init__(self, page: Node, rare_texts: list[str]):
        texts = _prose_texts(page)
        for node in page.walk(with_asides=False):
            if node.tag == "article":
                article_texts = _prose_texts(node)
                if _headlines(node) or 2 * sum(map(len, article_texts)) > sum(
                    map(len, texts)
                ):
                    page, texts = node, article_texts
                    break
        self.pairs = _bigram_hashes(texts)
        self.headline = _bigram_hashes(_headlines(page))
        longest = max(rare_texts, key=lambda text: (len(text), text), default="")
        words = longest.split()
        self.words = set(words)
        self.has_paragraph = len(words) >= PARAGRAPH_WORDS
        self.paragraph = _bigram_hashes([longest])

    def copies(self, other: "_Candidate") -> bool:
        """Return whether `other` contains nearly all of this text or shares its longest rare block.

        A page with its own headline and paragraph is distinct, however much template it shares.
        """
        larger, smaller = self.words, other.words
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        if _is_mostly_contained(larger, smaller):
            return True
        return (
            not self.has_paragraph
            or _is_mostly_contained(self.headline, other.headline)
            or _is_mostly_contained(self.paragraph, other.pairs)
        ) and _is_mostly_contained(self.pairs, other.pairs)


def _prose_texts(node: Node) -> list[str]:
    return [
        n.text
        for n in node.walk(with_asides=False)
        if 3 * n.link_chars < 2 * len(n.text)
    ]


def _headlines(node: Node) -> list[str]:
    return [
        text
        for n in node.walk(with_asides=False)
        if n.tag == "h1"
        for text in _prose_texts(n)
    ]


def _bigram_hashes(texts: list[str]) -> set[int]:
    return set().union(*(map(hash, pairwise(["", *text.split()])) for text in texts))


def _is_mostly_contained(items: set, reference: set) -> bool:
    """Check that nearly all `items` are in `reference`. Sampling a third usually rules this out."""
    min_overlap = DUPLICATE_THRESHOLD * len(items)
    sample_size = len(items) // 3
    return (
        0 < min_overlap <= len(reference)
        and len(reference.intersection(islice(items, sample_size)))
        + len(items)
        - sample_size
        >= min_overlap
        and len(items & reference) >= min_overlap
    )


def _assign_article_ids(pages: Sequence[Node]) -> list[int]:
    """Give near-duplicate pages the same article ID so their text is not mistaken for template.

    Each page is compared with longer ones. A page with no rare text adds no evidence, so it gets
    the first article's ID unless it is a duplicate.
    """
    page_texts = [
        frozenset(node.text for node in page.walk(with_asides=False)) for page in pages
    ]
    distinct_pages = set(page_texts)
    doc_freq = Counter(text for page in distinct_pages for text in page)
    max_freq = max(len(distinct_pages) / 2, 1)
    rare_texts = (
        [text for text in page if doc_freq[text] <= max_freq] for page in page_texts
    )
    candidates = enumerate(map(_Candidate, pages, rare_texts))
    articles, article_ids = [], [0] * len(pages)
    for index, page in sorted(candidates, key=lambda entry: -len(entry[1].pairs)):
        article_id = next(
            (i for i, article in enumerate(articles) if page.copies(article)), None
        )
        if article_id is None and page.words:
            article_id = len(articles)
            articles.append(page)
        article_ids[index] = article_id or 0
    return article_ids


def _unmark_article_containers(page: Node) -> None:
    """Clear the aside flag on article containers, such as a page-wide form, and on headlines."""

    def count_prose_chars(node: Node) -> int:
        return sum(len(n.text) - n.link_chars for n in node.walk())

    total_chars = count_prose_chars(page)
    for parent in page.walk(with_asides=False):
        for index, node in enumerate(parent.children):
            nodes_by_tag = {n.tag: n for n in node.walk()} if node.is_aside else {}
            has_headline = "h1" in nodes_by_tag and (
                "article" in nodes_by_tag or node.tag in _LAYOUT_TAGS
            )
            if "main" in nodes_by_tag or (
                has_headline and 2 * count_prose_chars(node) > total_chars
            ):
                node.is_aside = False
            elif "h1" in nodes_by_tag and parent.tag == "article":
                parent.children[index] = Node(
                    "h1", children=nodes_by_tag["h1"].children
                )
