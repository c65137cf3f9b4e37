"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its number of characters per tag, penalised by its share of link text. The
element with the highest sum of child densities is the core of the content. The minimum density on
the path from the body to the core is the threshold for including other parts of the page. Elements
that the markup identifies as boilerplate are excluded from the counts, because density alone
cannot distinguish a long notice or comment from an article.
"""

import math
import re
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from tallylake.llm.batches import Fields, apply_text_udf
from tallylake.llm.expressions import with_struct_fields
from tallylake.llm.page_tree import BLOCK_TAGS, CONTAINER_TAGS, PageTree

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
# Class names with these prefixes describe a layout, a topic or a part of the article itself.
_MODIFIER_WORDS = frozenset({"category", "has", "no", "tag", "with", "without"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "section", "story"})

# Lists, tables and quotations can be part of an article but never the entire article.
_CONTENT_GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot th thead tr ul".split()
)
_REGION_TAGS = CONTAINER_TAGS - _CONTENT_GROUP_TAGS
_MAX_LINK_DENSITY = 0.8
# Trust an article or main tag if it reaches this fraction of the page's highest density sum.
_COMPARABLE_SHARE = 0.5

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _classify_element(tag: str, raw_attrs: str) -> str:
    """Classify an element by its tag and attributes.

    Returns `furniture` (boilerplate), `suspect` (likely boilerplate), `header`, `main` or a tag.
    """
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if not raw_attrs and tag != "form":
        return tag
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        return "furniture"
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    # Heading and anchor ids are derived from their text, so they do not indicate a role.
    role_attrs = ("class", "role", "id") if tag in CONTAINER_TAGS else ("class", "role")
    for name in " ".join(attrs.get(key, "") for key in role_attrs).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words[:-1]):
            if not _BOILERPLATE_WORDS.isdisjoint(words):
                return "suspect"
            if not _HEADER_WORDS.isdisjoint(words):
                return "header" if _ARTICLE_WORDS.isdisjoint(words) else "div"
    return "suspect" if tag == "form" else tag


class _PageStats:
    """Counts and text densities for one page, stored as lists indexed by element."""

    def __init__(self, html: str):
        tree = PageTree(html)
        self.elements = tree.elements
        self.runs = tree.runs
        self.roles = [
            _classify_element(elem.tag, elem.attributes) for elem in self.elements
        ]
        char_counts = [0] * len(self.elements)
        for idx, _, text in self.runs:
            char_counts[idx] += len(text.strip())
        in_link = self._within("a")
        link_chars = [
            chars if link else 0
            for chars, link in zip(char_counts, in_link, strict=True)
        ]
        self.page_link_share = max(sum(link_chars), 1) / max(sum(char_counts), 1)
        self.dropped = [False] * len(char_counts)
        self._drop_furniture(
            self._totals([a - b for a, b in zip(char_counts, link_chars, strict=True)])
        )
        self.chars, self.link_chars = self._totals(char_counts), self._totals(
            link_chars
        )
        self.tags = self._totals([1] * len(char_counts))
        self.links = self._totals([element.tag == "a" for element in self.elements])
        self.densities = [self._density(idx) for idx in range(len(char_counts))]

    def _within(self, *names: str) -> list[int]:
        """Return each element's nearest ancestor-or-self with a tag or role in `names`, or 0."""
        nearest = [0] * len(self.elements)
        for idx, element in enumerate(self.elements):
            is_match = element.tag in names or self.roles[idx] in names
            nearest[idx] = idx if is_match else nearest[max(element.parent, 0)]
        return nearest

    def _totals(self, counts: list[int]) -> list[int]:
        """Sum `counts` over each subtree, excluding dropped elements."""
        totals = list(counts)
        for idx in range(len(totals) - 1, 0, -1):
            if self.dropped[idx]:
                totals[idx] = 0
            else:
                totals[self.elements[idx].parent] += totals[idx]
        return totals

    def _drop_furniture(self, non_link_chars: list[int]) -> None:
        """Drop boilerplate, page headers and nested articles (treated as reader comments).

        Likely boilerplate is kept if it is inside a code block, or if it contains a headline or
        main element and most of the page's non-link text.
        """
        landmarks = self._totals([role in ("h1", "main") for role in self.roles])
        in_code = self._within("code", "pre")
        in_content = self._within("article", "main")
        in_article = self._within("article")
        for idx, element in enumerate(self.elements[1:], 1):
            role = self.roles[idx]
            should_drop = (
                role == "suspect"
                or (role == "header" and not in_content[idx])
                or (role == "article" and in_article[element.parent] > 0)
            )
            if should_drop:
                wraps_page = (
                    landmarks[idx] and 2 * non_link_chars[idx] > non_link_chars[0]
                )
                should_drop = not wraps_page and not in_code[idx]
            self.dropped[idx] = (
                should_drop or role == "furniture" or self.dropped[element.parent]
            )

    def _density(self, idx: int) -> float:
        """Compute an element's composite text density, treating zero denominators as one."""
        chars = self.chars[idx]
        link_chars = self.link_chars[idx]
        if not chars:
            return 0.0
        tags = max(self.tags[idx] - 1, 1)
        link_penalty = (
            chars / max(chars - link_chars, 1) * link_chars
            + self.page_link_share * chars
        )
        text_link_ratio = chars / max(link_chars, 1) * tags / max(self.links[idx], 1)
        return (
            chars
            / tags
            * math.log(max(text_link_ratio, 1))
            / math.log(math.log(link_penalty + math.e))
        )

    def _densest_regions(self) -> tuple[list[int], list[float]]:
        """Return each subtree's region with the highest density sum (-1 if none), and that sum.

        The body contains every region, so only text outside those regions counts toward its sum.
        """
        sums = [0.0] * (len(self.elements) + 1)
        for idx, _, text in self.runs:
            if self.elements[idx].tag in _REGION_TAGS and self.chars[idx]:
                share = len(text.strip()) / self.chars[idx]
                sums[idx] += self.densities[idx] * share * max(self.tags[idx] - 1, 1)
        densest = [-1] * (len(self.elements) + 1)
        for idx in range(len(self.elements) - 1, -1, -1):
            element = self.elements[idx]
            is_region = element.tag in _REGION_TAGS and self.chars[idx]
            if is_region and sums[idx] >= sums[densest[idx]]:
                densest[idx] = idx
            if idx:
                if element.parent or element.tag not in _REGION_TAGS:
                    sums[element.parent] += self.densities[idx]
                if (
                    densest[idx] >= 0
                    and sums[densest[idx]] >= sums[densest[element.parent]]
                ):
                    densest[element.parent] = densest[idx]
        return densest, [sums[region] for region in densest]

    def _path(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, up to the body."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def _dense_regions(
        self, scope: int, threshold: float, densest: list[int]
    ) -> list[int]:
        """Return the densest region of each element in `scope`, pruning subtrees below `threshold`.

        A block with no nested regions, such as a paragraph, is treated as its own region.
        """
        regions, idx = [], scope
        while idx < self.elements[scope].end:
            element = self.elements[idx]
            is_dense = self.chars[idx] and self.densities[idx] >= threshold
            if is_dense and densest[idx] >= 0:
                regions.append(densest[idx])
                idx += 1
            else:
                if is_dense and element.tag in BLOCK_TAGS:
                    regions.append(idx)
                idx = element.end
        return regions

    def _content(self) -> list[int]:
        """Select the content subtrees: dense regions and their related low-density elements.

        The content root is the lowest common ancestor of the headline and the core. A fully linked
        heading, such as a site name, is not used for this. The core is the densest region in the
        body, unless it has no headline and an article or main element with a headline has a
        comparable density sum. A region expands to its enclosing article if that article has a
        comparable sum. The content also includes the root's sections and standalone blocks, and
        everything between the headline and the last region.
        """
        (densest, sums), nearest_article = self._densest_regions(), self._within(
            "article"
        )
        headlines = [
            n for n, role in enumerate(self.roles) if role == "h1" and self.chars[n]
        ]
        titles = [n for n in headlines if self.link_chars[n] < self.chars[n]]
        containers = self._within("article", "main")
        comparable_sum = _COMPARABLE_SHARE * sums[0]
        has_title = densest[0] > 0 and any(
            densest[0] < n < self.elements[densest[0]].end
            and containers[n] <= densest[0]
            for n in titles
        )
        min_sum = sums[0] if has_title else comparable_sum
        candidates = (
            containers[n]
            for n in headlines
            if containers[n] and sums[containers[n]] >= min_sum
        )
        scope = max(candidates, key=lambda n: (sums[n], self.chars[n]), default=0)
        if (core := densest[scope]) < 0:
            return []
        path = self._path(core)
        headline = next(
            (n for n in reversed(titles) if scope < n < self.elements[core].end), 0
        )
        content_root = next((idx for idx in path if idx < headline), containers[core])
        regions = self._dense_regions(
            content_root, min(self.densities[n] for n in path), densest
        )
        dense_articles = [
            idx if sums[idx] >= comparable_sum else 0 for idx in nearest_article
        ]
        content = [dense_articles[region] or region for region in regions]
        if headline:
            core_path = {n for n in path if n >= content_root}
            last_region = max(regions)
            for idx in range(headline, self.elements[content_root].end):
                element = self.elements[idx]
                adjacent_to_path = element.parent in core_path and idx not in core_path
                is_article_part = (
                    element.tag == "section" or element.tag not in _REGION_TAGS
                )
                if idx == headline or (
                    adjacent_to_path and (is_article_part or idx < last_region)
                ):
                    content.append(idx)
        return content

    def _is_link_list(self, idx: int) -> bool:
        tag = self.elements[idx].tag
        is_link_container = (
            self.links[idx] > 1 and tag in CONTAINER_TAGS and tag != "article"
        )
        return (
            is_link_container
            and self.link_chars[idx] > _MAX_LINK_DENSITY * self.chars[idx]
        )

    def main_text(self) -> str:
        content = set(self._content())
        included = [0 in content] + [False] * (len(self.elements) - 1)
        for idx, element in enumerate(self.elements[1:], 1):
            if idx in content or included[element.parent]:
                included[idx] = not (self.dropped[idx] or self._is_link_list(idx))
        blocks = groupby(
            (run for run in self.runs if included[run[0]]), key=itemgetter(1)
        )
        lines = (
            " ".join("".join(run[2] for run in runs).split()) for _, runs in blocks
        )
        return "\n".join(line for line in lines if line)


def main_text(html: str) -> str:
    """Return a page's main text in document order, one block per line with whitespace collapsed."""
    return _PageStats(html).main_text()


def _extract_main_texts(pages: list[bytes]) -> Fields:
    return {"text": [main_text(page.decode()) for page in pages]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of each full `html` page, with entities decoded.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Null,
    empty and content-free pages produce an empty string. Unclosed, unmatched and truncated tags are
    tolerated at any nesting depth. All rows, including duplicates, are returned with their other
    columns. An existing `text` column is replaced. No shuffle is required.
    """
    return with_struct_fields(
        pages, apply_text_udf("html", "text string", lambda: _extract_main_texts)
    )
