"""Use the DOM structure to identify the article blocks that belong to a page's headline.

Notices, sidebars and reader comments are prose too, so per-block features cannot distinguish them from the article.
When the markup does not label them either, they are detected by their position on the page.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, islice, takewhile
from typing import NamedTuple

# Content regions by increasing confidence: no evidence (PAGE), markup (MAIN, ARTICLE) or the headline (STORY).
PAGE, MAIN, ARTICLE, STORY = range(4)
# Sentinel element ids for a heading in a possible site header, and for unlabelled comments.
IN_HEADER, _IN_THREAD = -1, -2

# In code points: the maximum byline length, and the minimum length to count as more than a byline or tagline.
_BYLINE, _SUBSTANTIAL = 60, 200
# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*((reader )?comments?|replies|(leser)?kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its features.

    ``heading`` is the heading level starting at 1, and ``furniture`` is the id of the nearest enclosing boilerplate
    element; both are 0 when not applicable. ``family`` identifies the sibling group: blocks with the same tag and
    the same direct parent, other than the body.
    """

    text: str
    length: int
    link_density: float
    stop_density: float
    heading: int
    furniture: int
    region: int
    family: str | None

    @property
    def unlinked(self) -> bool:
        """Whether at most half of the text is link text."""
        return self.link_density <= 0.5

    @property
    def running(self) -> int:
        """The prose length: the block's length if it could be an article paragraph, otherwise 0."""
        return (
            self.length if self.unlinked and not (self.heading or self.furniture) else 0
        )


class Container(NamedTuple):
    """An element spanning blocks ``[first, end)``. Siblings with the same tag and class share a ``kind``."""

    tag: str
    kind: tuple[int, str, str]
    first: int
    end: int

    @property
    def may_go_on(self) -> bool:
        """Whether ``kind`` is specific enough to treat matching siblings as continuations of the same text."""
        _, tag, classes = self.kind
        return bool(classes) or tag == "section"


def mark_article(blocks: list[Block], containers: list[Container], title: str) -> None:
    """Assign the headline's article blocks to the ``STORY`` region and mark comments as boilerplate.

    ``containers`` must be in closing order, so inner elements come first. If the page has no headline, no block is
    assigned to ``STORY`` and the search for comments starts from the first long group of paragraphs.
    """
    _unmark_wrapper_boilerplate(blocks, title)
    headline_idx = _find_headline(blocks, title, furniture=0)
    if headline_idx is None:
        headline_idx = _promote_header_headline(blocks, title)
    start = (
        min(
            _find_first_long_sibling_group(blocks, 0, _SUBSTANTIAL), default=len(blocks)
        )
        if headline_idx is None
        else headline_idx
    )
    for idx in chain.from_iterable(_find_trailing_comments(blocks, containers, start)):
        blocks[idx].furniture = _IN_THREAD
    if headline_idx is not None:
        for idx in _find_article_blocks(blocks, containers, headline_idx):
            blocks[idx].region = STORY


def _find_headline(blocks: list[Block], title: str, furniture: int) -> int | None:
    """Return the index of the headline, or None if there is no candidate.

    Candidates are ``h1`` headings and headings that match the title. They are ranked by title and markup evidence,
    then by the amount of prose that follows.
    """

    def matches_title(block: Block) -> bool:
        is_significant = block.heading == 1 or 3 * block.length > len(title)
        return title.startswith(block.text) or (is_significant and block.text in title)

    def score_heading(idx: int) -> tuple[int, int]:
        following = (blocks[i] for i in range(idx + 1, len(blocks)))
        section = takewhile(
            lambda block: not block.heading and (block.unlinked or block.furniture),
            following,
        )
        return matches_title(blocks[idx]) + (blocks[idx].region != PAGE), sum(
            block.running for block in section
        )

    headings = (
        i
        for i, block in enumerate(blocks)
        if block.heading and block.furniture == furniture
    )
    candidates = [
        i
        for i in headings
        if blocks[i].unlinked and (blocks[i].heading == 1 or matches_title(blocks[i]))
    ]
    if not candidates:
        return None
    best_idx = max(candidates, key=score_heading)
    # When sibling headings of the same level divide an article, it starts at the first one.
    return next(
        (
            i
            for i in candidates
            if blocks[i].family and blocks[i].family == blocks[best_idx].family
        ),
        best_idx,
    )


def _promote_header_headline(blocks: list[Block], title: str) -> int | None:
    """Promote a heading inside a header to the headline and return its index, or None if none qualifies.

    Outside marked content, such a heading is assumed to be the site name unless the page title starts with it.
    """
    for idx, block in enumerate(blocks):
        if (
            block.furniture == IN_HEADER
            and block.unlinked
            and title.startswith(block.text)
        ):
            block.furniture = 0
            return idx
    return None


def _unmark_wrapper_boilerplate(blocks: list[Block], title: str) -> None:
    """If all text is boilerplate, unmark the element with the most text, provided it contains a headline.

    This handles pages wrapped in a boilerplate element such as a form.
    """
    lengths = Counter()
    for block in blocks:
        lengths[block.furniture] += block.length * (
            block.unlinked and not block.heading
        )
    wrapper_id = max(lengths, key=lengths.get, default=0)
    if (
        lengths[0]
        or lengths[wrapper_id] < _SUBSTANTIAL
        or _find_headline(blocks, title, wrapper_id) is None
    ):
        return
    for block in blocks:
        if block.furniture == wrapper_id:
            block.furniture = 0


def _find_trailing_comments(
    blocks: list[Block], containers: list[Container], start: int
) -> Iterator[range]:
    """Yield comment threads that follow prose at or after ``start``, unless that prose resumes after them."""
    prose_indices = [i for i in range(start, len(blocks)) if blocks[i].running]
    if not prose_indices:
        return
    sibling_group = blocks[prose_indices[0]].family
    cursor = max(i for i in prose_indices if blocks[i].family == sibling_group)
    for thread in sorted(
        _find_comment_threads(blocks, containers), key=lambda thread: thread.start
    ):
        if thread.start > prose_indices[0] and thread.stop > cursor:
            cursor = thread.stop
            yield thread


def _find_comment_threads(
    blocks: list[Block], containers: list[Container]
) -> Iterator[range]:
    """Yield sections with a comments heading, and groups of sibling containers that each hold a byline, then text."""

    def is_post(container: Container) -> bool:
        byline = blocks[container.first]
        is_name = byline.length <= _BYLINE and not (
            byline.heading or byline.text.endswith((".", "!", "?"))
        )
        return (
            container.tag in ("article", "div", "li")
            and container.end - container.first > 1
            and is_name
        )

    containers_by_kind = defaultdict(list)
    for container in containers:
        containers_by_kind[container.kind].append(container)
    for posts in containers_by_kind.values():
        if len(posts) > 1 and all(map(is_post, posts)):
            yield range(
                posts[0].first - bool(blocks[posts[0].first - 1].heading), posts[-1].end
            )
    for idx, block in enumerate(blocks):
        opens_section = (
            block.heading
            and block.unlinked
            and not block.furniture
            and block.length <= _BYLINE
        )
        if opens_section and _COMMENTS_HEADING.fullmatch(block.text):
            section_ends = (
                i
                for i in range(idx + 1, len(blocks))
                if 0 < blocks[i].heading <= block.heading
            )
            yield range(idx, next(section_ends, len(blocks)))


def _find_article_blocks(
    blocks: list[Block], containers: list[Container], headline_idx: int
) -> Sequence[int]:
    """Return the indices of the blocks in the headline's article.

    Use the enclosing ``article`` element if there is one. Otherwise, take the blocks from the headline to the end
    of the nearest container with prose, including its siblings of the same class. If these only introduce a much
    longer body, include that body when it follows directly; when it does not, the article is ambiguous and no
    blocks are returned. A body that is a single paragraph, or that wraps each paragraph separately, needs to be
    longer than the container only if the container has a long paragraph itself.
    """
    prefix_sums = list(accumulate((block.running for block in blocks), initial=0))
    ancestors = [
        c
        for c in containers
        if c.first <= headline_idx < c.end
        and prefix_sums[c.end] > prefix_sums[headline_idx]
    ]
    if article := next((c for c in ancestors if c.tag == "article"), None):
        return range(article.first, article.end)
    if not ancestors:
        return []
    nearest = ancestors[0]
    sections = (
        [c for c in containers if c.kind == nearest.kind]
        if nearest.may_go_on
        else [nearest]
    )
    article_indices = [
        i for c in sections for i in range(max(c.first, headline_idx), c.end)
    ]
    lengths = [blocks[i].running for i in article_indices]
    end = article_indices[-1] + 1
    long_body_threshold = max(2 * sum(lengths), _SUBSTANTIAL)
    if body := _find_first_long_sibling_group(blocks, end, long_body_threshold):
        if any(block.running or block.heading for block in blocks[end : body[0]]):
            return []
        ends = (c.end for c in containers if c.first <= body[0] and body[-1] < c.end)
        return [*article_indices, *range(body[0], next(ends, body[-1] + 1))]
    length_threshold = sum(lengths) if max(lengths) > _SUBSTANTIAL else _SUBSTANTIAL
    headings = (
        i
        for i in range(end, len(blocks))
        if blocks[i].heading and not blocks[i].furniture
    )
    next_heading = next(headings, len(blocks))
    for prose_range in _find_prose_ranges(blocks, containers, end):
        length = prefix_sums[prose_range.stop] - prefix_sums[prose_range.start]
        if length > length_threshold:
            first, *rest = islice((i for i in prose_range if blocks[i].running), 2)
            # Unmarked text under its own heading could just as well be a site notice.
            if first < next_heading or blocks[first].region == ARTICLE:
                return [*article_indices, *prose_range]
            if rest and length > long_body_threshold:
                return []
    return article_indices


def _find_prose_ranges(
    blocks: list[Block], containers: list[Container], start: int
) -> Iterator[range]:
    """Yield the block range of each outermost container with prose, from ``start`` onwards.

    The range extends to the last sibling of the same kind if that kind is specific enough or the container wraps
    a single paragraph.
    """
    widest_by_start = {c.first: c for c in containers}
    outermost = []
    while start < len(blocks):
        outermost.append(
            widest_by_start.get(start)
            or Container("", (0, blocks[start].family or "", ""), start, start + 1)
        )
        start = outermost[-1].end
    end_by_kind = {c.kind: c.end for c in outermost}
    for container in outermost:
        if num_paragraphs := sum(
            block.running > 0 for block in blocks[container.first : container.end]
        ):
            yield range(
                container.first,
                (
                    end_by_kind[container.kind]
                    if container.may_go_on or num_paragraphs == 1
                    else container.end
                ),
            )


def _find_first_long_sibling_group(
    blocks: list[Block], start: int, length_threshold: int
) -> list[int]:
    """Return the block indices of the first long sibling group from ``start`` onwards.

    The group must have multiple prose blocks whose total length exceeds ``length_threshold``.
    """
    sibling_groups = defaultdict(list)
    for idx in range(start, len(blocks)):
        if blocks[idx].running:
            sibling_groups[blocks[idx].family].append(idx)
    candidates = (indices for indices in sibling_groups.values() if len(indices) > 1)
    return next(
        (
            indices
            for indices in candidates
            if sum(blocks[i].length for i in indices) > length_threshold
        ),
        [],
    )
