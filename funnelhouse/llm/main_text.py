"""Extract the main article text from web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Article paragraphs share a few
root-to-leaf tag paths with high text and punctuation density per block, unlike menus and notices.
Each page is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from funnelhouse.llm import frames
from funnelhouse.llm.html_blocks import (
    HEADINGS,
    Block,
    TagPath,
    parse_blocks,
    sum_by_subtree,
)
from funnelhouse.session import add_package_to_worker_path

# Tags and class/id/role tokens that authors use to identify page sections.
CONTENT_TAGS = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | frozenset("body content main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle adsense advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie disqus footer gdpr masthead modal nav navbar
    navigation newsletter outbrain pager pagination popup promo signup sponsored subscribe taboola
    toolbar topbar""".split()
)
# These suggest boilerplate, but are also common in article topics and article wrapper names.
AMBIGUOUS_NAMES = frozenset(
    """alert aside cookies copyright disclaimer discussion foot login menu notice recommended
    related replies reply respond responses share sharing side sidebar social sponsor
    widget""".split()
)
HEADER_NAMES = frozenset("head header".split())
# Elements that structure text within a section, rather than divide the page into sections.
TEXT_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())

# Punctuation that ends a clause or sentence in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = re.compile("[.,;:!?،؟।。，、；：！？]")
# Section numbering such as "Step 2", which must not be mistaken for a byline.
NUMBERING = re.compile(r"(?:day|part|step|tip)?\W*\d+\W*", re.IGNORECASE)

# Fraction of a path's ratios that propagates beyond its enclosing section.
PROPAGATION_FACTOR = 0.2
# Smoothing weight of a path's own ratios versus those of its neighbourhood.
SELF_WEIGHT = 0.2
# Weights for text inside an element with a content tag or a content name. The default is 1.
CONTENT_TAG_WEIGHT = 50
CONTENT_NAME_WEIGHT = 4
# Score multiplier for paths with a boilerplate name.
BOILERPLATE_SHARE = 0.005
# Additional weights for the section containing the headline, and for comments and teasers.
HEADLINE_SECTION_WEIGHT = 3
RECORD_WEIGHT = 0.25
# Score of one letter at the default weight. A page whose best path scores lower is all boilerplate.
MIN_SCORE = math.sqrt(2)
# Assumed maximum length of a byline, dateline or site tagline.
MAX_BYLINE_CHARS = 60


def extract_main_text(
    pages_df: DataFrame, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the article's blocks in document order, separated by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    path is content if its combined score is at least `threshold` times the page's highest score,
    including ties. Pages are parsed in full, even if long or malformed. Null, empty and
    boilerplate-only pages yield an empty string. All rows are preserved, and empty input produces
    empty output. An existing `text` column is overwritten; all other columns are preserved.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), threshold) for page in html_batch],
            pa.string(),
        )

    add_package_to_worker_path(pages_df.sparkSession)
    return pages_df.withColumn(
        "text", extract(make_valid_utf8(frames.text_or_empty(html_col)))
    )


def extract_page_text(html: str, threshold: float) -> str:
    paths, blocks = parse_blocks(html, BOILERPLATE_NAMES)
    article_paths = _find_article_paths(paths)
    weights, multipliers = _compute_markup_weights(paths, blocks, article_paths)
    blocks = [block for block in blocks if weights[block.path]]
    candidate_blocks = [block for block in blocks if multipliers[block.path] == 1]
    for path in _find_comment_paths(paths, candidate_blocks):
        multipliers[path] = BOILERPLATE_SHARE
    weights = _apply_layout_weights(paths, candidate_blocks, weights)

    text_blocks = [block for block in blocks if not _is_link_list(block)]
    inner_paths = _find_inner_paths(paths, text_blocks) | {
        path for path in paths[1:] if path.parent in article_paths
    }
    length_ratios, punct_ratios = (
        _smooth_ratios(paths, inner_paths, multipliers, ratios)
        for ratios in _compute_text_ratios(text_blocks, weights)
    )
    scores = {
        path: math.sqrt(length_ratios[path] * punct_ratios[path]) for path in paths
    }
    cutoff = threshold * max(*scores.values(), MIN_SCORE)
    selected_indices = [
        i for i, block in enumerate(blocks) if scores[block.path] >= cutoff
    ]

    # Outside an article element, treat leading and trailing link lists as navigation.
    body_indices = [
        i
        for i in selected_indices
        if not _is_link_list(blocks[i]) or blocks[i].path in article_paths
    ]
    selected_indices = [
        i
        for i in selected_indices
        if body_indices and body_indices[0] <= i <= body_indices[-1]
    ]

    # The headline often precedes the section that contains the paragraphs.
    headline_indices = [
        i for i, b in enumerate(blocks) if _is_headline(b) and multipliers[b.path] == 1
    ]
    if selected_indices and set(headline_indices).isdisjoint(selected_indices):
        selected_indices = [i for i in headline_indices if i < selected_indices[0]][
            -1:
        ] + selected_indices
    return "\n".join(blocks[i].text for i in selected_indices)


def _is_link_list(block: Block) -> bool:
    return block.path.tag not in HEADINGS | {"p"} and 3 * block.link_chars > 2 * len(
        block.text
    )


def _is_headline(block: Block) -> bool:
    """Check for an <h1> headline. One that is mostly link text is assumed to be the site name."""
    return block.path.tag == "h1" and 2 * block.link_chars < len(block.text)


def _is_prose(block: Block) -> bool:
    return (
        block.path.tag not in HEADINGS
        and len(block.text) - block.link_chars > MAX_BYLINE_CHARS
    )


def _is_byline(block: Block) -> bool:
    """Check whether the block could start a comment or teaser: a name, date or linked title."""
    is_label = block.path.tag == "div" and not PUNCTUATION.match(block.text[-1])
    return not _is_prose(block) and (is_label or block.link_chars > 0)


def _find_article_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths with an article tag or name, and their descendants."""
    article_paths = set()
    for path in paths[1:]:
        if (
            path.parent in article_paths
            or path.tag == "article"
            or path.names & ARTICLE_NAMES
        ):
            article_paths.add(path)
    return article_paths


def _compute_markup_weights(
    paths: list[TagPath], blocks: list[Block], article_paths: set[TagPath]
) -> tuple[dict[TagPath, float], dict[TagPath, float]]:
    """Compute each path's text weight and score multiplier from its markup.

    Standard HTML boilerplate elements get weight 0. A boilerplate name only penalizes the score.
    """
    wrappers = _find_wrapper_paths(paths, blocks)
    weights = {paths[0]: 1}
    multipliers = {paths[0]: 1}
    for path in paths[1:]:
        parent_weight = weights[path.parent]
        name_weight = CONTENT_NAME_WEIGHT if path.names & CONTENT_NAMES else 1
        is_header = path.tag == "header" or path.names & HEADER_NAMES
        is_page_header = (
            is_header and parent_weight == 1 and not path.names & ARTICLE_NAMES
        )
        is_form = path.tag == "form" and path not in wrappers
        is_boilerplate = (
            _has_boilerplate_name(path, path in article_paths) and path not in wrappers
        )
        multipliers[path] = (
            BOILERPLATE_SHARE
            if is_boilerplate or is_page_header
            else multipliers[path.parent]
        )
        if not parent_weight or path.tag in BOILERPLATE_TAGS or is_form:
            weights[path] = 0
        elif multipliers[path] < 1:
            weights[path] = 1
        else:
            weights[path] = max(
                parent_weight,
                CONTENT_TAG_WEIGHT if path.tag in CONTENT_TAGS else name_weight,
            )
    return weights, multipliers


def _has_boilerplate_name(path: TagPath, is_in_article: bool) -> bool:
    """Check whether the path has a boilerplate or ambiguous name.

    Article, heading and section ids are discounted, as they are usually generated from the title.
    """
    names = path.names
    if (
        path.tag in TEXT_TAGS - {"ol", "ul"}
        or path.tag == "article"
        and len(path.id_names) > 1
    ):
        names -= path.id_names
    elif is_in_article and path.tag in ("article", "section"):
        names -= path.id_names & AMBIGUOUS_NAMES
    return bool(names & BOILERPLATE_NAMES or names & AMBIGUOUS_NAMES)


def _find_wrapper_paths(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Find article wrappers, which can look like boilerplate (a form or a "sidebar-left" class).

    A wrapper contains the headline and most of the page's text. One with an ambiguous name may
    instead contain the first prose after the headline and most of the text that is not clearly
    boilerplate.
    """
    headlines = [block for block in blocks if _is_headline(block)]
    leading_blocks = takewhile(
        lambda block: not _is_prose(block), [] if headlines else blocks
    )
    headline_paths = {block.path for block in leading_blocks if block.path.tag == "h2"}
    for path in reversed(paths[1:]):
        if path.tag in ("h1", "main") or path in headline_paths:
            headline_paths.add(path.parent)

    boilerplate_paths = set()
    for path in paths[1:]:
        if (
            path.parent in boilerplate_paths
            or path.tag in BOILERPLATE_TAGS
            or path.names & BOILERPLATE_NAMES
        ):
            boilerplate_paths.add(path)
    candidate_blocks = [
        block for block in blocks if block.path not in boilerplate_paths
    ]
    headline_index = next(
        (i for i, block in enumerate(candidate_blocks) if _is_headline(block)), 0
    )
    lead_block = next(filter(_is_prose, candidate_blocks[headline_index:]), None)
    lead_paths = +sum_by_subtree(
        paths, candidate_blocks, lambda block: block is lead_block
    )
    return headline_paths & _find_majority_text_paths(paths, blocks) | set(
        lead_paths
    ) & _find_majority_text_paths(paths, candidate_blocks)


def _find_majority_text_paths(
    paths: list[TagPath], blocks: list[Block]
) -> set[TagPath]:
    char_counts = sum_by_subtree(
        paths, blocks, lambda block: len(block.text) - block.link_chars
    )
    return {path for path in paths if 2 * char_counts[path] > char_counts[paths[0]]}


def _find_comment_paths(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Find comments that the markup does not label as such.

    These are three or more similar siblings after all prose, each with a byline and further text.
    """
    signature_counts = Counter(
        path for block in filter(_is_signature, blocks) for path in block.opens
    )
    block_counts = sum_by_subtree(paths, blocks, lambda block: 1)
    sibling_groups = defaultdict(list)
    for path, count in signature_counts.items():
        if (
            path.tag in ("article", "div", "li")
            and count == path.elements <= block_counts[path] / 2
        ):
            sibling_groups[path.parent, path.tag, path.names].append(path)

    # A thread qualifies only if its enclosing section has other prose and all of it comes first.
    prose_counts, running_count, prose_before = (
        sum_by_subtree(paths, blocks, _is_prose),
        0,
        {paths[0]: 0},
    )
    for block in blocks:
        prose_before |= {
            path: running_count for path in block.opens if path not in prose_before
        }
        running_count += _is_prose(block)
    comment_paths = set()
    for thread in (
        group
        for group in sibling_groups.values()
        if sum(map(signature_counts.get, group)) > 2
    ):
        section = thread[0]
        start = prose_before[thread[0]]
        while section.parent and prose_before.get(section, start) == start:
            section = section.parent
        if (
            0
            < start - prose_before[section]
            == prose_counts[section] - sum(prose_counts[path] for path in thread)
        ):
            comment_paths.update(thread)
    for path in paths[1:]:
        if path.parent in comment_paths:
            comment_paths.add(path)
    return comment_paths


def _is_signature(block: Block) -> bool:
    """Check for a name and optional date: a short line that isn't a heading, sentence or number."""
    is_short = block.path.tag not in HEADINGS and len(block.text) <= MAX_BYLINE_CHARS
    is_label = block.text[-1] not in ".!?" and not NUMBERING.fullmatch(block.text)
    return is_short and (is_label or block.link_chars > 0)


def _apply_layout_weights(
    paths: list[TagPath], blocks: list[Block], weights: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Adjust `weights` based on page layout, which matters most when names are uninformative."""
    headline_counts, prose_counts, byline_counts = (
        sum_by_subtree(paths, blocks, predicate)
        for predicate in (_is_headline, _is_prose, _is_byline)
    )
    headline_sections = _find_headline_sections(
        paths, headline_counts, prose_counts, byline_counts
    )
    record_paths = _find_repeated_records(paths, byline_counts)
    adjusted = dict(weights)
    for path in paths[1:]:
        if path in headline_sections or path.parent in headline_sections:
            headline_sections.add(path)
            adjusted[path] *= HEADLINE_SECTION_WEIGHT
        elif path.parent in record_paths:
            record_paths.add(path)
            adjusted[path] = adjusted[path.parent]
        elif path in record_paths and not headline_counts[path]:
            # If the page has a headline section, a teaser gets no boost from its own article tag.
            adjusted[path] = (
                RECORD_WEIGHT * weights[path.parent if headline_sections else path]
            )
        else:
            record_paths.discard(path)
    return adjusted


def _find_headline_sections(
    paths: list[TagPath],
    headline_counts: Counter,
    prose_counts: Counter,
    byline_counts: Counter,
) -> set[TagPath]:
    """Find the innermost sections that contain both a headline and prose.

    If one has only a lead paragraph, also include the prose section that follows it.
    """
    candidates = {
        path for path in paths[1:] if headline_counts[path] and prose_counts[path]
    }
    sections = candidates - {path.parent for path in candidates}
    previous_sibling = {}
    lead_sections = {path for path in sections if prose_counts[path] == 1}
    for path in filter(prose_counts.get, paths[1:]):
        if (
            previous_sibling.get(path.parent) in lead_sections
            and byline_counts[path] < prose_counts[path]
        ):
            sections.add(path)
        previous_sibling[path.parent] = path
    return sections


def _find_repeated_records(
    paths: list[TagPath], byline_counts: Counter
) -> set[TagPath]:
    """Find likely comments and teasers: three or more similar siblings with 1-4 bylines each."""
    sibling_groups = defaultdict(list)
    for path in paths[1:]:
        if path.elements <= byline_counts[path] <= 4 * path.elements:
            sibling_groups[path.parent, path.tag, path.names].append(path)
    record_groups = (
        group
        for group in sibling_groups.values()
        if sum(path.elements for path in group) > 2
    )
    return set().union(*record_groups)


def _compute_text_ratios(
    blocks: list[Block], weights: dict[TagPath, float]
) -> tuple[dict, dict]:
    """Compute each path's weighted text length and punctuation ratios.

    Each ratio is the geometric mean of the path's total and its per-block average.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    length_ratios, punct_ratios = {}, {}
    for path, path_blocks in blocks_by_path.items():
        scale = weights[path] / math.sqrt(len(path_blocks))
        length_ratios[path] = scale * (
            1 + sum(len(block.text) - block.link_chars for block in path_blocks)
        )
        punct_ratios[path] = scale * (
            1 + sum(len(PUNCTUATION.findall(block.text)) for block in path_blocks)
        )
    return length_ratios, punct_ratios


def _find_inner_paths(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Find the paths that structure text within a section, rather than form their own section."""
    block_counts = sum_by_subtree(paths, blocks, lambda block: 1)
    single_block_counts = Counter(
        (path.parent, path.names) for path in paths if block_counts[path] == 1
    )
    inner_paths = set()
    for path in paths[1:]:
        parent = path.parent
        has_similar_siblings = (
            block_counts[path] == 1 and single_block_counts[parent, path.names] > 2
        )
        is_repeated = path.elements > 1 or has_similar_siblings
        is_paragraph = (
            path.tag in ("div", "section") and is_repeated and parent != paths[0]
        )
        if path.tag in TEXT_TAGS or is_paragraph:
            inner_paths.add(path)
    return inner_paths


def _smooth_ratios(
    paths: list[TagPath],
    inner_paths: set[TagPath],
    multipliers: dict[TagPath, float],
    ratios: dict[TagPath, float],
) -> dict[TagPath, float]:
    """Return the weighted mean of each path's own ratio and the highest ratio propagated to it.

    A ratio propagates up to its enclosing section unchanged, decays at each level above that, and
    then propagates down to all descendants. Headings, lists and tables therefore score close to
    the surrounding paragraphs. Both ratios are scaled by the path's score multiplier.
    """
    own_ratios = {path: ratios.get(path, 0.0) * multipliers[path] for path in paths}
    propagated = dict(own_ratios)
    for path in reversed(paths[1:]):
        propagated[path.parent] = max(
            propagated[path.parent],
            propagated[path] * (1 if path in inner_paths else PROPAGATION_FACTOR),
        )
    for path in paths[1:]:
        propagated[path] = max(
            propagated[path],
            propagated[path.parent] * multipliers[path] / multipliers[path.parent],
        )
    return {
        path: SELF_WEIGHT * own_ratios[path] + (1 - SELF_WEIGHT) * propagated[path]
        for path in paths
    }
