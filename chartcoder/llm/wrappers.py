"""Main text extraction from web pages using wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching (Yang, 1991) and merged into one wrapper tree (Zhai
and Liu, WWW 2005). Nodes whose text is constant across pages form the host's template; the others are slots. Ads and
teasers also vary, so content is taken only from the slots of the region that contains most of the variable text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.page_trees import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    TextBlock,
    Node,
    parse_page,
)
from chartcoder.llm.tables import quoted_col, broadcast_if_small, materialise
from chartcoder.llm.tree_matching import simple_tree_matching

COHORT_PAGES = 64

# A text is constant if it appears in the same node on at least this fraction of the pages that have the node,
# and on at least two pages.
_TEMPLATE_SHARE_THRESHOLD = 0.8

# A constant line in a mostly variable node may be a quotation, so it must appear on this many pages to be template.
_MIN_CONFIDENT_PAGES = 8

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(eq=False)
class Slot:
    """A wrapper tree node. ``fills`` maps each page index to that page's text blocks in this node."""

    label: tuple
    children: list["Slot"] = field(default_factory=list)
    fills: dict[int, list[TextBlock]] = field(default_factory=dict)

    @property
    def tag(self) -> str:
        return self.label[0]

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def weight(self) -> int:
        """Count the non-link characters in this subtree, summed over all pages."""
        block_lists = (blocks for slot in self.walk() for blocks in slot.fills.values())
        return sum(
            len(block.text) - block.linked for blocks in block_lists for block in blocks
        )


def _merge_into_wrapper(
    slot: Slot, node: Node, slot_by_node: dict[Node, Slot], page_index: int
) -> None:
    """Merge a page into the wrapper. An unmatched node gets a new slot after its left sibling's slot."""
    if node.blocks:
        slot.fills[page_index] = node.blocks
    position = 0
    for child in node.children:
        if child in slot_by_node:
            position = slot.children.index(slot_by_node[child], position)
        else:
            slot_by_node[child] = Slot(child.label)
            slot.children.insert(position, slot_by_node[child])
        _merge_into_wrapper(slot_by_node[child], child, slot_by_node, page_index)
        position += 1


def induce_wrapper(trees: Sequence[Node]) -> Slot:
    """Build a wrapper incrementally by aligning each tree with the current wrapper and merging it in."""
    wrapper = Slot(trees[0].label)
    for page_index, tree in enumerate(trees):
        _merge_into_wrapper(
            wrapper,
            tree,
            {node: slot for slot, node in simple_tree_matching(wrapper, tree)},
            page_index,
        )
    return wrapper


def _find_template_texts(slot: Slot) -> tuple[set[str], bool]:
    """Return a node's template lines and whether they make up most of its text."""
    page_counts = Counter(
        text
        for blocks in slot.fills.values()
        for text in {block.text for block in blocks}
    )
    constant_texts = {
        text
        for text, n in page_counts.items()
        if n >= max(2, _TEMPLATE_SHARE_THRESHOLD * len(slot.fills))
    }
    char_counts = {text: len(text) * n for text, n in page_counts.items()}
    if 2 * sum(char_counts[text] for text in constant_texts) > sum(
        char_counts.values()
    ):
        return constant_texts, True
    return {
        text for text in constant_texts if page_counts[text] >= _MIN_CONFIDENT_PAGES
    }, False


def _strip_template(slot: Slot) -> None:
    """Remove template lines from all nodes, except within an article that is itself constant.

    A constant article indicates that the pages are versions of the same page.
    """
    if (
        slot.tag == "article"
        and _find_template_texts(
            max((node for node in slot.walk() if node.fills), key=Slot.weight)
        )[1]
    ):
        return
    if template_texts := _find_template_texts(slot)[0]:
        slot.fills = {
            page_index: [b for b in blocks if b.text not in template_texts]
            for page_index, blocks in slot.fills.items()
        }
    for child in slot.children:
        _strip_template(child)


def _find_main_region(slot: Slot) -> list[Slot]:
    """Find the main content by descending into the child with the most variable text, up to prose or an article."""
    weights = {child: weight for child in slot.children if (weight := child.weight())}
    if slot.tag == "article" or not weights:
        return [slot]
    total_weight = sum(weights.values())
    semantic_children = [
        child
        for child in weights
        if any(node.tag in ("article", "main") for node in child.walk())
    ]
    best_child = max(
        [child for child in semantic_children if 5 * weights[child] >= total_weight]
        or weights,
        key=weights.get,
    )
    # An article may be split into siblings with the same label. Unnamed divs are too generic to group this way.
    is_named = best_child.label[1] or best_child.tag in ("article", "section")
    sections = (
        [child for child in weights if child.label == best_child.label]
        if is_named
        else [best_child]
    )
    prose_weight = sum(
        weight
        for child, weight in weights.items()
        if child.tag in PROSE_TAGS - HEADING_TAGS or child.tag == TEXT_TAG
    )
    if best_child not in semantic_children and (
        5 * prose_weight > total_weight
        or 2 * sum(map(weights.get, sections)) <= total_weight
    ):
        return [slot]
    headings = [
        child
        for child in slot.children[: slot.children.index(sections[-1])]
        if child.tag in HEADING_TAGS
    ]
    region = sections if len(sections) > 1 else _find_main_region(best_child)
    return [heading for heading in headings if heading not in sections] + region


def _iter_content_blocks(
    slot: Slot, in_prose: bool = False
) -> Iterator[tuple[int, TextBlock]]:
    """Yield the (page index, block) pairs of a region, skipping nodes with high link density outside prose."""
    blocks = [block for page_blocks in slot.fills.values() for block in page_blocks]
    if in_prose or 3 * sum(block.linked for block in blocks) < 2 * sum(
        len(block.text) for block in blocks
    ):
        yield from (
            (page_index, block)
            for page_index, page_blocks in slot.fills.items()
            for block in page_blocks
        )
    for child in slot.children:
        yield from _iter_content_blocks(child, in_prose or slot.tag in PROSE_TAGS)


def _extract_main_blocks(trees: Sequence[Node]) -> list[list[TextBlock]]:
    wrapper = induce_wrapper(trees)
    _strip_template(wrapper)
    blocks_by_page: list[list[TextBlock]] = [[] for _ in trees]
    # A host may use several layouts, so repeat the search for pages that have no content in the main region.
    while wrapper.weight():
        for region in _find_main_region(wrapper):
            for page_index, block in _iter_content_blocks(region):
                blocks_by_page[page_index].append(block)
            for slot in region.walk():
                slot.fills = {}
        for slot in wrapper.walk():
            slot.fills = {
                page_index: blocks
                for page_index, blocks in slot.fills.items()
                if not blocks_by_page[page_index]
            }
    return blocks_by_page


def extract_cohort(pages: Sequence[str | None]) -> list[str]:
    """Extract the main text of each page in a single-host cohort. Pages with identical text are processed as one."""
    trees = [parse_page(html) for html in pages]
    text_keys = [
        tuple(block.text for node in tree.walk() for block in node.blocks)
        for tree in trees
    ]
    trees_by_key = dict(zip(text_keys, trees))
    blocks_by_key = dict(
        zip(trees_by_key, _extract_main_blocks(list(trees_by_key.values())))
    )
    return [
        "\n".join(block.text for block in sorted(blocks_by_key[key]))
        for key in text_keys
    ]


def _extract_cohort_table(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by([("id", "ascending"), ("html", "ascending")])
    texts = pa.array(extract_cohort(cohort["html"].to_pylist()), pa.string())
    return cohort.select(["id", "url"]).append_column("text", texts)


def extract_main_text(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return the id, URL and main ``text`` of each page, with the article's blocks in document order, one per line.

    A host's pages are hash-partitioned by id and URL into cohorts of about ``cohort_pages``, and one wrapper is
    induced per cohort. Every page therefore contributes to a wrapper and is parsed once, and no task has to load a
    large host in full. The result is deterministic.

    A host with a single page has no detectable template, so extraction relies only on markup and the largest region.
    Null or empty HTML, or HTML without an article, gives an empty string. Pages without a URL are grouped as one
    host. Each input row produces one output row, including duplicates. Other columns are ignored, and empty input
    gives an empty result.
    """
    input_df = pages_df.select(
        quoted_col(id_column),
        quoted_col(url_column).cast("string"),
        quoted_col(html_column).cast("string"),
    )
    host_hash = F.xxhash64(
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    )
    with_host_df = input_df.toDF("id", "url", "html").withColumn("host", host_hash)
    cohort_counts_df = with_host_df.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    joined_df = with_host_df.join(
        broadcast_if_small(
            materialise(cohort_counts_df.filter(F.col("n_cohorts") > 1))
        ),
        "host",
        "left",
    )
    cohort = F.pmod(F.xxhash64("id", "url"), F.coalesce("n_cohorts", F.lit(1)))
    schema = with_host_df.select(
        "id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    extracted_df = (
        joined_df.withColumn("cohort", cohort)
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort_table, schema)
    )
    return extracted_df.toDF(id_column, url_column, "text")
