"""Insert blank lines between a page's text lines to mimic well-formatted HTML with tags stripped.

The source's own line breaks are ignored because many pages have none.
"""

from typing import NamedTuple

from wardlens.llm.html_lines import HEADING_TAGS, Element, extract_lines

# Number of blank lines inserted per layout tag, and between two articles.
_TAG_LINES = 3
_ARTICLE_LINES = 60

# A run of at least this many link lines is a menu, and is replaced by exactly this many blank lines.
_MENU_LINES = 5

# A heading stays attached to the next line. The headline also stays attached across short lines,
# such as the author and date.
_MAX_HEADLINE_DISTANCE = 3
_BYLINE_LENGTH = 60


class LayoutRow(NamedTuple):
    """A line's text and its contribution to the `length` distribution, which is 0 for link lines."""

    text: str = ""
    length: int = 0


def lay_out_page(html: str) -> list[LayoutRow]:
    """Return the lines of a page in document order, including the inserted blank lines."""
    rows = []
    link_rows = []
    prev_block = None
    attach_count = 0
    for line in extract_lines(html):
        if 3 * line.unlinked < len(line.text) and not line.block.landmark:
            link_rows.append(LayoutRow(line.text))
            continue
        if len(link_rows) >= _MENU_LINES:
            link_rows = (
                []
                if prev_block and _is_inset_menu(prev_block, line.block)
                else [LayoutRow()] * _MENU_LINES
            )
        num_blanks = _count_blank_lines(prev_block, line.block) if prev_block else 0
        if (
            attach_count
            and not link_rows
            and prev_block.landmark is line.block.landmark
        ):
            num_blanks = 0
        if line.block.name == "h1" and not line.block.landmark:
            num_blanks += _TAG_LINES
        if link_rows:
            num_blanks = max(num_blanks, _TAG_LINES - len(link_rows))
        rows += [
            *[LayoutRow()] * num_blanks,
            *link_rows,
            LayoutRow(line.text, len(line.text)),
        ]
        heading_range = (
            _MAX_HEADLINE_DISTANCE
            if line.block.name == "h1"
            else int(line.block.name in HEADING_TAGS)
        )
        is_byline = len(line.text) < _BYLINE_LENGTH and not link_rows
        link_rows = []
        prev_block = line.block
        attach_count = max(heading_range, attach_count - 1 if is_byline else 0)
    return rows


def _is_inset_menu(prev_block: Element, next_block: Element) -> bool:
    """Return whether a menu between two blocks is embedded in the text of a single page column."""
    return (
        prev_block.box is next_block.box
        and not prev_block.box.is_page
        and prev_block.name not in HEADING_TAGS
    )


def _count_blank_lines(prev_block: Element, next_block: Element) -> int:
    """Count the blank lines between two blocks: `_TAG_LINES` per layout tag between unrelated boxes."""
    if prev_block.landmark or next_block.landmark:
        return (
            0
            if prev_block.landmark is next_block.landmark or prev_block.name == "h1"
            else _ARTICLE_LINES
        )
    num_closed = 0
    num_opened = 0
    prev_box = prev_block.box
    next_box = next_block.box
    while prev_box is not next_box:
        if prev_box.depth >= next_box.depth:
            num_closed = num_closed + 1
            prev_box = prev_box.parent.box
        else:
            num_opened = num_opened + 1
            next_box = next_box.parent.box
    num_text_boxes = sum(block is block.box for block in (prev_block, next_block))
    same_path = prev_block.box.path == next_block.box.path
    # Treat sibling boxes that contain only text as paragraphs.
    if same_path and num_text_boxes == 2 and num_closed == 1:
        return 0
    is_related = (same_path and not num_text_boxes) or not (num_closed and num_opened)
    return _TAG_LINES * (
        min(num_closed + num_opened, 1) if is_related else num_closed + num_opened
    )
