"""HTML section extraction: a heading, its date and its first paragraph.

Pages are split at each heading and each fragment is matched independently, so a heading without a
date cannot consume the next section and a malformed fragment does not affect the others. The patterns
avoid backtracking, which keeps matching linear in the page length.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.columns import column
from smeltwork.functions.text import (
    SPACE_PATTERN,
    clean_title,
    strip_whitespace,
    text_snippet,
)

_QUOTED_VALUE_PATTERN = r"""(?:"[^">]*+"|'[^'>]*+')"""
_ID_ATTRIBUTE_PATTERN = rf"\A(?=\s)(?:={_QUOTED_VALUE_PATTERN}|(?!\sid\s*+=)[^>])*+\sid\s*+=\s*+({_QUOTED_VALUE_PATTERN}|[^\s>]*+)"
_PARAGRAPH_END_PATTERN = r"</p>|<p>|\z"


def _capture_until(end_pattern: str, allow_empty: bool) -> str:
    """Build a regex group capturing everything before the first match of `end_pattern`, which must start with `<`."""
    return rf"((?:[^<]++|(?!{end_pattern})<){'*+' if allow_empty else '++'})"


@dataclass(frozen=True)
class SectionLayout:
    """The HTML structure that a section must match. Tags are case-sensitive.

    With `require_date`, the heading must be followed directly by a paragraph with a bold date and then
    a text paragraph, all non-empty. Without it, a heading with a closing tag needs no following content.
    """

    heading: str = "h2"
    require_id: bool = True
    require_date: bool = True

    def pieces(self, html: Column) -> Column:
        """Split the page at each heading. The first fragment precedes all headings and is never a section."""
        return F.split(html, f"<{re.escape(self.heading)}")

    def heading_count(self, html: Column) -> Column:
        return F.regexp_count(html, F.lit(f"<{re.escape(self.heading)}"))

    def section_count(self, html: Column) -> Column:
        return F.array_size(
            F.filter(
                self.pieces(html),
                lambda fragment, i: (i > 0) & self.is_section(fragment),
            )
        )

    def is_section(self, fragment: Column) -> Column:
        pattern = (
            rf"{self._through_date}(?!{_PARAGRAPH_END_PATTERN})"
            if self.require_date
            else self._through_title
        )
        return fragment.rlike(
            f"(?={_ID_ATTRIBUTE_PATTERN}){pattern}" if self.require_id else pattern
        )

    def fields(self, fragment: Column) -> dict[str, Column]:
        """Extract and clean the fields of a fragment that satisfies `is_section`."""
        anchor = F.btrim(
            F.regexp_extract(fragment, _ID_ATTRIBUTE_PATTERN, 1), F.lit("\"'")
        )
        text_pattern = _capture_until(_PARAGRAPH_END_PATTERN, allow_empty=True)
        if self.require_date:
            date_text = strip_whitespace(
                F.regexp_extract(fragment, self._through_date, 2)
            )
            paragraph = F.regexp_extract(fragment, self._through_date + text_pattern, 3)
        else:
            prefix_pattern = (
                rf"{self._through_title}{_capture_until('<p>', allow_empty=True)}<p>"
            )
            date_text = F.lit(None).cast("string")
            paragraph = F.when(
                fragment.rlike(prefix_pattern),
                F.regexp_extract(fragment, prefix_pattern + text_pattern, 3),
            )
        return {
            "anchor": (
                anchor
                if self.require_id
                else F.when(fragment.rlike(_ID_ATTRIBUTE_PATTERN), anchor)
            ),
            "title": clean_title(F.regexp_extract(fragment, self._through_title, 1)),
            "date_text": date_text,
            "description": text_snippet(paragraph),
        }

    @property
    def _through_title(self) -> str:
        closing_tag = f"</{re.escape(self.heading)}>"
        return rf"\A[^>]*+>{_capture_until(closing_tag, allow_empty=not self.require_date)}{closing_tag}"

    @property
    def _through_date(self) -> str:
        whitespace = f"{SPACE_PATTERN}*+"
        date_pattern = _capture_until("</strong>", allow_empty=False)
        return f"{self._through_title}{whitespace}<p><strong>{date_pattern}</strong></p>{whitespace}<p>"


ANNOUNCEMENTS = SectionLayout()
HEADLINES = SectionLayout("h1", require_id=False, require_date=False)


def extract_sections(
    pages_df: DataFrame, layout: SectionLayout = ANNOUNCEMENTS, html_col: str = "html"
) -> DataFrame:
    """Return one row per section, keeping the page's other columns. Supports streaming and needs no shuffle.

    `section_pos` is the heading's 1-based position on the page, counting skipped headings. It is followed
    by `anchor`, `title`, `date_text` and a short `description`.
    """
    passthrough_cols = [column(name) for name in pages_df.columns if name != html_col]
    fragment = F.col("_piece")
    return (
        pages_df.select(
            *passthrough_cols,
            F.posexplode(layout.pieces(column(html_col))).alias(
                "section_pos", "_piece"
            ),
        )
        .filter((F.col("section_pos") > 0) & layout.is_section(fragment))
        .withColumns(layout.fields(fragment))
        .drop("_piece")
    )
