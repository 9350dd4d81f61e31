"""Line-based interchange formats for counts, model cells, articles and links."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when


@dataclass(frozen=True)
class LineFormat:
    """A validation regex and the SQL expressions that parse ``line`` into typed fields."""

    name: str
    pattern: str
    fields: tuple[str, ...]

    def is_valid(self) -> Column:
        """Return whether the ``line`` column matches this format; false for null."""
        return coalesce(col("line").rlike(self.pattern), lit(False))


_NUMBER = r"[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"

# phrase<TAB>count, with optional trailing fields.
PHRASE_COUNTS = LineFormat(
    "count",
    r"\A[^\t]+\t[0-9]{1,18}(\t|\z)",
    (
        r"substring_index(line, '\t', 1) AS phrase",
        r"try_cast(split_part(line, '\t', 2) AS bigint) AS cnt",
    ),
)

# context<TAB>word_probability, where the word is not empty and has no underscore.
MODEL_CELLS = LineFormat(
    "model",
    rf"\A[^\t]+\t[^\t_]+_{_NUMBER}\z",
    (
        r"substring_index(line, '\t', 1) AS context",
        r"regexp_extract(line, r'\t([^\t]*)_', 1) AS word",
        "try_cast(substring_index(line, '_', -1) AS double) AS probability",
    ),
)

# The same layout, relaxed for text staged by this library, where every word must round-trip.
TRUSTED_MODEL_CELLS = replace(MODEL_CELLS, pattern=rf"\A[^\t]+\t[^\t]*_{_NUMBER}\z")

# page id<TAB>title<TAB>edit time<TAB>body, unquoted, with optional trailing fields.
ARTICLES = LineFormat(
    "article",
    r"\A([^\t]*\t){3}",
    (r"split_part(line, '\t', 2) AS title", r"split_part(line, '\t', 4) AS body"),
)

# Whitespace-separated source and destination vertices, with optional trailing fields.
ARCS = LineFormat(
    "arc",
    r"\A\s*+\S++\s++\S",
    (
        r"regexp_extract(line, r'\S+', 0) AS src",
        r"regexp_extract(line, r'\A\s*+\S++\s++(\S+)', 1) AS dst",
    ),
)


def validated_text_field(col_name: str) -> Column:
    """Cast a column to string, raising an error on nulls, tabs and line breaks."""
    value = col(col_name).cast("string")
    is_safe = ~(value.contains("\t") | value.contains("\n") | value.contains("\r"))
    error_msg = concat_ws(
        " ", lit(f"{col_name} is null or holds a tab or line break:"), value
    )
    return when(is_safe, value).otherwise(raise_error(error_msg))
