"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMA = "America/Lima"

# Leading and trailing white space: spaces, tabs, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def drop_extension(name: Column) -> Column:
    """A file name without its last extension ('a.b.xml' -> 'a.b')."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def file_stem(path: Column) -> Column:
    """Base name of a path without its last extension."""
    return drop_extension(base_name(path))


def digits_as_long(text: Column) -> Column:
    """Read text made only of ASCII digits as a long (leading zeros ignored), else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)").try_cast("long"))


def split_extension(file_name: Column) -> tuple[Column, Column]:
    """(extension, stem) split at the last '.'; extension is null without a '.'."""
    has_dot = F.instr(file_name, ".") > 0
    extension = F.when(has_dot, F.substring_index(file_name, ".", -1))
    stem = F.when(has_dot, F.regexp_replace(file_name, r"\.[^.]*\z", "")).otherwise(file_name)
    return extension, stem


def token(parts: Column, n: int) -> Column:
    """1-based token of a split, null when missing."""
    return F.get(parts, n - 1)


def _element_pattern(tag: str) -> str:
    # An opening tag <tag> or <prefix:tag>, the shortest text up to the matching closing tag.
    return r"(?s)<((?:[A-Za-z_][\w.\-]*:)?)" + tag + r">(.*?)</\1" + tag + ">"


def element_present(body: Column, tag: str) -> Column:
    """True when the body holds a whole element named ``tag`` (any namespace prefix)."""
    return F.coalesce(body.rlike(_element_pattern(tag)), F.lit(False))


def element_text(body: Column, tag: str) -> Column:
    """Raw text of the first whole element named ``tag``; null when absent (one regex pass)."""
    return F.get(F.regexp_extract_all(body, F.lit(_element_pattern(tag)), F.lit(2)), 0)


# Characters that an XML 1.0 document can't hold, not even escaped.
_NOT_XML = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def xml_element(name: str, value: Column) -> Column:
    """``<name>value</name>``, escaped so that the text reads back as it is; '' for null."""
    text = F.regexp_replace(value.cast("string"), _NOT_XML, "")
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(F.concat(F.lit(f"<{name}>"), text, F.lit(f"</{name}>")), F.lit(""))


def lima_time(moment: str | Column) -> Column:
    """A moment as the clock in Lima shows it, without time zone."""
    return F.convert_timezone(None, F.lit(LIMA), moment)
