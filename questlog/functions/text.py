"""Text expressions: store-page fields, entity decoding, whitespace stripping, title tokens.

Store pages are read with regular expressions over the HTML rather than a
parser, which keeps the work inside the JVM: the three selectors test an
element's whole ``class`` value and take its first direct text. Comments,
scripts and styles are removed first. Only where an element begins with child
elements are its tags walked one by one, to find the text behind them.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip()/split() white space: Unicode White_Space plus the
# four ASCII separators 0x1C-0x1F.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
SPLIT_PATTERN = rf"(?U){_WS}+"


# The attributes of a tag up to its '>'; quoted values may hold one.
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""

# Comments, and scripts and styles with their content, each to its end or the page's; or any other tag (group 2).
_UNSEEN_OR_TAG = (r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\z)"
                  r"|(</?[a-z]" + _ATTRIBUTES + ">)")


# Elements that have no content and no end tag.
_EMPTY_ELEMENTS = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")


def _opening(tag: str, css_class: str) -> str:
    """Pattern for the start tag of an element whose class attribute is exactly ``css_class``."""
    value = f"(?:\"{css_class}\"|'{css_class}')"
    other = r"""(?:(?!class[\s=])[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+[\s/]*+)*+"""
    return rf"<(?i:{tag})\s++(?i:{other}class)\s*+=\s*+{value}(?=[\s/>]){_ATTRIBUTES}>"


# Tag name and class of the elements that are read.
DESCRIPTION = ("div", "game_description_snippet")
REVIEW = ("span", "nonresponsive_hidden responsive_reviewdesc")
TAG = ("a", "app_tag")

# A character reference, or the text up to the next one.
_REFERENCE_OR_TEXT = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"


def _numbered(reference: Column) -> Column:
    """The character of a numeric reference; U+FFFD where there is none."""
    is_hex = F.lower(F.substring(reference, 3, 1)) == "x"
    digits = F.regexp_replace(reference, "[&#xX;]|(?<=[#xX])0+(?=[0-9a-fA-F])", "")
    code = F.when(F.length(digits) <= 7, F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long"))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.lit("\ufffd"))


def decode_entities(text: Column) -> Column:
    """Decode every HTML character reference once; unknown names stay as they are."""
    named = F.from_json(F.lit(json.dumps({f"&{k}": v for k, v in html5.items() if k.endswith(";")})), "map<string,string>")
    decoded = F.transform(
        F.regexp_extract_all(text, F.lit(_REFERENCE_OR_TEXT), F.lit(0)),
        lambda part: F.when(~part.startswith("&") | (part == "&"), part)
        .when(part.startswith("&#"), _numbered(part)).otherwise(F.coalesce(named[part], part)))
    return F.when(F.instr(text, "&") > 0, F.array_join(decoded, "")).otherwise(text)


def py_strip(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(text, STRIP_PATTERN, "")


def visible_markup(html: Column) -> Column:
    """A page without comments, scripts and styles, as the functions below read it."""
    return F.regexp_replace(html, _UNSEEN_OR_TAG, "$2")


def _text_behind_children(content: Column) -> Column:
    """First text outside child elements, given what follows a start tag.

    '' if the element ends without one; NULL if ``content`` ends before either.
    """
    parts = F.regexp_extract_all(content, F.lit(rf"</?[a-zA-Z]{_ATTRIBUTES}>|[^<]+|<"), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        inside, text = state["inside"], state["text"]  # the open child elements, innermost first
        name = F.lower(F.regexp_extract(part, r"^</?([a-zA-Z][^\s/>]*)", 1))
        place = F.array_position(inside, name).cast("int")
        outer = F.slice(inside, place + 1, F.size(inside))
        return (F.when(text.isNotNull() | name.isin(*_EMPTY_ELEMENTS), state)
                .when(name == "", F.struct(inside.alias("inside"), F.when(F.size(inside) == 0, part).alias("text")))
                .when(~part.startswith("</"), F.struct(F.concat(F.array(name), inside).alias("inside"), text.alias("text")))
                .otherwise(F.struct(outer.alias("inside"), F.when(place == 0, "").alias("text"))))

    start = F.struct(F.array().cast("array<string>").alias("inside"), F.lit(None).cast("string").alias("text"))
    return F.aggregate(parts, start, step, lambda state: state["text"])


def element_texts(html: Column, tag: str, css_class: str) -> Column:
    """First direct text of every such element, in page order, decoded and stripped."""
    contents = F.split(html, _opening(tag, css_class))  # behind each start tag, up to the next one

    def text(content: Column, i: Column) -> Column:
        # An element that holds another one of its kind goes on behind the next start tag.
        rest = F.array_join(F.slice(contents, i + 2, F.size(contents)), f"<{tag}>")
        found = F.when(content.rlike("^[^<]"), F.regexp_extract(content, "^[^<]+", 0)).otherwise(
            F.coalesce(_text_behind_children(content), _text_behind_children(rest), F.lit("")))
        return py_strip(decode_entities(found))

    return F.transform(F.slice(contents, 2, F.size(contents)), text)


def description(html: Column) -> Column:
    """Short description: first snippet div's text, stripped, CR and LF deleted; '' if none."""
    texts = element_texts(html, *DESCRIPTION)
    first = F.get(texts, 0)
    return F.coalesce(F.translate(first, "\r\n", ""), F.lit(""))


def tags(html: Column) -> Column:
    """User tags in page order, duplicates and case kept; [] if none."""
    return F.coalesce(element_texts(html, *TAG), F.array().cast("array<string>"))


def review_numbers(html: Column) -> Column:
    """Per review span containing '%': its all-digit words after deleting ',' and '%'."""
    spans = F.filter(element_texts(html, *REVIEW), lambda s: F.instr(s, "%") > 0)
    return F.transform(
        spans,
        lambda s: F.filter(F.split(F.translate(s, ",%", ""), SPLIT_PATTERN),
                           lambda w: w.rlike("^[0-9]+$")),
    )


def clean_title(title: Column) -> Column:
    """A title without the ® and ™ marks."""
    return F.translate(title, "®™", "")


def tokens(text: Column) -> Column:
    """Distinct non-empty lowercase words of a text."""
    words = F.split(F.lower(text), SPLIT_PATTERN)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))
