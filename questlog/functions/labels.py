"""Label cleaning and list <-> text conversion for flat sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a label; '/' becomes a space.
LABEL_DELETED = "()',<>:[]"


def empty_list() -> Column:
    """An empty array<string>."""
    return F.array().cast("array<string>")


def normalize_label(label: Column) -> Column:
    """Lowercase, '/' to one space, delete ( ) ' , < > : [ ]; nothing trimmed."""
    return F.translate(F.lower(label), "/" + LABEL_DELETED, " ")


def normalize_label_list(labels: Column) -> Column:
    """Normalize every label, drop repeats, sort by code point; NULL stays NULL."""
    return F.array_sort(F.array_distinct(F.transform(labels, normalize_label)))


def list_to_json(labels: Column) -> Column:
    """A list as JSON array text: '["a","b"]'; non-ASCII written as is; NULL stays NULL."""
    return F.to_json(labels)


# A quoted item with its escapes.
_ITEM = r"""(?s)"[^"\\]*(?:\\.[^"\\]*)*"|'[^'\\]*(?:\\.[^'\\]*)*'"""


def list_from_text(text: Column) -> Column:
    """Parse JSON or Python-literal list text back to an array; 'None', NULL or junk give [].

    Python escapes that JSON lacks ('\\xNN') are rewritten as '\\u00NN', and
    single-quoted items, backslash escapes and raw control characters are
    accepted by the JSON reader. It stops at the end of the first list, so text
    after that list is looked for separately, outside the quoted items.
    """
    as_json = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    parsed = F.from_json(as_json, "array<string>",
                         {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                          "allowUnquotedControlChars": "true"})
    is_one_list = F.regexp_replace(text, _ITEM, "").rlike(r"\A\s*\[[^\[\]]*\]\s*\z")
    return F.coalesce(F.when(is_one_list, parsed), empty_list())


def python_list_text(labels: Column) -> Column:
    """Render a list the way Python prints it: items in single quotes, or double quotes
    when the item holds single quotes only, joined by ', '; a NULL list is 'None'."""

    def quoted(item: Column) -> Column:
        escaped = item
        for character, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        in_double = (F.instr(item, "'") > 0) & (F.instr(item, '"') == 0)
        return F.when(in_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")))

    return F.coalesce(F.concat(F.lit("["), F.array_join(F.transform(labels, quoted), ", "), F.lit("]")), F.lit("None"))
