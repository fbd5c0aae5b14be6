"""Read fields from well-formed XML fragments with Spark's XPath functions.

The fields of a fragment are packed into as few ``xpath_string`` calls as the
XPath compiler accepts, so a fragment is parsed a few times at most however
many fields are read.  A field is a path
relative to the fragment's root element; ``/*//`` keeps the root itself from
matching.  For each field we read whether the element exists and its text
(``normalize-space``, i.e. entities decoded, white-space runs collapsed,
trimmed) or one of its attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.html_split import Field
from offerlake.functions.text import WHITESPACE

# Field separator inside the packed XPath result.  XML cannot carry U+0001, so
# it never occurs in fragment text.
SEP = "\x01"
# Runs of Unicode white space (XPath's normalize-space only knows four
# characters; rendered text also folds no-break and other spaces).
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"

# Estimated operator budget of one packed XPath call (the compiler allows 100).
MAX_WEIGHT = 140


def _quote(path: str) -> str:
    if "'" in path:
        raise ValueError(f"use double quotes inside XPath: {path}")
    return path


def _parts(f: Field) -> list:
    first = f"({f.path})[{f.nth}]"
    if f.count:
        return [f"count({f.path})"]
    parts = [f"boolean({first})"]
    if f.attr is None:
        parts.append(f"normalize-space({first})")
    else:
        parts.append(f"boolean({first}/@{f.attr})")
        parts.append(f"string({first}/@{f.attr})")
    return parts


def _weight(piece: str) -> int:
    # A generous count of the operators the XPath compiler sees in ``piece``.
    return sum(piece.count(ch) for ch in "/[(@,=") + 3


def _packed_calls(xml_col: Column, pieces: list) -> list:
    """Evaluate ``pieces`` with as few ``xpath_string`` calls as the compiler allows.

    The JDK's secure XPath compiler refuses expressions with more than 100
    operators, so pieces are packed greedily into calls whose estimated
    weight stays below that limit.  Returns one column per piece.
    """
    calls, current, weight = [], [], 0
    for piece in pieces:
        w = _weight(piece)
        if current and weight + w > MAX_WEIGHT:
            calls.append(current)
            current, weight = [], 0
        current.append(piece)
        weight += w
    if current:
        calls.append(current)
    out = []
    for call in calls:
        parts = call if len(call) > 1 else call + ['""']
        expr = "concat(" + f', "{SEP}", '.join(_quote(p) for p in parts) + ")"
        packed = F.split(F.xpath_string(xml_col, F.lit(expr)), SEP)
        out.extend(packed[i] for i in range(len(call)))
    return out


def read_fields(xml: Column | str, fields: list) -> dict:
    """Column expressions for each field, from as few XPath calls as possible.

    Returns ``{name: value}`` plus ``{name + '?': present}`` for non-count
    fields; values already apply defaults and group fallbacks.
    """
    xml_col = F.col(xml) if isinstance(xml, str) else xml
    pieces, index = [], {}
    for f in fields:
        index[f.name] = len(pieces)
        pieces.extend(_parts(f))
    packed = _packed_calls(xml_col, pieces)
    raw = {}
    for f in fields:
        i = index[f.name]
        if f.count:
            raw[f.name] = (None, packed[i].cast("int"))
            continue
        present = packed[i] == "true"
        if f.attr is None:
            value = rendered_text(packed[i + 1])
        else:
            value = F.when(packed[i + 1] == "true", packed[i + 2])
        raw[f.name] = (present, value)
    out = _with_defaults(raw, fields)
    return {k: v if k.endswith("?") else F.when(xml_col.isNotNull(), v) for k, v in out.items()}


def found_fields(found: Column | str, fields: list) -> dict:
    """As :func:`read_fields`, for fields read while the pages were split.

    ``found`` is the array that :func:`html_split.read_matches` made of ``fields``.
    """
    found = F.col(found) if isinstance(found, str) else found
    raw, i = {}, 0
    for f in fields:
        if f.count:
            raw[f.name] = (None, found[i].cast("int"))
        else:
            raw[f.name] = (found[i].isNotNull(), found[i if f.attr is None else i + 1])
        i += 1 if f.attr is None else 2
    return _with_defaults(raw, fields)


def _with_defaults(raw: dict, fields: list) -> dict:
    """Values with defaults and group fallbacks, and presences, from ``(present, value)`` per field."""
    groups = {}
    for f in fields:
        if f.group is not None:
            groups.setdefault(f.group, []).append(raw[f.name][0])
    out = {}
    for f in fields:
        present, value = raw[f.name]
        if f.count:
            out[f.name] = value
            continue
        ok = present
        if f.group is not None:
            ok = groups[f.group][0]
            for other in groups[f.group][1:]:
                ok = ok & other
        out[f.name] = F.when(ok, value).otherwise(F.lit(f.default))
        out[f.name + "?"] = F.coalesce(present, F.lit(False))
    return out


def rendered_text(c: Column) -> Column:
    """Text as a page renders it: white-space runs become one space, ends trimmed."""
    return F.btrim(F.regexp_replace(c, _WS_CLASS, " "), F.lit(" "))


def select_fields(tiles: DataFrame, fields: list, xml: str = "xml", keep_presence: bool = False) -> DataFrame:
    """Add one column per field read from the ``xml`` fragment column."""
    cols = read_fields(xml, fields)
    keep = [n for n in cols if keep_presence or not n.endswith("?")]
    return tiles.select("*", *[cols[n].alias(n) for n in keep])


def text_of(xml: Column | str, path: str) -> Column:
    """Text of the first match, NULL when absent or when the fragment is NULL."""
    f = read_fields(xml, [Field("v", path)])
    return F.when(f["v?"], f["v"])
