"""URL and SKU projections of product links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SKU = "No SKU"
NO_URL = "No URL"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sku_from_suffix(c) -> Column:
    """Digits between a dash and a final ``.html`` (``/gel-701.html`` gives 701)."""
    code = F.regexp_extract(_col(c), r"-([0-9]+)\.html\z", 1)
    return F.coalesce(F.when(code != "", code), F.lit(NO_SKU))


def sku_from_slug(c) -> Column:
    """Last dash token of the second-to-last ``/`` piece when all ASCII digits."""
    piece = F.try_element_at(F.split(_col(c), "/"), F.lit(-2))
    token = F.substring_index(piece, "-", -1)
    return F.when(token.rlike(r"^[0-9]+\z"), token).otherwise(F.lit(NO_SKU))


def _url_decode(c: Column) -> Column:
    # '+' is a space in form encoding; a malformed escape keeps the raw text.
    spaced = F.regexp_replace(c, r"\+", " ")
    return F.coalesce(F.try_url_decode(spaced), spaced)


def _after_eq(p: Column) -> Column:
    return F.substring(p, F.instr(p, "=") + 1, 1 << 30)


def sku_from_query(c, key: str = "default_sku") -> Column:
    """First non-blank ``key`` value of the query (between ``?`` and ``#``), decoded.

    Pairs are split at ``&`` and ``;``.  None gives ``''``, which later
    becomes NULL.
    """
    query = F.regexp_extract(_col(c), r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "[&;]")
    hits = F.filter(
        pairs,
        lambda p: (_url_decode(F.substring_index(p, "=", 1)) == F.lit(key))
        & (F.instr(p, "=") > 0)
        & (_after_eq(p) != ""),
    )
    return F.coalesce(_url_decode(_after_eq(F.get(hits, 0))), F.lit(""))


def strip_url_query(c) -> Column:
    """Remove ``?`` and the query up to ``#`` or the end; keep the fragment."""
    return F.regexp_replace(_col(c), r"^([^?#]*)\?[^#]*", "$1")


def url_from_image(link, base_url) -> tuple:
    """Product URL from an image link: ``<base>/<slug>/<code>.html``.

    The file name (after the last ``/``) splits at its first dash into code and
    slug; the slug is cut before its first ``.jpg``.  Returns ``(url, reason)``:
    a missing link or a file name without a dash gives NULL and a reason.
    """
    link = _col(link)
    file = F.substring_index(link, "/", -1)
    parts = F.split(file, "-", 2)
    code = F.get(parts, 0)
    rest = F.get(parts, 1)
    slug = F.substring_index(rest, ".jpg", 1)
    reason = F.when(link.isNull(), F.lit("no_image")).when(F.instr(file, "-") == 0, F.lit("no_dash"))
    url = F.when(reason.isNull(), F.concat(_col(base_url), F.lit("/"), slug, F.lit("/"), code, F.lit(".html")))
    return url, reason


def fill_template(template, **values) -> Column:
    """``template`` with each ``{key}`` replaced by its value, as text.

    Values are substituted byte for byte: no trimming, case change or
    encoding.
    """
    out = _col(template)
    for key, value in values.items():
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.replace(out, F.lit("{" + key + "}"), value.cast("string"))
    return out
