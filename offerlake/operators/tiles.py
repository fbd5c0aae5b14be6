"""Cut HTML pages into tile rows and one page row each (one Python pass per page)."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from offerlake.functions.html_split import split_page
from offerlake.session import ship_package

# tile_pos of the row that describes the page itself.
PAGE_ROW = -1
# Pages handled per output batch, whatever the session's Arrow batch size,
# so the memory a Python worker holds stays bounded by a few dozen pages.
PAGES_PER_BATCH = 64
# Session setting: partitions to parse pages in.
PARSE_PARTITIONS = "spark.offerlake.parsePartitions"

TILE_FIELDS = [
    StructField("tile_pos", IntegerType(), True),
    StructField("xml", StringType(), True),
    StructField("n_tiles", IntegerType(), True),
    StructField("fragments", MapType(StringType(), StringType()), True),
    StructField("fields", ArrayType(StringType()), True),
]


def _splitter(specs, body_col: str, url_col: str, keep: list, key_col: str | None):
    def split_slice(batch, pa, split, map_type):
        bodies = batch.column(body_col).to_pylist()
        urls = batch.column(url_col).to_pylist()
        keys = batch.column(key_col).to_pylist() if key_col else [None] * len(bodies)
        take, pos, xmls, counts, frags, fields = [], [], [], [], [], []
        for i, (body, url, key) in enumerate(zip(bodies, urls, keys)):
            spec = specs[key] if key_col else specs
            tiles, fr, page_fields = split(body, url, spec)
            take.append(i)
            pos.append(PAGE_ROW)
            xmls.append(None)
            counts.append(len(tiles))
            frags.append(list(fr.items()))
            fields.append(page_fields or None)
            shared = [(k, fr[k]) for k in spec.tile_fragments if k in fr] or None
            for t, tile in enumerate(() if spec.only_count else tiles):
                take.append(i)
                pos.append(t)
                xmls.append(None if spec.fields else tile)
                counts.append(None)
                frags.append(shared)
                fields.append(tile + page_fields if spec.fields else None)
        context = batch.select(keep).take(pa.array(take, type=pa.int64()))
        arrays = list(context.columns) + [
            pa.array(pos, type=pa.int32()),
            pa.array(xmls, type=pa.string()),
            pa.array(counts, type=pa.int32()),
            pa.array(frags, type=map_type),
            pa.array(fields, type=pa.list_(pa.string())),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in TILE_FIELDS])

    def run(batches):
        import pyarrow as pa

        from offerlake.functions.html_split import split_and_read as split

        map_type = pa.map_(pa.string(), pa.string())
        yield from _in_slices(batches, lambda batch: split_slice(batch, pa, split, map_type))

    return run


def _in_slices(batches, read):
    """Hand pages to ``read`` a few at a time.

    Page trees hold no cycles, so looking for garbage among them only costs time.
    """
    gc.disable()
    try:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_PER_BATCH):
                yield read(whole.slice(start, PAGES_PER_BATCH))
    finally:
        gc.enable()


def page_links(pages: DataFrame) -> DataFrame:
    """``payload_id``, ``link_pos``, ``href`` and ``url`` of every link of ``pages``, from one pass over each ``body``."""
    ship_package(pages.sparkSession)

    def run(batches):
        import pyarrow as pa

        from offerlake.functions.html_split import page_links as links_of

        def read(batch):
            rows = [
                (payload, pos, href, url)
                for payload, page_url, body in zip(*(batch.column(c).to_pylist() for c in ("payload_id", "page_url", "body")))
                for pos, (href, url) in enumerate(links_of(body, page_url))
            ]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = [pa.int64(), pa.int32(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["payload_id", "link_pos", "href", "url"])

        yield from _in_slices(batches, read)

    return spread(pages.select("payload_id", "page_url", "body")).mapInArrow(run, "payload_id long, link_pos int, href string, url string")


def spread(pages: DataFrame) -> DataFrame:
    """Spread the pages over as many partitions as the session asks for.

    By default pages are parsed where their files are read.  Where few large
    files leave cores idle, ``spark.offerlake.parsePartitions`` names the
    number of partitions to deal the pages to, at the price of a shuffle.
    """
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return pages.repartition(int(partitions)) if partitions else pages


def split_tiles(
    pages: DataFrame, spec, body: str = "body", url: str = "url", key: str | None = None
) -> DataFrame:
    """One row per tile (``tile_pos`` from 0, document order) and one page row.

    ``spec`` is one :class:`SplitSpec`, or, with ``key``, a dict from the
    values of column ``key`` to specs, so pages of several kinds and layouts
    share a single pass (and a single read of the page bodies).

    The page row has ``tile_pos = -1``, the number of tiles in ``n_tiles`` and
    the page fragments in ``fragments``, so an empty page stays visible.
    Tile rows carry the tile's XML in ``xml`` or, if the spec names fields,
    what these say in ``fields``, followed by the page's own fields; the page
    row has only the latter.  Every other input column except
    the body is carried through.  Filter and project ``pages`` before calling:
    nothing is pushed through the Python step.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c != body]
    schema = StructType([f for f in pages.schema.fields if f.name != body] + TILE_FIELDS)
    return spread(pages).mapInArrow(_splitter(spec, body, url, keep, key), schema)


def page_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("tile_pos") == PAGE_ROW)


def tile_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("tile_pos") >= 0)


__all__ = ["split_tiles", "page_rows", "tile_rows", "PAGE_ROW", "split_page"]
