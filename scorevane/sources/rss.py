"""Parse RSS feeds with a UDF, since Spark's XML reader needs fixed paths and can't separate inner markup from text."""

from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

FIELDS = ("title", "link", "pubDate", "source")
_ITEMS_TYPE = pa.list_(pa.struct(dict.fromkeys(FIELDS, pa.string())))


def _parse_items(body: str | None) -> list[tuple] | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body or "", True)
    except expat.ExpatError:
        return None
    item_fields = (
        [item.find(name) for name in FIELDS] for item in builder.close().iter("item")
    )
    return [
        tuple(None if field is None else "".join(field.itertext()) for field in fields)
        for fields in item_fields
    ]


def parse_feeds(pages: DataFrame) -> DataFrame:
    """Add ``parsed``, the feed items of ``body`` in document order, and ``problem``, set if the XML is malformed."""

    @F.arrow_udf(from_arrow_type(_ITEMS_TYPE))
    def parse_items_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(list(map(_parse_items, bodies.to_pylist())), _ITEMS_TYPE)

    parsed = pages.withColumn("parsed", F.explode(F.array(parse_items_udf("body"))))
    return parsed.selectExpr("*", "IF(parsed IS NULL, 'malformed', NULL) AS problem")
