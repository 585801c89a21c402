"""Fetch and parse the suppliers' XML metadata documents.

Spark's built-in XML functions are unsuitable: ``xpath_string`` fails the job on a malformed
document, ``from_xml`` keeps the last of repeated elements, and neither respects namespaces.
Parsing is therefore a single Arrow pass in Python, and all value rules are column expressions.
"""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_validate_utf8, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from playtally.schemas import build_schema, extend_schema
from playtally.sources.objects import ObjectStore
from playtally.sources.scratch import materialize

# Column name -> XML tag, read from the root's first matching direct child.
CHILD_ELEMENTS = {
    "external_id": "externalId",
    "content_type": "contentType",
    "channel": "channel",
    "release_year": "release",
    "season": "season",
    "episode": "episode",
    "duration": "duration",
}

# Column name -> XML tag, read from the first matching element at any depth.
NESTED_ELEMENTS = {
    "title": "title",
    "series_title": "seriesTitle",
    "genre": "genre",
    "rating": "rating",
}

ELEMENTS = CHILD_ELEMENTS | NESTED_ELEMENTS

_PARSED_SCHEMA = build_schema("status", *ELEMENTS, absent=ArrayType(StringType()))


def parse_documents(objects: DataFrame, text_outside: str | None = None) -> DataFrame:
    """Parse each row's XML ``body``, replacing it with ``status``, the raw fields and ``absent``.

    ``status`` is ``ok``, ``bad_encoding`` or ``malformed_xml``; the other parsed columns are null
    unless it is ``ok``. Each field is its element's untrimmed text before the first child, or null
    if empty or missing. ``absent`` lists the elements that weren't found. If ``text_outside`` is
    set, an extra ``other_text`` column holds all text outside the elements with that name.
    """
    parsed_schema = (
        extend_schema(_PARSED_SCHEMA, other_text=StringType())
        if text_outside
        else _PARSED_SCHEMA
    )
    arrow_type = to_arrow_type(parsed_schema)

    def parse_body(body: bytes) -> dict:
        try:
            root = ElementTree.fromstring(body.decode("utf-8"))
        except UnicodeDecodeError:
            return {"status": "bad_encoding"}
        except ElementTree.ParseError:
            return {"status": "malformed_xml"}
        if b"\0" in body:
            # NUL bytes are invalid in XML; parsing only succeeded because they were read as UTF-16.
            return {"status": "malformed_xml"}
        nodes = {column: root.find(tag) for column, tag in CHILD_ELEMENTS.items()}
        nodes |= {
            column: next(root.iter(tag), None)
            for column, tag in NESTED_ELEMENTS.items()
        }
        row = {
            column: node.text or None
            for column, node in nodes.items()
            if node is not None
        }
        row["absent"] = [
            tag for column, tag in ELEMENTS.items() if nodes[column] is None
        ]
        if text_outside:
            for node in list(root.iter()):
                if node.tag.rpartition("}")[2].lower() == text_outside.lower():
                    node.text, node[:] = None, []
            row["other_text"] = " ".join(root.itertext())
        return row | {"status": "ok"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = pa.array(
                [parse_body(body) for body in batch["body"].to_pylist()], arrow_type
            )
            result = batch.drop_columns(["body"])
            for field, values in zip(arrow_type, parsed.flatten(), strict=True):
                result = result.append_column(field, values)
            yield result

    return objects.mapInArrow(
        parse_batches, StructType([*objects.drop("body").schema, *parsed_schema])
    )


def extract_document_fields(
    objects: DataFrame, text_outside: str | None = None
) -> DataFrame:
    """Apply :func:`parse_documents` to every object whose key ends in ``.xml``."""
    return parse_documents(
        objects.where(col("object_key").endswith(".xml")), text_outside
    )


def fetch_objects(locations: DataFrame, store: ObjectStore) -> DataFrame:
    """Fetch each routable content id's document text as ``xml``, whether or not it is well-formed.

    ``status`` is ``ok``, ``missing_object`` or ``bad_encoding``. A zero-byte object yields an
    empty string.
    """
    routable = materialize(
        locations.select("content_id", "bucket", "object_key").dropna()
    )
    bodies = store.get(routable).select("content_id", "body")
    text = try_validate_utf8(col("body").cast("string"))
    status = (
        when(col("body").isNull(), "missing_object")
        .when(text.isNull(), "bad_encoding")
        .otherwise("ok")
    )
    return routable.join(bodies, "content_id", "left").select(
        *routable.columns, status.alias("status"), text.alias("xml")
    )
