"""Parse XML documents into nested columns using a declared list of fields.

Spark's XML reader treats a truncated file as complete and requires a fixed nesting depth, so
documents are parsed here and everything else is left to DataFrame operations. Paths are element
names joined by '/', without namespace prefixes. Every value is a string, or null if missing.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol
from xml.etree.ElementTree import Element, ParseError, XMLParser, fromstring

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from loadwright.operators.python_rows import flat_map_rows


class Field(Protocol):
    def data_type(self) -> DataType: ...

    def read(self, element: Element) -> object: ...


@dataclass(frozen=True)
class Attribute:
    """An attribute of the element itself, or the first matching attribute at `path`."""

    name: str
    path: str = ""

    def data_type(self) -> DataType:
        return StringType()

    def read(self, element: Element) -> str | None:
        if not self.path:
            return element.get(self.name)
        attrs = (item for node in _find(element, self.path) for item in node.items())
        return next(
            (value for name, value in attrs if name.rpartition("}")[2] == self.name),
            None,
        )


@dataclass(frozen=True)
class Text:
    """The text of the element itself, or of the first element at `path`."""

    path: str = ""

    def data_type(self) -> DataType:
        return StringType()

    def read(self, element: Element) -> str | None:
        return next((node.text for node in _find(element, self.path)), None)


@dataclass(frozen=True)
class ElementArray:
    """An array with one struct per element at `path`."""

    path: str
    fields: Mapping[str, Field]

    def data_type(self) -> DataType:
        return ArrayType(_struct_type(self.fields))

    def read(self, element: Element) -> list[tuple]:
        return [_read_fields(node, self.fields) for node in _find(element, self.path)]


@dataclass(frozen=True)
class DescendantArray:
    """An array with one struct per `tag` element at any depth, in document order.

    Each struct also includes `depth`, its nesting level among `tag` elements, and `parent`, the
    `key` attribute of its nearest `tag` ancestor, or of the root if there is none.
    """

    tag: str
    key: str
    fields: Mapping[str, Field]

    def data_type(self) -> DataType:
        return ArrayType(
            _struct_type(self.fields).add("depth", "integer").add("parent", "string")
        )

    def read(self, element: Element) -> list[tuple]:
        records = []
        stack = [(child, 1, element) for child in reversed(element)]
        while stack:
            node, depth, parent = stack.pop()
            if node.tag == self.tag:
                records.append(
                    (*_read_fields(node, self.fields), depth, parent.get(self.key))
                )
                depth, parent = depth + 1, node
            if next(node.iter(self.tag), None) is not None:
                stack += [(child, depth, parent) for child in reversed(node)]
        return records


def read_documents(
    files: DataFrame, content: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Replace the UTF-8 column `content` with a `malformed` flag and the root element's `fields`.

    If a document is not well-formed, `malformed` is true and all its fields are null.
    """

    def parse_document(document: bytes, *passthrough_values) -> Iterator[tuple]:
        try:
            root = fromstring(document, XMLParser(encoding="utf-8"))
        except ParseError:
            yield *passthrough_values, True, *(None for _ in fields)
        else:
            drop_namespaces(root)
            yield *passthrough_values, False, *_read_fields(root, fields)

    passthrough_schema = files.drop(content).schema
    schema = StructType(
        [
            *passthrough_schema,
            StructField("malformed", BooleanType()),
            *_struct_type(fields),
        ]
    )
    documents = files.select(F.col(content).cast("binary"), *passthrough_schema.names)
    return flat_map_rows(documents, parse_document, schema, batch_rows=64)


def drop_namespaces(root: Element) -> None:
    for element in root.iter():
        if element.tag[0] == "{":
            element.tag = element.tag.rpartition("}")[2]
            element.attrib = {
                name.rpartition("}")[2]: value for name, value in element.items()
            }


def _find(element: Element, path: str) -> list[Element]:
    matches = [element]
    for tag in path.split("/") if path else ():
        matches = [child for parent in matches for child in parent.findall(tag)]
    return matches


def _read_fields(element: Element, fields: Mapping[str, Field]) -> tuple:
    return tuple([field.read(element) for field in fields.values()])


def _struct_type(fields: Mapping[str, Field]) -> StructType:
    return StructType(
        [StructField(name, field.data_type()) for name, field in fields.items()]
    )
