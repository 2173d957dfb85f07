"""Strict, lossless JSON parsing.

Spark's built-in parsers convert decimals to doubles, accept trailing text after the document, and
handle duplicate keys according to a session setting. These parsers preserve the original text of
numbers and keep the last value of a duplicate key.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, try_parse_json
from pyspark.sql.pandas.types import from_arrow_type

_PARSE_ERRORS = (ValueError, IndexError, RecursionError)
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")

# Parsed JSON uses far more memory than its source text, so parse about this many bytes at a time.
_SLICE_BYTES = 2**19


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """Yield the strings in order, in chunks that exceed ``_SLICE_BYTES`` by at most one string."""
    for texts in batches:
        chunk_ids = (
            pc.binary_length(texts).fill_null(0).to_numpy().cumsum() // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
        ):
            yield texts[start:end].to_pylist()


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON.")


class _JsonScanner:
    """Scanner for a JSON document that delegates values it does not traverse to the C decoder."""

    def __init__(self):
        self.decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )

    def document(self, text: str, parse_root: Callable[[], object]) -> object:
        self.text, self.at = text, _WHITESPACE_PATTERN.match(text).end()
        parsed = parse_root()
        if self.at < len(text):
            raise ValueError("Text follows the document.")
        return parsed

    def value(self) -> object:
        parsed, end = self.decoder.raw_decode(self.text, self.at)
        self.at = _WHITESPACE_PATTERN.match(self.text, end).end()
        return parsed

    def value_and_text(self) -> tuple[object, str]:
        start = self.at
        return self.value(), self.text[start : self.at].rstrip()

    def takes(self, token: str) -> bool:
        if matched := self.text[self.at] == token:
            self.at = _WHITESPACE_PATTERN.match(self.text, self.at + 1).end()
        return matched

    def items(self, brackets: str, parse_item: Callable[[], object]) -> list | None:
        """Parse the next value's items, or skip it and return None if it is not in ``brackets``."""
        if not self.takes(brackets[0]):
            self.value()
            return None
        parsed_items = []
        while not self.takes(brackets[1]):
            if parsed_items and not self.takes(","):
                raise ValueError("A comma is missing.")
            parsed_items.append(parse_item())
        return parsed_items

    def member(self, array_field: str) -> tuple[str, object]:
        """Parse a key-value pair. ``array_field`` is parsed as a list of (value, raw JSON)."""
        key = self.value() if self.text[self.at] == '"' else None
        if key is None or not self.takes(":"):
            raise ValueError("A name is missing.")
        return key, (
            self.items("[]", self.value_and_text)
            if key == array_field
            else self.value()
        )


def _encode_scalar(value: object) -> bytes | None:
    """Encode a JSON string or number as UTF-8, replacing lone surrogates with ``?``.

    Returns None for any other value.
    """
    return value.encode(errors="replace") if isinstance(value, str) else None


def parse_document(body: Column) -> Column:
    """Parse the body as a variant with numbers as strings. Malformed JSON yields null."""

    @arrow_udf("string")
    def normalize_json(bodies: pa.Array) -> pa.Array:
        scanner, documents = _JsonScanner(), []
        for text in bodies.to_pylist():
            try:
                documents.append(
                    json.dumps(scanner.document(text or "", scanner.value))
                )
            except _PARSE_ERRORS:
                documents.append(None)
        return pa.array(documents, pa.string())

    return try_parse_json(normalize_json(make_valid_utf8(body)))


def split_request(
    body: Column, owner_field: str, array_field: str, item_fields: Sequence[str]
) -> Column:
    """Extract ``owner_field`` and the object array ``array_field`` from a JSON object in one pass.

    Returns a struct with the ``owner`` as a string and the array's ``items``. Each item has its
    ``item_fields`` as strings and its raw text in ``json``. For an invalid body, only the rejection
    ``reason`` is set.
    """
    item_type = pa.struct(dict.fromkeys([*item_fields, "json"], pa.string()))
    result_type = pa.struct(
        {"owner": pa.string(), "items": pa.list_(item_type), "reason": pa.string()}
    )

    def parse_request(text: str | None, scanner: _JsonScanner) -> tuple:
        if not text:
            return None, None, "empty_body"
        try:
            pairs = scanner.document(
                text, lambda: scanner.items("{}", lambda: scanner.member(array_field))
            )
        except _PARSE_ERRORS:
            return None, None, "malformed_json"
        if pairs is None:
            return None, None, "not_an_object"
        request = dict(pairs)
        if (items := request.get(array_field)) is None:
            return None, None, "no_ticket_array"
        if not all(isinstance(item, dict) for item, _ in items):
            return None, None, "ticket_not_an_object"
        rows = [
            (*map(_encode_scalar, map(item.get, item_fields)), raw_json)
            for item, raw_json in items
        ]
        return _encode_scalar(request.get(owner_field)), rows, None

    @arrow_udf(from_arrow_type(result_type))
    def parse_requests(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _JsonScanner()
        for texts in _iter_text_chunks(bodies):
            yield pa.array(
                [parse_request(text, scanner) for text in texts], result_type
            )

    return parse_requests(make_valid_utf8(body))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
