"""Detect license texts and notices in documents, using templates whose mandatory text must match exactly."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.columns import utf8_bytes
from tallyhouse.llm.license_markup import LicenseMatch, LicenseTemplate, tokenize_words

_MATCH_TYPE = pa.struct(
    zip(
        LicenseMatch._fields,
        [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()],
        strict=True,
    )
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def load_standard_templates() -> list[LicenseTemplate]:
    """Load the bundled license and notice templates from ``license_templates/<label>.<form>.txt``."""
    files = sorted(
        (resources.files(__package__) / "license_templates").iterdir(),
        key=lambda file: file.name,
    )
    return [
        LicenseTemplate(
            file.name.partition(".")[0],
            file.read_text(encoding="utf-8"),
            file.name.removesuffix(".txt"),
        )
        for file in files
    ]


def with_license_scan(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``license_scan``, a struct of each full text's ``n_words`` and ``matches``, without a shuffle.

    Each match has the fields of :class:`LicenseMatch`. Matches are sorted by start position, then by template
    order. A null or empty text has no words and no matches. Duplicate rows are scanned independently.
    """
    # Prefilter on each template's longest mandatory word. Most texts contain none and need only one pass.
    prefilter_words = frozenset(
        max(sorted(template.mandatory), key=len) for template in templates
    )

    def scan_text(text: bytes) -> tuple[int, list[LicenseMatch]]:
        words = tokenize_words(text)
        if prefilter_words.isdisjoint(words):
            return len(words), []
        unique_words = set(words)
        candidates = (
            template for template in templates if template.mandatory <= unique_words
        )
        matches = [
            match for template in candidates for match in template.matches(words)
        ]
        return len(words), sorted(matches, key=lambda match: match.first_word)

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN_TYPE)

    return documents.withColumn("license_scan", scan(utf8_bytes(text_column)))
