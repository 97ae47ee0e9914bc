"""Compact Order MinHash document fingerprints whose similarity decreases with edit distance.

K-mers are taken from the UTF-8 bytes, so very short texts and scripts without spaces work as well
as prose. Both functions return column expressions and require no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    length,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from starmart.functions import ColumnOrName
from starmart.llm.documents import text_bytes
from starmart.llm.order_minhash import OrderMinHash
from starmart.llm.sequences import byte_window_hashes, word_hashes

KMER_BYTES = 8
SIGNATURE_VALUES = 64
KMERS_PER_VALUE = 2

_DIGITS_PER_VALUE = 4


def fingerprint(
    text: ColumnOrName,
    k: int = KMER_BYTES,
    num_values: int = SIGNATURE_VALUES,
    picks: int = KMERS_PER_VALUE,
) -> Column:
    """Return the fingerprint of a text: ``num_values`` signature values of four hex digits each.

    Identical texts have identical fingerprints. Null is treated as empty, and a text shorter than
    ``k`` bytes is treated as a single k-mer.
    """
    sketcher = OrderMinHash(num_values, picks)

    def compute_signature(data: bytes) -> str:
        kmers = byte_window_hashes(data, k) if len(data) >= k else word_hashes([data])
        return sketcher.sketch(kmers).astype(">u2").tobytes().hex()

    @arrow_udf("string")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_signature(value.as_py()) for value in texts), pa.string()
        )

    return compute_signatures(text_bytes(text))


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, picks: int = KMERS_PER_VALUE
) -> Column:
    """Estimate the fraction of k-mers (0 to 1) that two fingerprinted texts share in the same order.

    A signature value matches only if all ``picks`` of its k-mers match, so the estimate is the
    fraction of matching values raised to the power ``1 / picks``.
    """
    value_pattern = lit("." * _DIGITS_PER_VALUE)
    signatures = (regexp_extract_all(side, value_pattern, 0) for side in (left, right))
    matches = zip_with(*signatures, lambda x, y: x == y)
    matching_digits = _DIGITS_PER_VALUE * size(array_remove(matches, False))
    return F.pow(matching_digits / length(left), 1 / picks)
