"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.tasks import Rows, chunk_by_size, map_rows

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 24
_PART_BYTES = 1 << 19
_WORD_BATCH_SIZE = 256
# Latin letters (unaffected by Unicode composition) followed by optional clause-ending punctuation.
_PLAIN_WORD = r"^(?:(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,:;!?]*))$"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``ids`` packed as little-endian uint32. Only a document's last piece may be
    short. Null or empty text yields just ``end_id``, and duplicate rows yield duplicate pieces.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and is read on the driver. The document's
    ``keep_cols`` are copied to each of its pieces.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_partition(rows: Rows) -> Rows:
        encode = None
        for batch in chunk_by_size(rows, lambda row: len(row[1]), _BATCH_BYTES):
            encode = encode or make_text_encoder(
                Tokenizer.from_str(tokenizer_json.value)
            )
            for encoded, (doc_id, _, *passthrough) in zip(
                encode([row[1] for row in batch]), batch
            ):
                ids = encoded + end_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // id_size, capacity)
                ):
                    piece = ids[start * id_size : (start + capacity) * id_size]
                    yield doc_id, piece_index, start, len(
                        piece
                    ) // id_size, piece, *passthrough

    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    schema += "".join(
        f", `{name}` {dtype}" for name, dtype in docs.select(*keep_cols).dtypes
    )
    return map_rows(
        docs.select("doc_id", text.alias("text"), *keep_cols),
        tokenize_partition,
        schema,
    )


def make_text_encoder(
    tokenizer: Tokenizer,
) -> Callable[[Sequence[bytes]], Iterator[bytes]]:
    """Return a function that encodes UTF-8 texts as packed token ids, without special tokens.

    A tokenizer that lowercases, drops whitespace and uses an end-of-word suffix encodes each word
    independently of its context. In that case each distinct word in a batch is encoded only once.
    """
    return (
        _WordEncoder(tokenizer)
        if _supports_word_encoding(tokenizer)
        else partial(_encode, tokenizer)
    )


def _to_byte_level(text: str) -> str:
    """Convert text to the byte-level vocabulary representation, with one character per byte."""
    return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][
        0
    ]


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
        return False
    normalized = tokenizer.normalizer.normalize_str(" Über,\t\n\v\f\rall  THAT?! ")
    pre_tokens = [
        token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    expected = [_to_byte_level("über"), ",", "all", "that", "?!"]
    return pre_tokens == expected and all(token.special for token in added_tokens)


def _encode(tokenizer: Tokenizer, texts: Iterable[bytes]) -> Iterator[bytes]:
    for text in texts:
        encoding = tokenizer.encode(text.decode(), add_special_tokens=False)
        yield np.array(encoding.ids, ID_TYPE).tobytes()


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], strings: pa.Array
) -> pa.Array:
    dict_array = strings.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _dictionary_encode_words(texts: list[bytes]) -> tuple[pa.Array, pa.DictionaryArray]:
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    return words.offsets, words.flatten().dictionary_encode()


class _WordEncoder:
    """Encodes each distinct word in a batch once, then reassembles the token ids of each text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._spelling = dict(zip(_LETTERS.encode(), _to_byte_level(_LETTERS)))
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(suffix)

    def __call__(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        # Expand only one small chunk into words at a time. The others stay dictionary-encoded.
        chunks = [
            _dictionary_encode_words(chunk)
            for chunk in chunk_by_size(texts, len, _PART_BYTES)
        ]
        chunk_vocabs = pa.chunked_array(
            [words.dictionary for _, words in chunks], pa.string()
        )
        merged_vocab = chunk_vocabs.dictionary_encode().combine_chunks()
        ids = self._words(merged_vocab.dictionary)
        vocab_offset = 0
        pa.default_memory_pool().release_unused()
        for offsets, words in chunks:
            encoded = ids.take(merged_vocab.indices[vocab_offset:].take(words.indices))
            yield from pc.binary_join(
                pa.ListArray.from_arrays(offsets, encoded), b""
            ).to_pylist()
            vocab_offset += len(words.dictionary)

    def _in_full(self, words: pa.Array) -> pa.Array:
        return pa.array(
            _encode(self._tokenizer, words.cast(pa.binary()).to_pylist()), pa.binary()
        )

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode plain Latin words with the model alone, and the rest with the full tokenizer."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letter_ids = _encode_distinct(self._letters, pc.utf8_lower(letters)).fill_null(
            b""
        )
        remainder_ids = _encode_distinct(self._in_full, pc.coalesce(punctuation, words))
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _letters(self, words: pa.Array) -> pa.Array:
        def encode_batch(start: int) -> list[int]:
            line = " ".join(words[start : start + _WORD_BATCH_SIZE].to_pylist())
            pre_tokens = (
                line.encode().decode("latin-1").translate(self._spelling).split(" ")
            )
            return self._model.encode_batch_fast([pre_tokens], is_pretokenized=True)[
                0
            ].ids

        starts = range(0, len(words), _WORD_BATCH_SIZE)
        ids = np.fromiter(chain.from_iterable(map(encode_batch, starts)), ID_TYPE)
        offsets = (
            np.flatnonzero(np.append(True, self._ends_word[ids])) * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
