"""SentencePiece encoding and decoding of whole documents, without a shuffle.

Each task pre-tokenizes a block of texts into words that keep their leading spaces. Only the block's
distinct words are segmented; an Arrow gather then maps their token ids back to every occurrence.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import pack_documents, unpack_documents, text_or_empty
from holdfast.llm.piece_model import PieceModel
from holdfast.llm.tasks import map_batches, slice_by_size
from holdfast.llm.viterbi import SharedPrefixViterbi

BLOCK_BYTES = 16 * 2**20

# Within a block, every step except the trie runs in small batches to limit task memory.
_BYTES_PER_BATCH = 2**19
_IDS_PER_BATCH = 2**18
_WORDS_PER_BATCH = 2**12
_SPACE, _LINE_FEED = b" \n"


def encode_documents(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's text, adding ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is checked by decoding the ids; it is false only for an out-of-vocabulary
    character in a model without byte fallback. The ids match the SentencePiece library, except that
    a literal whitespace marker (U+2581) is byte-encoded instead of becoming a space. Null or empty
    text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so
    duplicates are preserved. Each trie covers about ``block_bytes`` of text, which bounds memory.
    """

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        viterbi = SharedPrefixViterbi(model)
        for block in slice_by_size(texts, pc.binary_length(texts), block_bytes):
            yield from _encode_block(block.cast(pa.binary()), model, viterbi)
            pa.default_memory_pool().release_unused()

    schema = "struct<ids: array<int>, round_trip: boolean>"
    packed_df = pack_documents(
        docs, encoded=map_batches(F.make_valid_utf8(text_or_empty()), encode, schema)
    )
    ids = F.col("encoded.ids")
    round_trip = F.col("encoded.round_trip")
    n_tokens = F.size(ids).cast("long")
    return unpack_documents(
        packed_df, {"ids": ids, "n_tokens": n_tokens, "round_trip": round_trip}
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null or empty array decodes to an empty string, and control ids are skipped. Null or
    out-of-range ids decode to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> Iterator[pa.Array]:
        for batch in slice_by_size(ids, pc.list_value_length(ids), _IDS_PER_BATCH):
            yield _decode(batch, model)

    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    text = map_batches(ids, decode, "binary").cast("string")
    return encoded_df.withColumn("text", F.make_valid_utf8(text))


def _encode_block(
    texts: pa.BinaryArray, model: PieceModel, viterbi: SharedPrefixViterbi
) -> Iterator[pa.StructArray]:
    batches = list(slice_by_size(texts, pc.binary_length(texts), _BYTES_PER_BATCH))
    pretokenized = (_pretokenize(batch, model) for batch in batches)
    offsets, dict_arrays = zip(
        *[(words.offsets, words.values.dictionary_encode()) for words in pretokenized]
    )
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    word_ids = _encode_words(dict_arrays[0].dictionary, viterbi)

    for batch, text_offsets, occurrences in zip(
        batches, offsets, dict_arrays, strict=True
    ):
        gathered = word_ids.take(occurrences.indices)
        ids = pa.ListArray.from_arrays(
            gathered.offsets.take(text_offsets), gathered.values
        )
        round_trip = pc.equal(_decode(ids, model), batch)
        yield pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])


def _encode_words(words: pa.StringArray, viterbi: SharedPrefixViterbi) -> pa.ListArray:
    """Return the token ids for each of the distinct ``words``, in input order."""
    order = pc.sort_indices(words)
    pa.default_memory_pool().release_unused()
    batches = (
        order[i : i + _WORDS_PER_BATCH] for i in range(0, len(order), _WORDS_PER_BATCH)
    )
    flat_ids, offsets = array("i"), array("i", [0])
    for ids in viterbi.encode(
        word for batch in batches for word in words.take(batch).to_pylist()
    ):
        flat_ids.extend(ids)
        offsets.append(len(flat_ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(flat_ids)).take(
        pc.sort_indices(order)
    )


def _pretokenize(texts: pa.BinaryArray, model: PieceModel) -> pa.ListArray:
    """Split texts into words at boundaries that no piece can span.

    Splits before each run of spaces, and after line feeds if no piece contains one.
    """
    if model.dummy_prefix:
        prefixed = pc.binary_join_element_wise(b"", texts, b" ")
        texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
    texts = pa.concat_arrays([texts])
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    content = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == _SPACE) & (content[:-1] != _SPACE)
    if not any("\n" in piece for piece in model.ids):
        is_boundary[1:] |= content == _LINE_FEED
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _decode(ids: pa.ListArray, model: PieceModel) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    pieces = pa.array(model.surfaces, pa.binary()).take(flat_ids)
    texts = pc.binary_join(pa.ListArray.from_arrays(_offsets(ids), pieces), b"")
    if model.dummy_prefix:
        return pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
    return texts


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]
