import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.encoding import ID_TYPE, Encoder
from tallyhouse.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows, documents
from tests.support import get_physical_plan, collect_sorted_tuples

FRAGMENTS = st.sampled_from([*" \n~.,'́ Σİ", "'s", "'LL", "The", "42", "<|endoftext|>"])


@pytest.fixture(scope="module")
def definition(spark) -> str:
    return read_tokenizer(spark, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition) -> Encoder:
    return Encoder(definition)


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


def make_blank_documents(lengths: list[int]) -> list[Piece]:
    return [Piece(n, length, 0, bytes(4 * length)) for n, length in enumerate(lengths)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert list(map(as_list, actual)) == list(map(library_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    definition = read_tokenizer(spark, "byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(definition).encode(pa.array(texts))
    assert list(map(as_list, actual)) == [encoding.ids for encoding in expected]


def test_each_placement_minimizes_sum_of_squares():
    lengths = random.Random(0).choices(range(1, 21), k=600)
    level_counts, num_full = Counter(), 0
    for length in lengths:
        candidate_levels = [
            level for level in (0, *level_counts) if level + length <= 20
        ]
        outcomes = {
            n: level_counts - Counter([n]) + Counter({n + length} - {20})
            for n in candidate_levels
        }
        best_level = min(
            candidate_levels,
            key=lambda n: (sum(c * c for c in outcomes[n].values()), -n),
        )
        level_counts, num_full = outcomes[best_level], num_full + (
            best_level + length == 20
        )
    sequences = SumOfSquaresPacker(20, max_padding=1).pack(
        make_blank_documents(lengths)
    )
    actual_counts = Counter(
        sum(piece.length for piece in sequence) for sequence in sequences
    )
    assert actual_counts == level_counts + Counter({20: num_full})


def test_splits_documents_to_reduce_padding():
    sequences = list(
        SumOfSquaresPacker(100, max_padding=0).pack(make_blank_documents([51] * 40))
    )
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences
    ]
    assert (len(sequence_lengths), sum(sequence_lengths), max(sequence_lengths)) == (
        21,
        51 * 40,
        100,
    )


def test_each_sample_token_is_packed_exactly_once(
    spark, sample_dir, sample_rows, library_ids
):
    manifest_df = packed_pieces(spark, str(sample_dir))
    assert "Exchange" not in get_physical_plan(manifest_df)
    pieces = manifest_df.collect()
    ids_by_doc = {n: [*library_ids(row["text"]), 1] for n, row in sample_rows.items()}
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, ID_TYPE).tobytes())
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {n: len(token_ids) for n, token_ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_handles_edge_cases_and_column_name_collisions(
    awkward, no_documents, definition, library_ids
):
    actual = defaultdict(Counter)
    for sequence in pack_documents(
        awkward, definition, end_id=1, capacity=96, pad_id=7
    ).collect():
        ids = as_list(sequence.ids)
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        for piece in sequence.pieces:
            piece_ids = ids[piece.offset : piece.offset + piece.length]
            actual[piece.doc_id].update(enumerate(piece_ids, piece.start))
    expected = defaultdict(Counter)
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id].update(enumerate([*library_ids(text), 1]))
    assert actual == expected
    assert pack_documents(no_documents, definition, end_id=1).isEmpty()


def test_packing_is_independent_of_input_order(spark, definition):
    forward_df, reversed_df = (
        documents(spark, make_edge_case_rows()[::step], 1) for step in (1, -1)
    )
    first_df, second_df = (
        pack_documents(docs_df, definition, end_id=1)
        for docs_df in (forward_df, reversed_df)
    )
    assert collect_sorted_tuples(
        first_df, "sequence_id", "ids"
    ) == collect_sorted_tuples(second_df, "sequence_id", "ids")
