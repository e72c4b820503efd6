import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.queries import token_counts
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import make_edge_case_rows
from tests.support import collect_sorted_tuples

FRAGMENTS = st.sampled_from(
    [*" \né", "  ", "'s", "'LL", "the", "aaaa", "00", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def definition(spark) -> str:
    return read_tokenizer(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(definition) -> TokenCounter:
    return TokenCounter(definition)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(parts=st.lists(FRAGMENTS | st.text(max_size=6), max_size=20))
def test_arbitrary_text_counts_match_reference_tokenizer(counter, library_count, parts):
    assert counter.count("".join(parts)) == library_count("".join(parts))


def test_unicode_counts_match_reference_tokenizer(counter, library_count):
    code_points = [cp for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000]
    for start in range(0, len(code_points), 50):
        text = "".join(
            f"a{chr(cp)}'s 1{chr(cp)}. " for cp in code_points[start : start + 50]
        )
        assert counter.count(text) == library_count(text)


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_rows, library_count
):
    counts = {n: library_count(row["text"]) for n, row in sample_rows.items()}
    expected = [
        (n, len(sample_rows[n]["text"].encode()), c, c > 512) for n, c in counts.items()
    ]
    assert collect_sorted_tuples(token_counts(spark, str(sample_dir))) == sorted(
        expected
    )


def test_handles_edge_cases_and_column_name_collisions(
    awkward, no_documents, definition, library_count
):
    rows = count_tokens(awkward, definition).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.n_tokens == library_count(row.text) for row in rows)
    assert count_tokens(no_documents, definition).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_documents, read_tokenizer(spark, "word_bpe_49k.json"))
