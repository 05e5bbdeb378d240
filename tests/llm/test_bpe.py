"""Test BPE encoding and decoding of synthetic texts against the reference ``tokenizers`` library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.queries import get_tokenizer_path
from tallyhouse.llm.transducer import Transducer, compile_transducer
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted, prose
from tests.support import make_df

TEXT_FRAGMENTS = [
    *"' s t re ve m ll d S l a é 日 1 ٣ ² ! 😀 <|endoftext|> <| |>".split(),
    *"'''    \n\t\x1c\x85\xa0\u3000\0",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, get_tokenizer_path())


@pytest.fixture
def compiled(tmp_path):
    def build_transducer(entries):
        (tmp_path / "lexicon").write_bytes(compile_transducer(entries.items()))
        return Transducer(str(tmp_path / "lexicon"))

    return build_transducer


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_split_and_merge_match_reference_tokenizer(library, vocabulary, texts):
    words, offsets = vocabulary.value.split(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        ids = [
            token_id
            for word in words[start:end].to_pylist()
            for token_id in vocabulary.value.merge(word)
        ]
        assert ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("max_words", "packed"), [(250_000, False), (20, True), (0, False)]
)
def test_token_ids_and_round_trip_are_independent_of_lexicon(
    spark, library, vocabulary, max_words, packed
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 2000, "or") * 200]
    df = make_documents_df(spark, texts)
    lexicon = bpe.compile_lexicon(df, vocabulary, max_words=max_words)
    assert min(max_words, 1) <= lexicon.word_count <= max_words

    rows = collect_sorted(
        bpe.with_decoded_text(
            bpe.with_token_ids(df, lexicon, packed=packed), vocabulary
        )
    )
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded) == (len(ids), text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(100, 260), 50_256, 60_000], k=8) for _ in range(200)
    ]
    df = make_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "id long, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [
        row.decoded for row in collect_sorted(bpe.with_decoded_text(df, vocabulary))
    ] == [*expected, "", "a"]


def test_transducer_accepts_exactly_the_compiled_words(compiled):
    rng = random.Random(3)
    words = sorted(
        {bytes(rng.choices(b"\0a\x80\xff", k=rng.randrange(6))) for _ in range(2000)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randrange(4))) for word in words[::2]
    }
    found_mask, ids = compiled(entries).look_up(pa.array(words))
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(map(list, entries.values()))


def test_transducer_shares_suffix_states(compiled):
    stems = {b"walk": 1, b"jump": 2, b"sing": 3}
    suffixes = {b"ed": 10, b"ing": 11}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Initial state, three states inside each stem, end of stem, suffix states ("e", "i", "in"), final state.
    assert compiled(entries).state_count == 1 + 3 * 3 + 1 + 3 + 1


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        Vocabulary.from_json(
            Path(get_tokenizer_path())
            .with_name("word_bpe_49k.json")
            .read_text(encoding="utf-8")
        )
