import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_random_text
from topicloom.llm.sentence_pieces import decode_pieces, encode_pieces
from topicloom.llm.tables import load_piece_model, resolve_tokenizer_path
from topicloom.llm.word_cache import WordCache

RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([*" ▁-=a\né語🧿", "the", "ing"]), st.integers(1, 150)),
    max_size=6,
)
TEXT_STRATEGY = (
    st.text()
    | st.text("etaoin ")
    | RUNS_STRATEGY.map(lambda runs: "".join(unit * n for unit, n in runs))
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(
        pa.array(texts), WordCache(model.encode_words)
    ).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    lists=st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 260)
            | st.sampled_from([1, 172, 198, 28_705])
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(model, library):
    ids = library.encode("two words")
    assert model.decode(
        pa.array([None, [None, *ids]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "two words"]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        model.decode(pa.array([[32_000]]))


def test_encodes_and_decodes_edge_case_rows(spark, configure, model, library):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 100_000),
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    result = decode_pieces(encode_pieces(docs_df, model), model).toArrow()
    assert result.column_names == [*docs_df.columns, "ids", "decoded"]
    expected = library.encode([text or "" for text in texts], add_eos=True)
    assert result["ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == library.decode(expected)
