from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, generate_overlapping_texts
from tests.support import collect_sorted_rows
from topicloom.llm.tables import read_table, resolve_tokenizer_path
from topicloom.llm.token_store import TokenStore, write_token_store


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_stored_tokens_match_tokenizer_in_doc_id_order(
    spark, configure, tmp_path, name, end_id
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    texts = generate_overlapping_texts()
    docs_df = create_documents_df(
        spark, [*texts.items(), *list(texts.items())[:20], (None, "no id")]
    )
    store = write_token_store(
        docs_df, resolve_tokenizer_path(name), str(tmp_path), end_id, shard_bytes=5000
    )
    rows = collect_sorted_rows(store.read(), "shard", "offset")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, end_id]
        for i in sorted(texts)
    ]
    assert [row["doc_id"] for row in rows] == sorted(texts)
    assert [row["ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected[:-1]))]
    assert {path.name for path in Path(tmp_path, "shards").iterdir()} == {
        row["shard"] for row in rows
    }


@pytest.fixture
def store(spark, data_dir, tmp_path):
    docs_df = read_table(spark, data_dir, "documents").filter("length(text) < 1000")
    return write_token_store(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), str(tmp_path), 1
    )


def test_frames_decompress_independently_and_dictionary_improves_compression(
    store, tmp_path
):
    rows = store.read(store.index.filter("doc_id % 7 = 0")).collect()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    token_buffers = [np.array(row.ids, "<u2").tobytes() for row in rows]
    for row, buffer in zip(rows, token_buffers):
        shard = Path(tmp_path, "shards", row.shard).read_bytes()
        assert (
            decompressor.decompress(shard[row.offset : row.offset + row.length])
            == buffer
        )
    assert (
        0
        < sum(row.length for row in rows)
        < 0.9 * sum(len(zstandard.compress(buffer)) for buffer in token_buffers)
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, {}),
            resolve_tokenizer_path("word_bpe_49k.json"),
            store.folder,
            1,
        )
    # Deliberately corrupt the dictionary by truncating it.
    Path(tmp_path, "dictionary.zdict").write_bytes(store.dictionary[:-1])
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore.open(spark, store.folder)


def test_dictionary_training_samples_beyond_start_of_long_documents(spark, tmp_path):
    suffix = " of the river and to the mill in a garden"
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    docs_df = create_documents_df(
        spark, {doc_id: "a " * 5000 + suffix * 1000 for doc_id in range(20)}
    )
    store = write_token_store(docs_df, tokenizer_path, str(tmp_path), 1)
    ids = (
        Tokenizer.from_file(tokenizer_path).encode(suffix, add_special_tokens=False).ids
    )
    assert np.array(ids[-6:], "<u2").tobytes() in store.dictionary
