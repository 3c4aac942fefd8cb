import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    normalize_and_sort,
    make_edge_case_documents,
    make_text,
)
from tillcast.llm import pfor, tokens
from tillcast.llm.token_files import (
    parse_token_file,
    read_token_files,
    write_token_files,
)
from tillcast.llm.tokens import TOKEN, Encoding


@settings(deadline=None)
@given(
    st.integers(0, 700), st.integers(0, 32), st.sampled_from([0, 0.05, 0.5]), st.data()
)
def test_pfor_round_trips_any_range(count, bits, outlier_fraction, data):
    rng = np.random.default_rng(count)
    upper_bounds = np.where(rng.random(count) < outlier_fraction, 2**32, 2**bits)
    values = rng.integers(0, upper_bounds).astype(np.uint32)
    encoded = pfor.encode(values)
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert pfor.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_large_base_and_outliers_do_not_increase_block_bit_width():
    values = (1_000_000 + np.arange(12_800) % 8).astype(np.uint32)
    values[::64] = 2**32 - 1
    assert 8 * len(pfor.encode(values)) / len(values) < 4.5


def test_token_files_round_trip_documents_in_order(
    spark, any_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 2000)
    rows = [
        (n * 37 % 200, make_text(n % 50, n)) for n in range(200)
    ] + make_edge_case_documents()
    output_dir = tmp_path / "token ids"
    encoding = Encoding.load(spark, any_tokenizer, end_id=1)
    write_token_files(
        documents(spark, rows), encoding, str(output_dir), file_tokens=2000
    )
    assert len(list(output_dir.glob("*.pfor"))) > 3
    (output_dir / "left-by-a-lost-executor.pfor").write_bytes(b"TOK")

    tokenizer = Tokenizer.from_file(any_tokenizer)
    expected, start = [], 0
    for doc_id, text in normalize_and_sort(rows):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], TOKEN
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    actual = read_token_files(spark, str(output_dir)).orderBy("start")
    assert list(map(tuple, actual.collect())) == expected


def test_rejects_existing_output_and_detects_truncated_file(
    spark, byte_tokenizer, tmp_path
):
    args = documents(spark, [(1, "text")]), Encoding.load(spark, byte_tokenizer, 1)
    write_token_files(*args, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(*args, str(tmp_path))
    [file] = tmp_path.glob("*.pfor")
    with pytest.raises(ValueError, match="intact"):
        parse_token_file(file.read_bytes()[:-1])


def test_empty_input_writes_empty_dataset(spark, byte_tokenizer, tmp_path):
    write_token_files(
        documents(spark, []), Encoding.load(spark, byte_tokenizer, 1), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
