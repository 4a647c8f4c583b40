from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowcast.llm import queries
from flowcast.llm.packing import (
    BytePairTokenizer,
    as_matrix,
    pack_best_fit,
    pack_documents,
)
from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.read(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_FILE)
    )


def unpack_sequences(sequences, sequence_length, eos_token_id):
    """Validate the packed sequences and yield each document's ID and reassembled token IDs."""
    input_ids, position_ids = (
        as_matrix(sequences[name], sequence_length)
        for name in ("input_ids", "position_ids")
    )
    chunks_by_doc = defaultdict(lambda: defaultdict(list))
    for row_index, row in enumerate(sequences.to_pylist()):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (input_ids[row_index, row["n_tokens"] :] == eos_token_id).all()
        chunk_metadata = (row["doc_ids"], row["text_hashes"], row["pieces"])
        for (start, end), *doc_key, chunk_index in zip(
            pairwise(row["cu_seqlens"]), *chunk_metadata, strict=True
        ):
            assert position_ids[row_index, start:end].tolist() == list(
                range(end - start)
            )
            chunks_by_doc[*doc_key][chunk_index].append(
                input_ids[row_index, start:end].tolist()
            )
    for (doc_id, _), chunks_by_index in chunks_by_doc.items():
        for doc_chunks in zip(
            *(
                chunks_by_index[chunk_index]
                for chunk_index in range(len(chunks_by_index))
            ),
            strict=True,
        ):
            assert all(len(chunk) == sequence_length for chunk in doc_chunks[:-1])
            yield doc_id, [token for chunk in doc_chunks for token in chunk]


@given(st.lists(st.integers(1, 16)))
def test_best_fit_assigns_each_chunk_to_fullest_sequence_with_capacity(sizes):
    sizes = sorted(sizes, reverse=True)
    remaining_capacity = defaultdict(lambda: 16)
    for size, sequence in zip(sizes, pack_best_fit(sizes, 16), strict=True):
        assert (
            min(
                [
                    16,
                    *(
                        capacity
                        for capacity in remaining_capacity.values()
                        if capacity >= size
                    ),
                ]
            )
            == remaining_capacity[sequence]
        )
        remaining_capacity[sequence] -= size


def test_output_files_contain_all_tokens_with_little_padding(
    spark, small_dir, tokenizer, tmp_path
):
    queries.packed_sequences(spark, small_dir, str(tmp_path))
    sequences = pq.read_table(str(tmp_path))
    encode = tokenizer.encoding().encode_ordinary
    eos_token_id = tokenizer.end_id
    docs = collect_records(queries.load(spark, small_dir, "documents"))
    expected = [(doc["doc_id"], [*encode(doc["text"]), eos_token_id]) for doc in docs]
    assert sorted(unpack_sequences(sequences, 2048, eos_token_id)) == sorted(expected)
    assert sum(sequences["n_tokens"].to_pylist()) > 0.98 * 2048 * len(sequences)


def test_round_trip_preserves_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> \N{GRINNING FACE}"),
        (3, "a"),
        (3, "a"),
    ]
    rows += [
        (3, "b"),
        (4, generate_text(1, 30_000)),
        (5, " " * 150_000 + "x" * 150_000),
        (6, " a" * 63),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "shard", "salts", "ids")
    sequences = pack_documents(docs_df, tokenizer, 64, shard_bytes=100_000).toArrow()
    decode = tokenizer.encoding().decode
    decoded_rows = [
        (doc_id, decode(token_ids[:-1]))
        for doc_id, token_ids in unpack_sequences(sequences, 64, tokenizer.end_id)
    ]
    assert Counter(decoded_rows) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert_rows(pack_documents(docs_df.limit(0), tokenizer), [])


def test_result_is_independent_of_partitioning(spark, tokenizer):
    rows = [(n // 2, generate_text(n // 2, n // 2 % 40)) for n in range(200)]
    input_dfs = table(spark, rows, partitions=1), table(spark, rows[::-1], partitions=4)
    single_partition_df, multi_partition_df = (
        pack_documents(docs_df, tokenizer, 32, shard_bytes=4_000)
        for docs_df in input_dfs
    )
    plan_after_tokenization, _ = get_executed_plan(single_partition_df).split(
        "MapInArrow"
    )
    assert plan_after_tokenization.count("Exchange") == 1
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_distributes_duplicate_rows_across_shards(spark, tokenizer):
    docs_df = table(spark, 3_000 * [(None, "the same row")])
    sequences_df = pack_documents(docs_df, tokenizer, 32, shard_bytes=4_000)
    tokens_per_shard = [
        row[1] for row in sequences_df.groupBy("shard").sum("n_tokens").collect()
    ]
    assert sum(tokens_per_shard) == 3_000 * 4
    assert max(tokens_per_shard) < 0.25 * sum(tokens_per_shard)
