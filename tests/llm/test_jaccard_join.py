import random

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcast.llm import jaccard_join, queries
from flowcast.llm.boilerplate import NO_BAND
from flowcast.llm.components import connected_components
from flowcast.llm.jaccard_join import (
    JoinSettings,
    remove_near_duplicates,
    cluster_similar_documents,
)
from flowcast.llm.shingles import Shingles
from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def cluster_brute_force(rows):
    """Return each document's ID, duplicate class ID and link count by comparing all pairs."""
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for n, w in words.items()
    }
    links = [
        (a, b)
        for a in shingles
        for b in shingles
        if a < b
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    class_ids = find_connected_components(shingles, links)
    return [(n, class_ids[n], sum(n in link for link in links)) for n in shingles]


def mutate_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(seed % 4):
        words[rng.randrange(len(words))] = f"new{seed}"
    return " ".join(words)


def compute_duplicate_classes(docs_df, **settings):
    classes_df = cluster_similar_documents(docs_df, JoinSettings(**settings))
    return classes_df.select("doc_id", "class_id", "n_links")


def test_links_match_brute_force_when_groups_span_many_tiles(spark, no_broadcast):
    chain_words = generate_text(1, 400).split()
    texts = [mutate_text(generate_text(2, 120), n) for n in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(n, n % 30)}" for n in range(100, 180)
    ]
    rows = list(
        zip(random.Random(5).sample(range(999), len(texts)), texts, strict=True)
    )
    assert_rows(
        compute_duplicate_classes(table(spark, rows), slice_texts=16, block_texts=8),
        cluster_brute_force(rows),
    )


def test_links_match_brute_force_for_overlapping_cliques(spark):
    words = generate_text(8, 230).split()
    first_text = " ".join(words[:200])
    second_text = " ".join(words[18:218])
    texts = [
        mutate_text(text, n) for text in (first_text, second_text) for n in range(90)
    ]
    texts += [
        mutate_text(mutate_text(first_text, n), n + 1001) for n in range(60)
    ] + texts[:20]
    rows = list(enumerate(texts))
    assert_rows(
        compute_duplicate_classes(table(spark, rows), slice_texts=16, block_texts=8),
        cluster_brute_force(rows),
    )


def test_skips_verification_for_pairs_within_a_clique(spark, monkeypatch):
    original_verify = jaccard_join._verify
    pair_counts = []

    def verify_spy(texts, candidates_df, settings):
        pair_counts.append(candidates_df.selectExpr("sum(size(partners))").first()[0])
        return original_verify(texts, candidates_df, settings)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    shared_text = generate_text(9, 150)
    rows = [(n, f"{shared_text} page {n}") for n in range(3_000)]
    rows.append((3_000, " ".join(shared_text.split()[22:])))
    result_df = compute_duplicate_classes(
        table(spark, rows), slice_texts=64, block_texts=32
    )
    assert_rows(result_df, [(n, 0, 3_000) for n in range(3_001)])
    assert pair_counts[0] < 2 * len(rows)


def test_deduplication_matches_brute_force_without_pairing_direct_variants(
    spark, monkeypatch
):
    original_clique_links = jaccard_join.clique_links
    clique_member_counts = []

    def clique_links_spy(bucketed_df):
        clique_member_counts.append(bucketed_df.where("clique IS NOT NULL").count())
        return original_clique_links(bucketed_df)

    monkeypatch.setattr(jaccard_join, "clique_links", clique_links_spy)
    base_text = generate_text(11, 200)
    # A variant stays linked to its source text after three edits, but usually not after six.
    direct_variants = [mutate_text(base_text, n) for n in range(3, 800, 4)]
    indirect_variants = [
        mutate_text(text, 1003 + 4 * n) for n, text in enumerate(direct_variants[:40])
    ]
    rows = list(enumerate([*indirect_variants, *direct_variants[20:], base_text]))
    deduplicated_df = remove_near_duplicates(
        table(spark, rows), JoinSettings(slice_texts=32, block_texts=16)
    )
    representative_ids = {(class_id,) for _, class_id, _ in cluster_brute_force(rows)}
    assert_rows(deduplicated_df.select("doc_id"), representative_ids)
    assert len(representative_ids) > 10 and clique_member_counts[0] > 180


def test_links_match_brute_force_across_boilerplate_ratios(spark):
    footer = generate_text(10, 104)
    bodies = [generate_text(n, 2 * n).split() for n in range(5, 35)]
    # The truncated copies range from well above the similarity threshold to just below it.
    truncations = [
        (words, (100 + len(words)) // 5 + delta)
        for words in bodies
        for delta in (-9, 0, 1)
    ]
    texts = [
        " ".join([*words, footer])
        for words in bodies + [words[start:] for words, start in truncations]
    ]
    rows = list(enumerate(texts))
    result_df = compute_duplicate_classes(
        table(spark, rows), slice_texts=8, block_texts=8, thins_buckets=True
    )
    assert_rows(result_df, cluster_brute_force(rows))


def test_does_not_pair_texts_sharing_only_boilerplate(spark, monkeypatch):
    original_sliced = jaccard_join._sliced
    bucket_stats = []

    def sliced_spy(bucketed_df, slice_texts):
        rare_shingle_buckets = F.filter(
            "buckets", lambda bucket: bucket["band"] == NO_BAND
        )
        is_rebucketed = F.size(rare_shingle_buckets) > 0
        bucket_stats.extend(
            bucketed_df.agg(
                F.max(F.array_max("buckets.size")), F.count_if(is_rebucketed)
            ).first()
        )
        # Drop the LSH band buckets of rebucketed texts so they can pair only on rare shingles.
        buckets = F.when(is_rebucketed, rare_shingle_buckets).otherwise(
            F.col("buckets")
        )
        return original_sliced(bucketed_df.withColumn("buckets", buckets), slice_texts)

    monkeypatch.setattr(jaccard_join, "_sliced", sliced_spy)
    rows = [
        (n, f"{generate_text(n // 2, 60)} {generate_text(-1, 140)} page {n}")
        for n in range(4, 3_000)
    ]
    result_df = compute_duplicate_classes(
        table(spark, rows), slice_texts=32, thins_buckets=True
    )
    assert_rows(result_df, [(n, n // 2 * 2, 1) for n, _ in rows])
    max_bucket_size, rebucketed_count = bucket_stats
    assert max_bucket_size <= 32 and rebucketed_count > 0.98 * len(rows)


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(
    st.lists(st.text("abcdefgh", max_size=12), min_size=1), st.integers(1, 5)
)
def test_jaccard_similarity_respects_lower_bounds(texts, sample_size):
    shingles = Shingles.of(pa.array(map(" ".join, texts)), 1)
    lower_bounds = shingles.least_similarity(min(sample_size, len(texts)))
    left, right = np.triu_indices(len(texts), 1)
    assert (
        shingles.jaccard(left, right)
        >= np.minimum(lower_bounds[left], lower_bounds[right])
    ).all()


def test_query_matches_brute_force(spark, small_dir):
    docs = collect_records(queries.load(spark, small_dir, "documents"))
    expected = cluster_brute_force([(doc["doc_id"], doc["text"]) for doc in docs])
    assert_rows(queries.similar_documents(spark, small_dir), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(6, 100_000)
    rows = [
        (1, None),
        (2, " "),
        (None, "Two words"),
        (3, "two\nwords"),
        (4, "two"),
        (None, "x"),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text} more"),
        (7, "same row"),
        (7, "same row"),
        (7, "other text"),
    ]
    rows += [(8, "a b c d e f g h"), (9, "a b c d e f g h i"), (10, "a b c d e f g")]
    docs_df = add_conflicting_columns(table(spark, rows), "node", "class_id", "is_head")
    assert_rows(
        compute_duplicate_classes(docs_df),
        [
            (1, 1, 1),
            (2, 1, 1),
            (None, 3, 1),
            (3, 3, 1),
            (4, 4, 0),
            (None, None, 0),
            (5, 5, 1),
        ]
        + [
            (6, 5, 1),
            (7, 7, 1),
            (7, 7, 1),
            (7, 7, 0),
            (8, 8, 1),
            (9, 8, 1),
            (10, 10, 0),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in (0, 3, 4, 5, 6, 8, 10, 11, 13)],
    )


def test_handles_empty_input(spark):
    assert_rows(remove_near_duplicates(table(spark, [])), [])


@pytest.mark.parametrize(("shift", "least", "most"), [(10, 1.0, 1.0), (40, 0.0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, least, most
):
    word_lists = [generate_text(n, 140).split() for n in range(1_000)]
    texts = [
        " ".join(words[start : start + 94])
        for words in word_lists
        for start in (0, shift)
    ]
    _, signatures = Shingles.of(pa.array(texts), 5).sketch(160, seed=0)
    batch = pa.record_batch({"signature": list(map(bytes, signatures))})
    tiles = jaccard_join._TileBatch(batch, JoinSettings())
    left, right = tiles.prune(np.arange(0, 2_000, 2), np.arange(1, 2_000, 2))
    assert least <= (tiles.first_shared_band(left, right) >= 0).sum() / 1_000 <= most


def test_pruning_bounds_match_posterior_probability():
    settings = JoinSettings()
    similarity = np.linspace(0, 1, 100_001)
    for num_hashes, min_matches in settings.least_matches.items():
        for matches in (min_matches - 1, min_matches):
            density = similarity**matches * (1 - similarity) ** (num_hashes - matches)
            posterior = density[similarity >= settings.threshold].sum() / density.sum()
            assert (posterior >= settings.posterior_tolerance) == (
                matches == min_matches
            )


def test_connected_components_on_path_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(20)] + [(5, 5)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(45)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(table(spark, edges, "a BIGINT, b BIGINT")).rows
    assert_rows(
        result_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )
