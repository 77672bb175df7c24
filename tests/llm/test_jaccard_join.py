from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.brute_force import find_linked_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words,
)
from tillstone.llm.jaccard_join import JaccardJoin


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate chain- and star-shaped clusters of near duplicates with similarities around the threshold.

    Some clusters use a vocabulary small enough that unrelated texts also share shingles.
    """
    rng, texts = random.Random(seed), []
    for cluster_id in range(14):
        base = words(
            seed * 100 + cluster_id,
            rng.choice([6, 25, 60, 150]),
            vocabulary=rng.choice([4, 12, 5000]),
        )
        for _ in range(90 if cluster_id == 0 else rng.randrange(1, 16)):
            edited = base[: len(base) - rng.randrange(3)] + words(
                7, rng.choice([0, 0, 9])
            )
            for _ in range(rng.randrange(3)):
                edited.insert(rng.randrange(len(edited) + 1), f"edit{rng.randrange(9)}")
            texts.append(rng.choice([" ", "\n "]).join(edited))
            base = edited if cluster_id % 2 else base
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "threshold", "block_documents"),
    [(4, "0.85", 512), (5, "0.8", 8), (2, "0.5", 30)],
)
def test_components_and_link_counts_match_brute_force(
    shuffling_spark, length, threshold, block_documents
):
    # With four-word shingles, the first pair shares 17 of 20 shingles: a Jaccard similarity of exactly 0.85.
    boundary_texts = [
        generate_text(5, 23),
        generate_text(5, 20),
        generate_text(6, 23),
        generate_text(6, 19),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Twice THE\x0bsame",
        "É",
        "é",
        *boundary_texts,
        *generate_overlapping_texts(length),
    ]
    join = JaccardJoin(length, float(threshold), block_documents=block_documents)
    docs = documents(shuffling_spark, texts)
    expected = find_linked_documents(dict(enumerate(texts)), length, threshold)
    assert sorted(join.link_counts(docs).collect()) == expected
    assert sorted(join.components(docs).collect()) == [row[:3] for row in expected]


@pytest.fixture
def visits(monkeypatch):
    """Record the number of shingle sets assigned to tiles in each comparison round."""
    counts = []
    original_compare = JaccardJoin._compare

    def compare_spy(join, assignments_df, shingle_sets):
        counts.append(assignments_df.count())
        return original_compare(join, assignments_df, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    return counts


def make_near_duplicate(rng: random.Random, base: list[str], edits: int) -> str:
    """Replace `edits` random words of `base`, using a small vocabulary so that near duplicates share replacements."""
    edit_positions = set(rng.sample(range(len(base)), edits))
    return " ".join(
        f"edit{rng.randrange(40)}" if i in edit_positions else word
        for i, word in enumerate(base)
    )


def test_link_counts_match_brute_force_within_and_around_cliques(shuffling_spark):
    rng, first_base = random.Random(1), words(1, 203)
    bases = [first_base, first_base[:-14] + words(2, 14), words(3, 103)]
    texts = [
        make_near_duplicate(
            rng, rng.choice(bases), rng.choice([0, 1, 1, 1, 2, 2, 3, 4])
        )
        for _ in range(400)
    ]
    link_counts_df = JaccardJoin(4, 0.85, block_documents=16).link_counts(
        documents(shuffling_spark, texts)
    )
    assert sorted(link_counts_df.collect()) == find_linked_documents(
        dict(enumerate(texts)), 4, "0.85"
    )


def test_counts_near_duplicate_links_without_comparing_all_block_pairs(spark, visits):
    rng, base = random.Random(2), words(1, 200)
    texts = [
        make_near_duplicate(rng, base, edits=3 if i < 4 else 1) for i in range(3000)
    ]
    rows = (
        JaccardJoin(block_documents=32).link_counts(documents(spark, texts)).collect()
    )
    # Documents four edits apart share at least 176 of 216 shingles; those six edits apart share about 166 of 226.
    assert Counter((row.component_id, row.n_links) for row in rows) == {
        (0, 2999): 2996,
        (0, 2996): 4,
    }
    # Only the four documents with three edits are compared with the rest. Comparing all block pairs would take about
    # 80 tile assignments per document.
    assert sum(visits) < 5 * len(texts)


def test_connects_large_near_duplicate_cluster_without_comparing_all_block_pairs(
    spark, visits
):
    base = words(1, 150)
    texts = [
        " ".join([*base[: i % 150], f"edit{i}", *base[i % 150 + 1 :]])
        for i in range(3000)
    ]
    rows = JaccardJoin(block_documents=32).components(documents(spark, texts)).collect()
    assert Counter(row.component_id for row in rows) == {0: len(texts)}
    # Comparing all block pairs would take about 100 tile assignments per document.
    assert sum(visits) < 3 * len(texts)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in (1, 2, 3))
    rows = [(7, text_a), (3, text_a + " end"), (3, text_a + " end"), (None, text_a)]
    rows += [(4, None), (5, None), (6, text_b), (6, text_c)]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows),
        "text_hash",
        "stays",
        "size",
        "row",
        "component_id",
    )
    deduplicated_df = JaccardJoin().keep_one_per_component(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, 3, 4, 5, 6]
    )
    assert Counter(map(tuple, JaccardJoin().link_counts(docs).collect())) == Counter(
        [
            (None, 96, None, 0),
            (3, 97, 3, 1),
            (4, 0, 4, 0),
            (5, 0, 5, 0),
            (6, 96, 6, 0),
            (7, 96, 3, 1),
        ]
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
    assert JaccardJoin().link_counts(documents(spark, [])).collect() == []
