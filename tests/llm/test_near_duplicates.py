"""Test MinHash signatures and connected components, and check deduplication against brute force."""

from __future__ import annotations

import string
from itertools import combinations

import numpy as np
import pytest

from arealens.llm import near_duplicates as dedup
from arealens.llm import queries
from arealens.llm.components import connected_components
from arealens.llm.minhash import (
    MinHash,
    parity_bitmap,
    probe_sequences,
    compute_signature,
)
from arealens.runtime import lookups
from tests.comparing import assert_same_rows, to_pandas, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def brute_force_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = np.arange(len(shingle_sets))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            labels[labels == max(labels[[i, j]])] = min(labels[[i, j]])
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.fixture
def confirmed(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs checked in each round."""
    pair_counts, original_confirm = [], dedup._confirm

    def confirm_spy(edges, *args):
        pair_counts.append(edges.select("id", "hub").distinct().count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(dedup, "_confirm", confirm_spy)
    return pair_counts


@pytest.mark.parametrize("union", [4, 40, 4_000])
def test_signatures_estimate_jaccard_similarity(union):
    rng = np.random.default_rng(0)
    probes = probe_sequences(240)
    estimates = []
    probe_ranks = np.argsort(probes).T
    for hashes in rng.integers(2**64, size=(100, union), dtype=np.uint64):
        hash_sets = np.sort(hashes[: 3 * union // 4]), np.sort(hashes[union // 4 :])
        sig_a, sig_b = (
            compute_signature(hash_set, probes, probe_ranks) for hash_set in hash_sets
        )
        estimates.append((sig_a == sig_b).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015) and np.std(estimates) < 0.06
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(frame):
    chain = np.random.default_rng(0).permutation(12).tolist()
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 60))]
    edges += [(-1, -2), (-2, -1), (7, 7)]
    expected = [
        (-1, -2),
        *((n, 0) for n in range(1, 12)),
        *((n, 50) for n in [*range(51, 60), 99]),
    ]
    assert (
        collect_sorted_rows(connected_components(frame(**dict(zip("ab", zip(*edges))))))
        == expected
    )


def test_edge_cases_chains_and_large_buckets_match_brute_force(
    documents, clashing, confirmed
):
    boilerplate = make_word_sequence("b", 0, 100)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "two\n WORDS", "àéî", "ÀÉÎ"],
        # One pair exactly at the similarity threshold, and one just below it.
        *[
            make_word_sequence("t", 0, 9),
            make_word_sequence("t", 0, 11),
            make_word_sequence("u", 0, 80),
            make_word_sequence("u", 0, 101),
        ],
        *(
            make_word_sequence("chain", 8 * step, 8 * step + 100)
            for step in (3, 0, 4, 1, 2)
        ),
        # These share boilerplate, but only the last two are near duplicates.
        # That pair must be found even though neither matches the bucket hubs.
        *(
            f"{boilerplate} {make_word_sequence(f'own{page}-', 0, 15)}"
            for page in range(150)
        ),
        *(
            f"{boilerplate} {make_word_sequence(f'short{page}-', 0, 12)}"
            for page in range(2)
        ),
    ]
    result_df = dedup.find_near_duplicates(
        clashing(documents(texts)), MinHash(shingle_words=2)
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 2)
    assert sum(confirmed) < 10 * len(texts)


def test_finds_non_hub_pairs_with_shuffle_joins_and_multiple_rounds(
    documents, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(dedup, "HUB_GROWTH", 2)

    class SingleBucketMinHash(MinHash):
        def with_sketch(self, df):
            return (
                super()
                .with_sketch(df)
                .drop("buckets")
                .selectExpr("*", "array(1L) AS buckets")
            )

    texts = [
        make_word_sequence(f"group{page % 6}-", 0, 30 + 3 * (page // 6))
        for page in range(30)
    ]
    assert collect_sorted_rows(
        dedup.find_near_duplicates(documents(texts), SingleBucketMinHash())
    ) == brute_force_duplicate_groups(texts, 5)


def test_keeps_one_row_per_group_with_linear_comparisons(
    documents, clashing, confirmed
):
    base_text = make_word_sequence("w", 0, 200)
    texts = [f"{base_text} edit{n}" for n in range(300)] + [base_text] * 300
    texts += ["twice", "twice", base_text, None, ""]
    docs_df = clashing(documents(texts, [*range(600), 600, 600, None, 601, 602]))
    deduped_df = dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduped_df.select("doc_id"))
    ] == [None, 0, 600, 601, 602]
    assert sum(confirmed) < 1_000


def test_drops_duplicates_above_broadcast_limit(documents, clashing, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 20)
    # A saturated prefilter yields false positives, and those documents must be retained.
    monkeypatch.setattr(lookups, "SIEVE_WORDS", 1)
    texts = [make_word_sequence(f"page{i % 60}-", 0, 10) for i in range(90)] + [
        "twice"
    ] * 3
    docs_df = clashing(
        documents(texts, [*range(90), 90, 90, None]).select("text", "doc_id")
    )
    deduped_df = dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, "twice"), *enumerate(texts[:60]), (90, "twice")]
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == expected


def test_comparisons_are_bounded_for_copies_near_threshold(documents, confirmed):
    rng = np.random.default_rng(0)
    words = np.array(make_word_sequence("w", 0, 150).split(), object)
    edit_masks = (rng.random(150) < rate for rate in rng.uniform(0, 0.12, 600))
    texts = [
        " ".join(np.where(mask, rng.choice(words[:30], 150), words))
        for mask in edit_masks
    ]
    result_df = dedup.find_near_duplicates(documents(texts), MinHash(shingle_words=2))
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 2)
    assert sum(confirmed) < 10 * len(texts)


@pytest.mark.parametrize("size", [0, 1, 200, 50_000])
def test_parity_bitmaps_never_overestimate_symmetric_difference(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=size + 30, dtype=np.uint64
    )
    diff_bitmap = parity_bitmap(hashes[:size]) ^ parity_bitmap(hashes)
    assert 24 <= np.unpackbits(diff_bitmap.view(np.uint8)).sum() <= 30


@pytest.mark.parametrize("pages", [300, 900])
def test_comparisons_scale_linearly_for_templated_documents(
    documents, confirmed, monkeypatch, pages
):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 300_000)
    choices = np.random.default_rng(0).integers(2, size=(pages, 50))
    texts = [
        " ".join(f"a{n} b{n} c{n} v{n}_{v}" for n, v in enumerate(row))
        for row in choices
    ]
    result_df = dedup.find_near_duplicates(documents(texts), MinHash(shingle_words=2))
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 2)
    first_round_count, *later_round_counts = confirmed
    assert (
        first_round_count <= MinHash.bands * pages and sum(later_round_counts) < pages
    )


def test_handles_empty_input(documents):
    assert dedup.drop_near_duplicates(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir, by_sql):
    query = queries.near_duplicate_groups
    assert_same_rows(to_pandas(query(spark, small_dir)), by_sql(query))
