from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stridelake.llm import setsketch
from stridelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    connected_components,
    generate_text,
    words_of,
)


def get_shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force(rows, shingle_size):
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    group_ids = connected_components(
        shingles,
        (
            (a, b)
            for a, b, n in overlaps
            if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
        ),
    )
    return Counter(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def sketches(sets):
    return setsketch.compute_sketches(
        sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1]
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(
        2**63, size=(3, 50_000), dtype=np.uint64
    )
    assert (
        setsketch.merge(sketches(elements[:, :7]), sketches(elements[:, 3:]))
        == sketches(elements)
    ).all()


@pytest.mark.parametrize(("shift", "passing"), [(0, 200), (10, 200), (35, 0), (90, 0)])
def test_sketches_estimate_jaccard_similarity_and_filter_candidates(shift, passing):
    elements = np.random.default_rng(shift).integers(
        2**63, size=(200, 90 + shift), dtype=np.uint64
    )
    left = sketches(elements[:, :90])
    right = sketches(elements[:, shift:])
    sizes = np.full(200, 90)
    assert (left == right).mean() == pytest.approx(
        (90 - shift) / (90 + shift), abs=0.01
    )
    assert (
        setsketch.may_reach_threshold(left, right, sizes, sizes, 0.8).sum() == passing
    )


@pytest.mark.parametrize(
    ("session", "size", "block_load"),
    [("shuffling_spark", 2, 2**19), ("cramped_spark", 5, 9000)],
)
def test_groups_match_all_pairs_comparison(request, session, size, block_load):
    base_text = generate_text("base", 150)
    edit_chain = [generate_text("chain", 200)]
    long_text = generate_text("long", 50_000)
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 14 // size))
    threshold_words = [f"w{i}" for i in range(size + 9)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *edit_chain[::-1],
        long_text,
        apply_random_edits(long_text, 0, 99),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:-2]),
        " ".join(threshold_words[3:]),
        *[generate_text("copied", 30)] * 30,
    ]
    texts += [
        apply_random_edits(base_text, i, (4 + i % 22) // size) for i in range(120)
    ] + [generate_text(i, 40) for i in range(30)]
    rows = [*enumerate(texts), (3, "one")]
    docs_df = documents(request.getfixturevalue(session), [*rows, (None, base_text)])
    actual_df = find_near_duplicate_groups(docs_df, size, 0.8, block_load)
    expected = brute_force(rows, size) + Counter(
        [(None, len(get_shingles(base_text, size)), None, True)]
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_deduplication_keeps_one_unchanged_row_per_group(cramped_spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (3, None),
        (4, None),
        (None, text),
        (5, "first"),
        (6, "again"),
    ]
    docs_df = documents(
        cramped_spark,
        [*expected, (2, apply_random_edits(text, 0, 1)), (5, "second"), (6, "again")],
    )
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        documents(cramped_spark, expected).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
